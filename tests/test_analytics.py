import pytest

from tests.compare import assert_matches
from tripline.plans import analytics as an

CASES = [
    (an.short_trip_count, an.SHORT_TRIP_COUNT_SQL),
    (an.longest_trip_day, an.LONGEST_TRIP_DAY_SQL),
    (an.top_pickup_zone, an.TOP_PICKUP_ZONE_SQL),
    (an.top_tip_dropoff_zone, an.TOP_TIP_DROPOFF_ZONE_SQL),
    (an.zero_fare_count, an.ZERO_FARE_COUNT_SQL),
    (an.day_trip_count, an.DAY_TRIP_COUNT_SQL),
    (an.longest_trip_hours, an.LONGEST_TRIP_HOURS_SQL),
    (an.least_frequent_zones, an.LEAST_FREQUENT_ZONES_SQL),
    (an.hourly_zone_revenue, an.HOURLY_ZONE_REVENUE_SQL),
    (an.duplicate_key_groups, an.DUPLICATE_KEY_GROUPS_SQL),
    (an.green_pipe_keys, an.GREEN_PIPE_KEYS_SQL),
    (an.harmonize_landed_trips, an.HARMONIZED_TRIPS_SQL),
    (an.safe_cast_trips, an.SAFE_CAST_TRIPS_SQL),
    (an.fhv_staged_monthly, an.FHV_STAGED_MONTHLY_SQL),
    (an.zone_pair_flows, an.ZONE_PAIR_FLOWS_SQL),
    (an.fhv_base_quality, an.FHV_BASE_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


def test_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    for job, sql in CASES:
        assert_matches(job(spark, odd), sql, odd)


def test_pipe_key_separates_zone_digits(spark):
    from pyspark.sql import functions as F
    from tripline.functions.keys import row_fingerprint, surrogate_key
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    fp = df.select(row_fingerprint([F.col("a"), F.col("b")]).alias("k")).distinct().count()
    pipe = df.select(surrogate_key([F.col("a"), F.col("b")]).alias("k")).distinct().count()
    assert fp == 1 and pipe == 2
