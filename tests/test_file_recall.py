import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches, assert_rows_equal
from tripline.plans import file_recall
from tripline.sources.tables import read_table


def test_matches_expected_sql(spark, mid_dir):
    assert_matches(file_recall.source_file_recall(spark, mid_dir), file_recall.SOURCE_FILE_RECALL_SQL, mid_dir)


@pytest.fixture()
def seeds(spark, small_dir):
    return [read_table(spark, small_dir, name) for name in ("payment_types", "payment_names", "taxi_zones")]


def test_recalled_tables_equal_those_built_without_the_file(spark, small_dir, scratch_dir, seeds):
    green = read_table(spark, small_dir, "green_trips")
    yellow = read_table(spark, small_dir, "yellow_trips").where(F.col("tpep_pickup_datetime") < F.lit("2019-09-01").cast("timestamp_ntz"))
    june = yellow.where(F.col("source_url").endswith("_2019-06.parquet"))
    # Made up for the test: July's file holds June's trips too, with another amount, and June's has one without a time.
    again = june.limit(5).withColumns({"source_url": F.regexp_replace("source_url", "2019-06", "2019-07"),
                                       "total_amount": F.col("total_amount") + 1})
    timeless = june.limit(1).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    yellow.union(again).union(timeless).write.parquet(f"{scratch_dir}/yellow")
    yellow = spark.read.parquet(f"{scratch_dir}/yellow")

    def content(tables):
        stored = (tables.fact, tables.mart, tables.windowed.staging, tables.windowed.report)
        return [[tuple(row) for row in table.rows().select(sorted(table.rows().columns)).collect()] for table in stored]

    recalled = file_recall.TripTables(spark, f"{scratch_dir}/recalled", *seeds)
    recalled.build(yellow, green)
    file_recall.recall_file(recalled, yellow, green, "yellow", "1999-01")
    whole = content(recalled)
    left = file_recall.recall_file(recalled, yellow, green, "yellow", "2019-06")
    fresh = file_recall.TripTables(spark, f"{scratch_dir}/fresh", *seeds)
    fresh.build(yellow.where("source_url not like '%2019-06.parquet'"), green)
    for before, got, expected in zip(whole, content(recalled), content(fresh)):
        assert_rows_equal(got, expected)
        assert len(before) > len(got) > 0
    held = recalled.held(**left)
    assert held["fct_trips"][1] == pytest.approx(held["monthly_zone_revenue"][1])
    assert held["windowed_staging"][1] == pytest.approx(held["daily_payment_report"][1])
    file_recall.recall_file(recalled, **left, service="yellow", month="2019-06")
    assert recalled.held(**left) == held
