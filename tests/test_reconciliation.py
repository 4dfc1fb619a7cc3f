from pyspark.sql import functions as F

from tests.compare import assert_matches, assert_rows_equal
from tripline.plans.monthly_merge import MonthlyMergeTarget, merged_months
from tripline.plans.reconciliation import LOAD_RECONCILIATION_SQL, load_reconciliation
from tripline.sources.tables import read_table


def test_reconciliation_matches_expected_sql(spark, mid_dir):
    found = load_reconciliation(spark, mid_dir)
    assert_matches(found, LOAD_RECONCILIATION_SQL, mid_dir)
    assert found.where("greatest(fact_trips, windowed_trips, merged_trips) > raw_trips").count() == 0


def test_one_pass_keeps_what_loads_in_order_keep(spark, small_dir, scratch_dir):
    months = ["2019-03", "2019-04"]
    raw = read_table(spark, small_dir, "green_trips").where(F.substring("source_url", -15, 7).isin(months))
    # Made up for the test: the later file repeats the trips of the earlier one.
    repeated = raw.withColumn("source_url", F.replace("source_url", F.lit(months[0]), F.lit(months[1])))
    trips = raw.union(repeated)
    target = MonthlyMergeTarget(spark, scratch_dir, "green", trips)
    for month in months:
        target.load(month, count=False)
    loaded = [tuple(row) for row in target.rows().collect()]
    assert 0 < len(loaded) < trips.count()
    assert_rows_equal([tuple(row) for row in merged_months(trips, "green").collect()], loaded)
