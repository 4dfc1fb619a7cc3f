import re

from tests.compare import assert_matches
from tripline.plans import monthly_merge as mm
from tripline.sources.tables import read_table


def test_month_load_matches_expected_sql(spark, mid_dir):
    assert_matches(mm.monthly_merge_load(spark, mid_dir), mm.MONTHLY_MERGE_LOAD_SQL, mid_dir)


def test_backfill_matches_expected_sql(spark, small_dir):
    assert_matches(mm.monthly_merge_backfill(spark, small_dir), mm.MONTHLY_MERGE_BACKFILL_SQL,
                   small_dir)


def test_fingerprint_renders_plain_numbers(spark):
    from pyspark.sql import functions as F
    from tripline.functions.text import plain_number_text
    df = spark.createDataFrame([(10.0,), (12.5,), (1.0e7,), (0.0001,), (-0.0,)], "x double")
    got = [r.t for r in df.select(plain_number_text(F.col("x")).alias("t")).collect()]
    assert got == ["10", "12.5", "10000000", "0.0001", "0"]


def test_batch_repeats_all_insert(spark, scratch_dir):
    # Made-up batch for the test: two identical rows, loaded twice.
    raw = spark.sql("""select 1 as VendorID, timestamp_ntz'2019-01-05 10:00:00' as tpep_pickup_datetime,
        timestamp_ntz'2019-01-05 10:10:00' as tpep_dropoff_datetime, 1 as RatecodeID,
        5 as PULocationID, 6 as DOLocationID, 7.5d as fare_amount, 1.2d as trip_distance,
        9.0d as total_amount, 'x/yellow_tripdata_2019-01.parquet' as source_url,
        timestamp'2019-02-01 00:00:00' as extracted_at""")
    raw = raw.unionByName(raw)
    target = mm.MonthlyMergeTarget(spark, scratch_dir, "yellow", raw)
    assert target.load("2019-01") == 2
    assert target.load("2019-01") == 0
    assert target.rows().count() == 2


def test_loads_read_one_month_and_leave_stored_rows_in_place(spark, small_dir, scratch_dir):
    raw = mm.laid_out_by_month(read_table(spark, small_dir, "green_trips"), f"{scratch_dir}/raw")
    month = {re.search(mm.FILE_MONTH, row[0])[1] for row in mm.month_batch(raw, "green", "2019-03").select("source_url").collect()}
    assert month == {"2019-03"}
    plan = mm.month_batch(raw, "green", "2019-03")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*source_month[^]]* = 2019-03", plan)
    target = mm.MonthlyMergeTarget(spark, scratch_dir, "green", raw)
    assert target.load("2019-03") > 0 and target.load("2019-03") == 0
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = target.table.new_rows(mm.stamp(mm.month_batch(raw, "green", "2019-04"), "green"))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_loads_compare_only_with_trips_of_the_same_months(spark, small_dir, scratch_dir):
    raw = read_table(spark, small_dir, "green_trips").where("year(lpep_pickup_datetime) = 2019 and source_url like '%2019-%'")
    target = mm.MonthlyMergeTarget(spark, scratch_dir, "green", raw)
    for month in ("2019-02", "2019-06", "2019-10"):
        target.load(month)
    stamped = mm.stamp(mm.month_batch(raw, "green", "2019-06"), "green")
    months = {row[0] for row in stamped.select(mm.trip_month()).distinct().collect()}
    compared = {path for path in target.table.new_rows(stamped).inputFiles() if "green_tripdata" in path and "_part=" in path}
    assert compared and {re.search("_part=([^/]*)", path)[1] for path in compared} <= months
    again = mm.MonthlyMergeTarget(spark, scratch_dir, "green", raw)
    spark.sql(f"DROP TABLE {target.table.name}")
    assert again.load("2019-06") == 0 and again.rows().count() > 0
