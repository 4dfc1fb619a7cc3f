from pyspark.sql import functions as F

from tests.compare import assert_matches
from tripline.plans import star_schema as ss
from tripline.plans.star_schema_run import DEVELOPMENT_WINDOW, build_star_schema


def test_staging_views_match_expected_sql(spark, mid_dir):
    assert_matches(ss.yellow_staging_view(spark, mid_dir), ss.STAGED_YELLOW_SQL, mid_dir)
    assert_matches(ss.green_staging_view(spark, mid_dir), ss.STAGED_GREEN_SQL, mid_dir)
    assert_matches(ss.fhv_staging_view(spark, mid_dir), ss.STAGED_FHV_SQL, mid_dir)


def test_conformed_trips_match_expected_sql(spark, mid_dir):
    assert_matches(ss.conformed_trips_table(spark, mid_dir), ss.CONFORMED_TRIPS_SQL, mid_dir)


def test_fact_and_mart_match_expected_sql(spark, mid_dir):
    assert_matches(ss.trip_fact_table(spark, mid_dir), ss.TRIP_FACT_SQL, mid_dir)
    assert_matches(ss.monthly_zone_revenue_table(spark, mid_dir), ss.MONTHLY_ZONE_REVENUE_SQL,
                   mid_dir)
    assert_matches(ss.vendor_dimension_table(spark, mid_dir), ss.VENDOR_DIMENSION_SQL, mid_dir)
    assert_matches(ss.zone_dimension_table(spark, mid_dir), ss.ZONE_DIMENSION_SQL, mid_dir)


def test_mart_reports_match_expected_sql(spark, mid_dir):
    assert_matches(ss.revenue_row_count(spark, mid_dir), ss.REVENUE_ROW_COUNT_SQL, mid_dir)
    assert_matches(ss.zone_revenue_ranking(spark, mid_dir), ss.ZONE_REVENUE_RANKING_SQL, mid_dir)
    assert_matches(ss.month_trip_total(spark, mid_dir), ss.MONTH_TRIP_TOTAL_SQL, mid_dir)


def test_mart_reports_scan_only_their_months(spark, mid_dir):
    for report in (ss.zone_revenue_ranking, ss.month_trip_total):
        plan = report(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_development_build_holds_one_month_of_the_whole_build(spark, mid_dir):
    small = build_star_schema(spark, mid_dir, run_tests=False, window=DEVELOPMENT_WINDOW, view_prefix="dev_").models
    fact, mart = ss.build_fact(spark, mid_dir), ss.build_mart(spark, mid_dir)
    month = fact.where("date_trunc('month', pickup_datetime) = '2019-01-01'")
    assert 0 < small["fct_trips"].count() == month.count() == small["int_trips"].count()
    assert small["fct_trips"].join(month, "trip_id", "left_anti").isEmpty()
    assert small["monthly_zone_revenue"].count() == mart.where("revenue_month = '2019-01-01'").count()
    assert small["stg_fhv_trips"].count() == ss.fhv_staging_view(spark, mid_dir).count()


def test_contract_rejects_changed_schema(spark, mid_dir):
    fact = ss.build_fact(spark, mid_dir)
    ss.enforce_contract(fact)
    broken = fact.withColumn("trip_distance", F.col("trip_distance").cast("double"))
    try:
        ss.enforce_contract(broken)
    except ss.ContractError:
        pass
    else:
        raise AssertionError("a double trip_distance must break the contract")


def test_dedup_keeps_earliest_dropoff_nulls_last(spark):
    rows = [(1, "2019-01-01 10:00:00", 5, None), (1, "2019-01-01 10:00:00", 5, "2019-01-01 10:20:00"),
            (1, "2019-01-01 10:00:00", 5, "2019-01-01 10:10:00")]
    df = spark.createDataFrame(rows, "v int, p string, z int, d string").withColumn(
        "d", F.col("d").cast("timestamp_ntz"))
    from tripline.operators.dedup import keep_first
    out = keep_first(df, ["v", "p", "z"], [("d", "asc")]).collect()
    assert len(out) == 1 and str(out[0].d) == "2019-01-01 10:10:00"


def test_minutes_crossed_counts_boundaries(spark):
    from tripline.functions.columns import minutes_crossed
    df = spark.sql("select timestamp_ntz'2019-01-01 10:00:59' a, timestamp_ntz'2019-01-01 10:01:01' b")
    assert df.select(minutes_crossed("a", "b").alias("m")).first().m == 1
