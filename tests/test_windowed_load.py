from pyspark.sql import functions as F

from tests.compare import assert_matches, assert_rows_equal
from tripline.plans import windowed_load as wl


def test_staging_matches_expected_sql(spark, mid_dir):
    assert_matches(wl.windowed_staging(spark, mid_dir), wl.WINDOWED_STAGING_SQL, mid_dir)


def test_report_matches_expected_sql(spark, mid_dir):
    assert_matches(wl.daily_payment_report(spark, mid_dir), wl.DAILY_PAYMENT_REPORT_SQL, mid_dir)


def test_checks_match_expected_sql(spark, mid_dir):
    assert_matches(wl.windowed_load_checks(spark, mid_dir), wl.WINDOWED_LOAD_CHECKS_SQL, mid_dir)
    assert_matches(wl.custom_duplicate_check(spark, mid_dir), wl.CUSTOM_DUPLICATES_SQL, mid_dir)


def test_delete_insert_matches_expected_sql(spark, mid_dir):
    assert_matches(wl.delete_insert_zones(spark, mid_dir), wl.DELETE_INSERT_ZONES_SQL, mid_dir)


def test_adjacent_windows_equal_one_build_and_rerun_is_noop(spark, small_dir, scratch_dir):
    store = wl.WindowedStore(spark, scratch_dir + "/a")
    for start, end in [("2019-01-01", "2019-07-01"), ("2019-07-01", "2020-01-01")]:
        store.refresh_staging(wl.staged_window(spark, small_dir, start, end), start, end)
    split = [tuple(r) for r in store.staging_table().collect()]
    store.refresh_staging(wl.staged_window(spark, small_dir, "2019-07-01", "2020-01-01"),
                          "2019-07-01", "2020-01-01")
    rerun = [tuple(r) for r in store.staging_table().collect()]
    whole = wl.WindowedStore(spark, scratch_dir + "/b")
    whole.refresh_staging(wl.staged_window(spark, small_dir, "2019-01-01", "2020-01-01"),
                          "2019-01-01", "2020-01-01")
    assert_rows_equal(split, [tuple(r) for r in whole.staging_table().collect()])
    assert_rows_equal(rerun, split)


def test_refresh_with_no_rows_empties_the_window(spark, small_dir, scratch_dir):
    store = wl.WindowedStore(spark, scratch_dir)
    store.refresh_staging(wl.staged_window(spark, small_dir, "2019-01-01", "2021-01-01"),
                          "2019-01-01", "2021-01-01")
    before = store.staging_table()
    outside = before.where(~((F.col("pickup_datetime") >= "2019-06-01")
                             & (F.col("pickup_datetime") < "2019-07-01"))).count()
    empty = wl.staged_window(spark, small_dir, "2019-06-01", "2019-07-01").limit(0)
    store.refresh_staging(empty, "2019-06-01", "2019-07-01")
    after = store.staging_table()
    assert after.count() == outside
    assert after.where(F.date_format("pickup_datetime", "yyyy-MM") == "2019-06").count() == 0


def test_whole_run_matches_expected_sql_and_rerun_appends(spark, mid_dir, scratch_dir):
    first = wl.windowed_load_run(spark, mid_dir, folder=scratch_dir)
    assert_matches(first, wl.WINDOWED_LOAD_RUN_SQL, mid_dir)
    counts1 = {r.asset: r.rows for r in first.collect()}
    counts2 = {r.asset: r.rows for r in wl.windowed_load_run(spark, mid_dir, folder=scratch_dir).collect()}
    assert counts2["ingestion.trips"] == 2 * counts1["ingestion.trips"]
    for asset in ("ingestion.payment_lookup", "staging.trips", "reports.trips_report"):
        assert counts2[asset] == counts1[asset]
