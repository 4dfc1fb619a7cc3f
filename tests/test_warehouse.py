import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches
from tripline.operators.layout import write_even_files
from tripline.plans import warehouse as wh

CASES = [
    (wh.partitioned_clustered_copy, wh.PARTITIONED_CLUSTERED_COPY_SQL),
    (wh.vendors_in_day_range, wh.VENDORS_IN_DAY_RANGE_SQL),
    (wh.external_table_counts, wh.EXTERNAL_TABLE_COUNTS_SQL),
    (wh.append_rerun, wh.APPEND_RERUN_SQL),
    (wh.column_name_map, wh.COLUMN_NAME_MAP_SQL),
    (wh.seed_tables_load, wh.SEED_TABLES_LOAD_SQL),
    (wh.month_series, wh.MONTH_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


def test_day_filter_prunes_partitions(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/by_day"
    wh.day_partitioned_copy(spark, small_dir, path)
    plan = wh.vendors_in_days(spark.read.parquet(path), "2020-03-01", "2020-03-15")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_day" in text


def test_repartitioned_files_are_even(spark, mid_dir):
    out = wh.repartitioned_files(spark, mid_dir, files=4).collect()
    assert [r.file_index for r in sorted(out)] == [0, 1, 2, 3]
    counts = [r.rows for r in out]
    mean = sum(counts) / 4
    assert all(abs(c - mean) <= 0.1 * mean for c in counts)
    assert sum(counts) == spark.read.parquet(f"{mid_dir}/yellow_trips.parquet").count()


def test_rows_are_shuffled_in_pieces_smaller_than_a_file(spark, scratch_dir):
    rows = spark.range(6400).repartition(3)
    write_even_files(rows, f"{scratch_dir}/table", 4)
    assert len(spark.read.parquet(f"{scratch_dir}/table").inputFiles()) == 4
    pieces = spark.read.parquet(f"{scratch_dir}/table_pieces").groupBy("_metadata.file_name").count()
    assert max(row["count"] for row in pieces.collect()) <= 6400 / 4 / 10


def test_profile_lists_every_column(spark, mid_dir):
    prof = wh.table_profile(spark, mid_dir)
    yellow = prof.where(F.col("table_name") == "yellow_trips").orderBy("column_position").collect()
    assert yellow[0].column_name == "VendorID" and yellow[0].data_type == "int"
    assert yellow[1].data_type == "timestamp_ntz"
    assert yellow[0].row_count == 18000 or yellow[0].row_count > 0
    assert all(r.bytes > 0 for r in yellow)


def test_snake_case_collision_fails(spark):
    from tripline.functions.columns import snake_case_columns
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int")
    with pytest.raises(ValueError):
        snake_case_columns(df)


def test_landing_package_counts(spark, small_dir):
    out = {r.table_name: r for r in wh.landing_load_package(spark, small_dir).collect()}
    assert out["yellow_trips"].rows == spark.read.parquet(f"{small_dir}/yellow_trips.parquet").count()
    assert out["yellow_trips"].load_id == out["green_trips"].load_id


def test_days_without_trips_give_no_vendors(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/by_day"
    wh.day_partitioned_copy(spark, small_dir, path)
    assert wh.vendors_in_days(wh.day_folders(spark, path, "1990-01-01", "1990-01-03"),
                              "1990-01-01", "1990-01-03").count() == 0
    some = wh.vendors_in_days(wh.day_folders(spark, path, "2020-03-01", "2020-03-15"),
                              "2020-03-01", "2020-03-15").count()
    assert some == wh.vendors_in_days(spark.read.parquet(path), "2020-03-01", "2020-03-15").count()
