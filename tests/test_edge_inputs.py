"""Inputs at the edges: empty, repeated, failed and odd ones. All values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripline.functions.text import plain_number_text
from tripline.operators.dedup import keep_first
from tripline.operators.load import upsert_by_key, write_replace
from tripline.plans import ingestion, windowed_load
from tripline.sources.ingest import page_records, pages_before_first_empty


def test_number_text_keeps_all_digits(spark):
    values = {14.760000000000002: "14.760000000000002", 1e-11: "0.00000000001", 1e22: "10000000000000000000000",
              12345678.9: "12345678.9", -0.00015: "-0.00015", 10.0: "10", 0.0: "0", 1.5: "1.5"}
    rows = spark.createDataFrame([(value,) for value in values], "x double").select("x", plain_number_text("x")).collect()
    assert {row[0]: row[1] for row in rows} == values


def test_upsert_replaces_null_keys_and_keeps_their_neighbours(spark, scratch_dir):
    schema, path = "zone int, n int, part string", f"{scratch_dir}/table"
    write_replace(spark.createDataFrame([(None, 1, None), (7, 2, None), (8, 3, "a")], schema), path, ["part"])
    for _ in range(2):
        upsert_by_key(spark, path, spark.createDataFrame([(None, 5, None)], schema), ["zone"], "part",
                      f"{scratch_dir}/staged")
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == [(7, 2, None), (8, 3, "a"), (None, 5, None)]


def test_an_empty_first_window_gives_empty_tables(spark, small_dir, scratch_dir):
    window = {"start": "1990-01-01", "end": "1990-02-01", "root": scratch_dir}
    assert windowed_load.windowed_staging(spark, small_dir, **window).count() == 0
    assert windowed_load.daily_payment_report(spark, small_dir, **window).count() == 0


def test_months_all_done_are_all_skipped(spark, small_dir, scratch_dir):
    rows = ingestion.resumable_ingest(spark, small_dir, "2019-01", "2019-02", ("2019-01", "2019-02"), scratch_dir).collect()
    assert sorted(map(tuple, rows)) == [("2019-01", "skipped", 0), ("2019-02", "skipped", 0)]


def test_a_page_that_is_no_json_array_fails_the_run(spark):
    pages = [("a", 1, "[{}]"), ("a", 2, "<html>502</html>"), ("a", 3, "[]"), ("a", 4, "<html>")]
    table = spark.createDataFrame(pages, "endpoint string, page_number int, body string")
    with pytest.raises(Exception, match="not a JSON array: page 2 of a"):
        page_records(pages_before_first_empty(table)).collect()
    assert page_records(pages_before_first_empty(table.where("page_number <> 2"))).count() == 1


def test_deduplication_limits_groups_before_the_exchange(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    first = keep_first(rows, ["k"], [("id", "desc")])
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and plan.rindex("WindowGroupLimit") > plan.index("Exchange")
    assert sorted(row["id"] for row in first.collect()) == [997, 998, 999]
