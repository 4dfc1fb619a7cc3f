import pytest

from tests.compare import assert_matches
from tripline.plans import ingestion as ing

CASES = [
    (ing.monthly_range_ingest, ing.MONTHLY_RANGE_INGEST_SQL),
    (ing.resumable_ingest, ing.RESUMABLE_INGEST_SQL),
    (ing.parquet_scan_skip_broken, ing.PARQUET_SCAN_SKIP_BROKEN_SQL),
    (ing.paged_json_ingest, ing.PAGED_JSON_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


def test_resume_skips_converted_months(spark, small_dir, scratch_dir):
    from tripline.sources.ingest import convert_months, table_file_store
    listing = spark.read.parquet(f"{small_dir}/source_files.parquet")
    store = table_file_store(spark.read.parquet(f"{small_dir}/fhv_trips.parquet"))
    out = f"{scratch_dir}/fhv"
    first = {r.year_month: r for r in convert_months(spark, listing, store, "fhv", "2019-01",
                                                     "2019-12", out).collect()}
    written = spark.read.parquet(out).count()
    second = {r.year_month: r for r in convert_months(spark, listing, store, "fhv", "2019-01",
                                                      "2019-12", out).collect()}
    assert spark.read.parquet(out).count() == written
    for ym, r in first.items():
        if r.status == "ok":
            assert second[ym].status == "skipped"
        if r.status == "failed":
            assert second[ym].status == "failed"


def test_stop_at_first_empty_page(spark):
    from tripline.sources.ingest import page_records, pages_before_first_empty
    # Made-up API pages for the test: page 3 is empty, page 4 is a stray non-empty page.
    rec = '[{"vendor_name": "A", "total_amt": 1.5, "extra_field": 1}]'
    pages = spark.createDataFrame(
        [("e", 1, rec), ("e", 2, rec), ("e", 3, "[]"), ("e", 4, rec)],
        "endpoint string, page_number int, body string")
    got = page_records(pages_before_first_empty(pages)).collect()
    assert sorted(r.page_number for r in got) == [1, 2]
    assert got[0].tip_amt is None and got[0].total_amt == 1.5


def test_no_readable_file_fails(spark):
    from tripline.sources.ingest import scan_skip_broken, table_file_store
    listing = spark.createDataFrame([("fhv", "2019-01", "u1", 10)],
                                    "service string, year_month string, url string, size_bytes bigint")
    store = table_file_store(spark.createDataFrame([("u1",)], "source_url string"))
    with pytest.raises(FileNotFoundError):
        scan_skip_broken(listing, store, "fhv")


def test_every_month_missing_lands_an_empty_table(spark, mid_dir, scratch_dir):
    import glob
    out = ing.monthly_range_ingest(spark, mid_dir, services=("green",), start="2020-11",
                                   end="2020-12", root=scratch_dir).collect()
    assert [(r.status, r.rows) for r in out] == [("missing", 0)]
    landed = glob.glob(f"{scratch_dir}/ingestion/*/trips")
    assert len(landed) == 1 and spark.read.parquet(landed[0]).count() == 0
