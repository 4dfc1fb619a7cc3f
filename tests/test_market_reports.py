import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches
from tripline.plans import market_reports as reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_expected_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches(reports.service_market_share(spark, path), reports.SERVICE_MARKET_SHARE_SQL, path)
    assert_matches(reports.quarterly_revenue_growth(spark, path), reports.QUARTERLY_REVENUE_GROWTH_SQL, path)


def test_payment_methods_merge_whatever_their_spelling(spark, scratch_dir):
    # Made-up API records; the stray page after the empty one doesn't count.
    def page(number, *methods):
        return 1, "trips", number, json.dumps([{"payment_type": method, "total_amt": 2.5} for method in methods])

    pages = [page(1, "Cash", " CASH ", None), page(2, "credit  card", "\t", "unknown"), page(3), page(4, "stray")]
    spark.createDataFrame(pages, "page_id long, endpoint string, page_number int, body string").write.parquet(f"{scratch_dir}/api_pages.parquet")
    rows = reports.api_payment_report(spark, scratch_dir, scratch_dir).collect()
    assert {row.payment_method: (row.trips, row.takings, row.tips) for row in rows} == {
        "cash": (2, 5.0, 0.0), "credit  card": (1, 2.5, 0.0), "unknown": (3, 7.5, 0.0)}
    assert sum(row.trip_share for row in rows) == pytest.approx(1.0)


def test_all_trips_of_the_api_are_reported(spark, small_dir, scratch_dir):
    report = reports.api_payment_report(spark, small_dir, scratch_dir)
    assert report.agg(F.sum("trips")).first()[0] == reports.paged_json_ingest(spark, small_dir, scratch_dir).count() > 0
