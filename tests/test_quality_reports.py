import pytest

from tests.compare import assert_matches
from tripline.plans import quality_reports as qr

CASES = [
    (qr.raw_not_null, qr.RAW_NOT_NULL_SQL),
    (qr.raw_accepted_values, qr.RAW_ACCEPTED_VALUES_SQL),
    (qr.raw_non_negative, qr.RAW_NON_NEGATIVE_SQL),
    (qr.location_relationships, qr.LOCATION_RELATIONSHIPS_SQL),
    (qr.trip_freshness, qr.TRIP_FRESHNESS_SQL),
    (qr.fact_contract, qr.FACT_CONTRACT_SQL),
    (qr.key_uniqueness, qr.KEY_UNIQUENESS_SQL),
    (qr.grain_uniqueness, qr.GRAIN_UNIQUENESS_SQL),
    (qr.star_schema_tests, qr.STAR_SCHEMA_TESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, mid_dir, job, sql):
    assert_matches(job(spark, mid_dir), sql, mid_dir)


def test_star_schema_rerun_keeps_counts(spark, small_dir, scratch_dir):
    from tripline.plans.star_schema_run import build_star_schema
    first = build_star_schema(spark, small_dir, folder=scratch_dir, run_tests=False)
    counts1 = sorted(first.row_counts(spark).collect())
    second = build_star_schema(spark, small_dir, folder=scratch_dir, run_tests=True)
    counts2 = sorted(second.row_counts(spark).collect())
    assert counts1 == counts2
    assert second.tests.count() == 33


def test_seeded_faults_fail_checks(spark):
    from tripline.operators import quality as q
    # Made-up rows for the test: one NULL, one negative, one repeated key.
    df = spark.createDataFrame([(1, 5.0), (1, -2.0), (None, 3.0)], "k int, amount double")
    res = {r.column_name: r.failures for r in
           q.union_all([q.not_null(df, "t", ["k"]), q.non_negative(df, "t", ["amount"])]).collect()}
    assert res == {"k": 1, "amount": 1}
    assert q.repeated_values(df, "t", ["k"]).first().failures == 1


def test_freshness_of_an_empty_table_is_an_error(spark):
    from tripline.operators import quality as q
    empty = spark.createDataFrame([], "t timestamp_ntz")
    row = q.freshness(empty, "empty", "t", "2021-01-02 12:00:00").first()
    assert row.newest is None and row.status == "error"
