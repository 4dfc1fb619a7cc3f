"""Brute-force and plan checks for the operators that carry the heavy work."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tripline.operators.dedup import keep_first


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def test_keep_first_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Made-up rows for the test: a third share one key; values repeat and include NULLs.
        key = 0 if i % 3 == 0 else rng.choice([1, 2, 3, None])
        rows.append((key, rng.choice([None, 5, 3, 9]), rng.choice([None, 1.5, 2.5]),
                     rng.choice([None, "a", "b"])))
    df = spark.createDataFrame(rows, "k int, d int, x double, s string").repartition(8)
    got = keep_first(df, ["k"], [("d", "asc")]).collect()
    best = {}
    for r in rows:
        rank = (_nulls_last(r[1]), _nulls_last(r[2]), _nulls_last(r[3]))
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    assert_rows_equal([tuple(r) for r in got], [v[1] for v in best.values()])


def test_keep_first_descending_keeps_latest(spark):
    rows = [(1, dt.datetime(2020, 1, 1), "old"), (1, dt.datetime(2020, 2, 1), "new"),
            (1, None, "none")]
    df = spark.createDataFrame(rows, "k int, t timestamp, v string")
    assert keep_first(df, ["k"], [("t", "desc")]).first().v == "new"


def _brute_sessions(events, gap):
    out = []
    by_zone = {}
    for zone, t in events:
        by_zone.setdefault(zone, []).append(t)
    for zone, ts in by_zone.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((start, prev + dt.timedelta(seconds=gap), zone, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((start, prev + dt.timedelta(seconds=gap), zone, n))
    return out


def test_fact_plan_broadcasts_lookups_and_runs_no_python(spark, small_dir):
    from tripline.plans.star_schema import build_mart
    plan = build_mart(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_window_predicate_reaches_both_scans(spark, small_dir):
    from tripline.plans.windowed_load import staged_window
    plan = staged_window(spark, small_dir, "2019-06-01", "2019-07-01") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-06-01T00:00)" in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-06-01T00:00)" in plan
