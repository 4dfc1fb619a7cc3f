"""Compare a Spark result with DuckDB SQL that states the expected result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types",
          "payment_names", "source_files", "ride_messages", "api_pages"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 2):.2f}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_rows_equal(got, expected) -> None:
    """Order-insensitive comparison with a relative tolerance for numbers."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected; first got {g[:3]}; first expected {e[:3]}"
    for gr, er in zip(g, e):
        if len(gr) != len(er) or not all(_same(a, b) for a, b in zip(gr, er)):
            missing = Counter(e) - Counter(g)
            extra = Counter(g) - Counter(e)
            raise AssertionError(
                f"rows differ: got {gr} expected {er}; missing {list(missing)[:5]}; extra {list(extra)[:5]}")


def assert_matches(df, sql: str, data_dir: str) -> None:
    """Same column names and the same multiset of rows (numbers within 1e-6)."""
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_rows_equal([tuple(r) for r in df.collect()], expected)
