"""Typed column helpers: casts, durations, code labels, names and month lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"

# Vendor codes of the trip records and their published names; other codes have none.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Exact three-decimal amount; halves round away from zero."""
    return col_of(c).cast(MONEY)


def safe_cast(c: Column | str, data_type: str, strict: bool = False) -> Column:
    """Cast that turns invalid values into NULL; ``strict`` makes them fail instead."""
    return col_of(c).cast(data_type) if strict else col_of(c).try_cast(data_type)


def code_label(c: Column | str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels with a CASE expression; unmapped codes give NULL."""
    expr = None
    for code, label in labels.items():
        expr = (F.when(col_of(c) == code, F.lit(label)) if expr is None
                else expr.when(col_of(c) == code, F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def vendor_name(c: Column | str) -> Column:
    return code_label(c, VENDOR_NAMES)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 -> 10:01:01 is 1).

    Both ends are truncated to the minute first; the result is negative when
    ``end`` precedes ``start`` and NULL when either is NULL.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col_of(start)),
                            F.date_trunc("minute", col_of(end)))


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a wall-clock or zoned timestamp, read in UTC."""
    return F.unix_seconds(col_of(c).cast("timestamp"))


def in_window(c: Column | str, start, end) -> Column:
    """``start <= c < end``; the end is excluded, unlike ``between``."""
    return (col_of(c) >= F.lit(start)) & (col_of(c) < F.lit(end))


def snake_case(name: str) -> str:
    """snake_case a column name: VendorID -> vendor_id, PULocationID -> pu_location_id."""
    step = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    step = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", step)
    return step.lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; two columns with one target name fail."""
    targets = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for source, target in zip(df.columns, targets):
        if target in seen:
            raise ValueError(f"columns {seen[target]!r} and {source!r} both become {target!r}")
        seen[target] = source
    return df.toDF(*targets)


def null_columns(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Add each absent ``(name, type)`` column as typed NULL; extra columns stay."""
    present = {c.lower() for c in df.columns}
    missing = {n: F.lit(None).cast(t) for n, t in columns if n.lower() not in present}
    return df.withColumns(missing) if missing else df


def dev_sample(df: DataFrame, ts: str, window: tuple[str, str] | None) -> DataFrame:
    """Restrict a model's input to ``[start, end)`` on ``ts`` when a development window is set."""
    if window is None:
        return df
    start, end = window
    return df.where(in_window(ts, F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (wall-clock values are read as UTC)."""
    return F.unix_millis(col_of(c).cast("timestamp"))


def from_epoch_millis(c: Column | str) -> Column:
    """UTC instant from epoch milliseconds."""
    return F.timestamp_millis(col_of(c))


def sort_by_position(df: DataFrame, *positions: int, descending: bool = False) -> DataFrame:
    """Sort by 1-based column positions, as ``ORDER BY 2`` does."""
    cols = [F.col(f"`{df.columns[p - 1]}`") for p in positions]
    return df.orderBy(*[c.desc() if descending else c.asc() for c in cols])
