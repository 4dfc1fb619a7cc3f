"""Data-quality checks that return their findings as DataFrames.

Every check yields rows of ``(table_name, column_name, check, failures)``;
``with_status`` adds 'pass' or 'fail'. Row-level checks on one table share a
single aggregation (one scan computes every column's count), and the result is
unpivoted into one row per column. Checks that compare values across rows
(uniqueness, grains, relationships) are aggregations with map-side partial
counts, so a value repeated a billion times never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RESULT_COLUMNS = ["table_name", "column_name", "check", "failures"]


def _unpivot(counts: DataFrame, table: str, check: str, columns: Sequence[str]) -> DataFrame:
    """One row per column from a one-row frame of per-column counts named like the columns."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("failures"))
             for c in columns]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", F.lit(check).alias("check"),
        "r.failures")


def count_by_column(df: DataFrame, table: str, check: str,
                    predicates: dict[str, Column]) -> DataFrame:
    """Rows matching each column's predicate, all columns in one aggregation."""
    counts = df.agg(*[F.count_if(p).alias(c) for c, p in predicates.items()])
    return _unpivot(counts, table, check, list(predicates))


def not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows where the column is NULL."""
    return count_by_column(df, table, "not_null", {c: F.col(c).isNull() for c in columns})


def non_negative(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows below zero; NULL passes."""
    return count_by_column(df, table, "non_negative", {c: F.col(c) < 0 for c in columns})


def positive(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows at or below zero; NULL passes."""
    return count_by_column(df, table, "positive", {c: F.col(c) <= 0 for c in columns})


def accepted_rows(df: DataFrame, table: str, allowed: dict[str, Sequence]) -> DataFrame:
    """Rows whose non-NULL value is outside the column's accepted list."""
    return count_by_column(df, table, "accepted_values",
                           {c: F.col(c).isNotNull() & ~F.col(c).isin(list(v))
                            for c, v in allowed.items()})


def accepted_distinct(df: DataFrame, table: str, column: str, allowed: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
    counts = bad.agg(F.count_distinct(column).alias(column))
    return _unpivot(counts, table, "accepted_values", [column])


def repeated_values(df: DataFrame, table: str, columns: Sequence[str], check: str = "unique",
                    label: str | None = None) -> DataFrame:
    """Distinct non-NULL values (or combinations) held by more than one row."""
    keyed = df.select(*columns)
    if len(columns) == 1:
        keyed = keyed.where(F.col(columns[0]).isNotNull())
    label = label or ",".join(columns)
    repeats = (keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias(label)))
    return _unpivot(repeats, table, check, [label])


def orphans(child: DataFrame, table: str, columns: Sequence[str], parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Non-NULL child keys with no parent row: failing rows and distinct orphan IDs.

    Rows are counted per ID first, so only the few distinct IDs are joined to the
    parent, however many rows share one.
    """
    keys = parent.select(F.col(parent_key).alias("_parent")).distinct()
    kind = parent.schema[parent_key].dataType
    ids = child.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("id"))
                                           for c in columns])).alias("r")).select("r.*")
    checked = child.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, columns))).alias("column_name"), F.lit(None).cast(kind).alias("id"),
        F.lit(0).cast("bigint").alias("count"))
    counts = ids.groupBy("column_name", "id").count().union(checked)
    lost = F.col("id").isNotNull() & F.col("_parent").isNull()
    return (counts.join(keys, F.col("id") == F.col("_parent"), "left").groupBy("column_name")
            .agg(F.sum(F.when(lost, F.col("count")).otherwise(0)).alias("failures"),
                 F.count_if(lost).alias("orphan_ids"))
            .select(F.lit(table).alias("table_name"), "column_name", F.lit("relationships").alias("check"),
                    "failures", "orphan_ids"))


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' when there are no failures, else 'fail'."""
    return results.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scalar_check(actual: DataFrame, expected: int) -> DataFrame:
    """Compare a one-value query with an expected value: (actual, expected, status)."""
    return actual.select(F.col(actual.columns[0]).cast("bigint").alias("actual")).select(
        "actual", F.lit(expected).cast("bigint").alias("expected"),
        F.when(F.col("actual") == expected, "pass").otherwise("fail").alias("status"))


def freshness(df: DataFrame, table: str, ts: str, as_of: str, warn_hours: float = 24,
              error_hours: float = 48) -> DataFrame:
    """Age in hours of the newest ``ts`` relative to ``as_of``; warn and error limits.

    A table with no timestamp at all has no fresh data and reports 'error'.
    """
    newest = df.agg(F.max(ts).alias("newest"))
    age = (F.unix_seconds(F.lit(as_of).cast("timestamp"))
           - F.unix_seconds(F.col("newest").cast("timestamp"))) / 3600.0
    return newest.select(F.lit(table).alias("table_name"), "newest", age.alias("age_hours")).select(
        "table_name", "newest", "age_hours",
        F.when(F.col("newest").isNull() | (F.col("age_hours") > error_hours), "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass").alias("status"))
