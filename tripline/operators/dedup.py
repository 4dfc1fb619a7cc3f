"""Keep one row per key, chosen by an ordering.

Spark limits each partition to the first row per key before the exchange
(``WindowGroupLimit``), so a key that holds a third of all rows sends one row per
partition across the network, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.columns import col_of


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first by ``order``, NULLs last in every field.

    ``order`` holds ``(column, 'asc' | 'desc')`` pairs. Remaining ties go to the
    row smallest in ``tie_break`` (default: every other column, in order), so the
    result does not depend on input order. NULL keys form a group of their own.
    """
    ordered = [name for name, _ in order]
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in ordered]
    sort = [col_of(name).desc_nulls_last() if direction == "desc" else col_of(name).asc_nulls_last()
            for name, direction in [*order, *[(c, "asc") for c in tie_break or keys[:1]]]]
    best = Window.partitionBy(*[col_of(key) for key in keys]).orderBy(*sort)
    return df.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
