"""Gapless row numbers, in groups of any size or over a whole table, without gathering rows in one task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized

# A group is numbered in this many independent parts, so the table of part sizes holds at most
# this many rows a group.
PARTS = 1024


def numbered(df: DataFrame, group: str, key: str, ties: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows are spread over hash parts of ``key`` and ``ties``, so that rows without a key of their own are
    spread too; each part is numbered on its own and starts where the parts before it end. The order depends on the rows
    alone, not on how they were partitioned. Rows with a NULL group form a group of their own.
    """
    part = F.pmod(F.xxhash64(key, *ties), F.lit(PARTS))
    parts = df.withColumn("_part", part)
    sizes = parts.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_size_part")).count()
    before = (Window.partitionBy("_group").orderBy("_size_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_group", "_size_part",
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(key, *ties)
    return (parts.withColumn("_row", F.row_number().over(within))
            .join(starts, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_part") == F.col("_size_part")))
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_part", "_size_part", "_group", "_start", "_row"))


def numbered_as_stored(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order in which the rows are stored.

    Spark doesn't read files in the order of their names, in which a sorted table is written, so a table
    just read from Parquet files is numbered by file name and row. Others are numbered by partition.
    """
    try:
        located = df.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    except AnalysisException:
        located = materialized(df.withColumns({
            "_file": F.spark_partition_id().cast("string"),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}))
    starts, start = [], 0
    # Numbers in file names have leading zeros only up to five digits.
    for file, rows in sorted(located.groupBy("_file").count().collect(), key=lambda row: (len(row[0]), row[0])):
        starts.append((file, start))
        start += rows
    firsts = df.sparkSession.createDataFrame(starts, "_first_file string, _first long")
    return (located.join(firsts, F.col("_file") == F.col("_first_file"))
            .withColumn(name, F.col("_first") + F.col("_row")).drop("_file", "_row", "_first_file", "_first"))
