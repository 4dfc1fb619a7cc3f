"""Physical layouts for written tables: partitioned and clustered, or evenly split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NUMBER = "_file_number"
PIECES_PER_FILE = 16
UNION_KEEPS_PARTITIONING = "spark.sql.unionOutputPartitioning"


def write_partitioned_clustered(df: DataFrame, path: str, partition_col: str, cluster_col: str,
                                spread_col: str | None = None, files: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``cluster_col`` inside.

    Rows are range-partitioned on (partition, cluster, spread) before writing,
    so one busy day is split over several tasks instead of landing in one, and
    each file holds a contiguous, sorted run of cluster values; Parquet
    statistics then let readers skip row groups by the cluster column as well
    as whole partitions by the partition column.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [partition_col, cluster_col] + ([spread_col] if spread_col else [])
    (df.repartitionByRange(n, *keys)
     .sortWithinPartitions(partition_col, cluster_col)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Overwrite ``path`` with exactly ``files`` Parquet files of near-equal row counts.

    One task must write each file. Shuffled rows take several times the room that they take in Parquet, so
    rows are dealt round-robin into small pieces first, stored beside ``path``, and each task joins its pieces.
    """
    spark, pieces = df.sparkSession, f"{path}_pieces"
    dealt = df.repartition(files * PIECES_PER_FILE).withColumn(FILE_NUMBER, F.spark_partition_id() % files)
    dealt.write.mode("overwrite").partitionBy(FILE_NUMBER).parquet(pieces)
    stored = spark.read.schema(dealt.schema).parquet(pieces)
    parts = [stored.where(F.col(FILE_NUMBER) == number).drop(FILE_NUMBER).coalesce(1) for number in range(files)]
    # Spark may else take parts of one partition each for copartitioned, and write them all as one.
    copartitioned = spark.conf.get(UNION_KEEPS_PARTITIONING, "true")
    spark.conf.set(UNION_KEEPS_PARTITIONING, "false")
    try:
        reduce(DataFrame.union, parts).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(UNION_KEEPS_PARTITIONING, copartitioned)


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Data files under ``path`` with their sizes, from a listing (contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
