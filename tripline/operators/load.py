"""Load strategies for Parquet tables stored as folders.

Plain Parquet folders have no MERGE, UPDATE or DELETE, and overwriting a folder
that the same plan reads destroys the input. Every strategy that rewrites
existing rows therefore stages its result in a fresh folder first and only
then replaces the affected partitions of the target, each in one Spark write.
One writer per table is assumed, as with a scheduled loader that runs loads one
at a time; the swap of several partitions is not atomic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as error:  # the reader reports a missing folder as an analysis error
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error) \
                or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return False
        raise


# Folder name that Spark gives to rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Upper bound of rows per written file, so a busy partition becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


def laid_out(df: DataFrame, partition_by: Sequence[str], spread: str | None) -> DataFrame:
    """Bring the rows of a partition together before a partitioned write.

    Each task then writes into few partitions, instead of a small file into every
    one. Adaptive execution splits a partition that holds very many rows and
    merges small ones. Without ``spread`` rows stay where they are.
    """
    if not partition_by or spread is None:
        return df
    return df.hint("rebalance", *[F.col(column) for column in partition_by])


def write_replace(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  spread: str | None = None) -> None:
    """Rebuild the table at ``path`` in full."""
    writer = laid_out(df, partition_by, spread).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.parquet(path)


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows; running the same batch twice stores it twice."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               mode: str = "overwrite", properties: dict | None = None) -> None:
    """Replace (or append to) a database table in batches of ``batch_size`` rows.

    Each task opens its own connection and inserts its partition in batches, so
    the load runs in parallel; repartition first to bound the connections.
    """
    (df.write.mode(mode).option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def swap_partitions(spark: SparkSession, staged_path: str, target_path: str,
                    partition_col: str, emptied: Sequence = (), schema=None) -> None:
    """Replace the target's partitions present in the staged table, then empty ``emptied``.

    Dynamic partition overwrite rewrites exactly the partitions the staged rows
    fall in and leaves all others untouched. Partitions listed in ``emptied``
    lost all their rows; each is overwritten with an empty file of the table's
    schema, so it reads as empty.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    staged = reader.parquet(staged_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target_path))
    body = staged.drop(partition_col).limit(0)
    for value in emptied:
        name = NULL_PARTITION if value is None else value
        body.write.mode("overwrite").parquet(f"{target_path}/{partition_col}={name}")


def rewrite_partitions(spark: SparkSession, target_path: str, partition_col: str,
                       content: DataFrame, affected: Sequence, staging_path: str,
                       spread: str | None = None) -> None:
    """Make ``content`` the whole new content of the ``affected`` partitions.

    ``content`` usually reads the target itself, so it is first written to a
    fresh staging folder; only then are the target's partitions replaced.
    """
    write_replace(content, staging_path, [partition_col], spread)
    staged = spark.read.schema(content.schema).parquet(staging_path)
    # As text, since a stored day reads back as a date but may come as a string.
    kept = {row[0] for row in staged.select(F.col(partition_col).cast("string")).distinct().collect()}
    emptied = [part for part in affected if (part if part is None else str(part)) not in kept]
    swap_partitions(spark, staging_path, target_path, partition_col, emptied, content.schema)


def upsert_by_key(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str],
                  partition_col: str, staging_path: str,
                  partition_follows_key: bool = False, spread: str | None = None) -> None:
    """Merge ``batch`` into the target: rows with a matching key are replaced, others inserted.

    Only partitions that receive batch rows or hold an old version of a batch
    key are rewritten. When ``partition_follows_key`` (the key fixes the
    partition, as a trip key that embeds its pickup time fixes the month), the
    batch alone names them. Otherwise a semi join of the target's key and
    partition columns (a pruned scan) with the batch keys finds the old versions.
    NULL is a key and a partition like any other.
    """
    batch_keys = batch.select(*[F.col(key).alias(f"_new_{key}") for key in keys]).distinct()
    same_key = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys])
    target = spark.read.option("mergeSchema", "true").parquet(target_path)
    parts = batch.select(partition_col).distinct()
    if not partition_follows_key:
        old_parts = target.select(*keys, partition_col).join(batch_keys, same_key, "left_semi")
        parts = parts.union(old_parts.select(partition_col).distinct()).distinct()
    affected = sorted({r[0] for r in parts.collect()}, key=str)
    rewritten = F.col(partition_col).isin([part for part in affected if part is not None])
    if None in affected:
        rewritten = rewritten | F.col(partition_col).isNull()
    kept = target.where(rewritten).join(batch_keys, same_key, "left_anti")
    # New batch columns are appended to the table; earlier rows read them as NULL.
    added = [c for c in batch.columns if c not in target.columns]
    content = kept.unionByName(batch, allowMissingColumns=True).select(*target.columns, *added)
    if partition_follows_key:
        # Each of these partitions has rows of the batch, so none is emptied. Spark itself stages a dynamic
        # overwrite until all tasks have read their input.
        (laid_out(content, [partition_col], spread).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(partition_col).parquet(target_path))
        return
    rewrite_partitions(spark, target_path, partition_col, content, affected, staging_path, spread)
