"""Stable shard numbers by jump consistent hashing.

A key walks an endless series of jumps 0 = j0 < j1 < j2 < ... that depends on the key alone; its
shard among ``n`` is the last jump below ``n``. A shard appended to ``n`` therefore takes exactly
the keys that jump onto it, about one in ``n + 1``, and no key moves between old shards. There is
no ring or table to store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.numbering import numbered
from tripline.sources.tables import read_table

SHARDS = 8


def shard_of(key: Column | str, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0. NULL is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.col(key) if isinstance(key, str) else key

    def jump(state: Column, _: Column) -> Column:
        # A draw in (0, 1] that depends on the key and the shard it stands on.
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(2 ** 53))
        target = F.floor((state["next"] + 1) / draw)
        return (F.when(state["next"] < shards,
                       F.struct(state["next"].alias("shard"), target.alias("next")))
                .otherwise(state))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int = SHARDS, name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row; ready for ``write.partitionBy(name)``."""
    return df.withColumn(name, shard_of(key, shards))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document by its ID, with its place in the shard and its shard after growth.

    ``size`` counts the text's UTF-8 bytes plus one and ``text_crc32`` is the text's checksum; a
    NULL text counts as empty. ``slot`` numbers a shard's rows from 0 without gaps. The law is
    ``key``: only the ID and the number of shards decide. An empty table gives no rows.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                            shard_of("doc_id", SHARDS).alias("shard"),
                            shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
    placed = numbered(rows, "shard", "doc_id", ["text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
