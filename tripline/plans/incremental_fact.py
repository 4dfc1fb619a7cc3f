"""Incremental loading of the trip fact.

The first run writes the whole fact. Later runs take only trips picked up
strictly after the stored maximum pickup time and merge them by ``trip_id``:
a stored row with the same key is replaced, other rows are inserted. The fact
is partitioned by pickup month, so a merge rewrites only the months that
receive rows. Rows at or below the stored maximum never load, even when they
are new, and a stray far-future pickup blocks later loads; that is the price of
a high-water mark, kept deliberately so the load stays a cheap range filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.load import path_exists, upsert_by_key, write_replace
from tripline.plans.star_schema import FCT_TRIPS_CONTRACT, enforce_contract

PARTITION = "pickup_month"
CONTRACT_COLUMNS = [name for name, _ in FCT_TRIPS_CONTRACT]


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact, contract columns first, then any appended columns."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    extra = [c for c in df.columns if c not in CONTRACT_COLUMNS and c != PARTITION]
    return df.select(*CONTRACT_COLUMNS, *extra)


def load_fact(spark: SparkSession, target_path: str, fact: DataFrame, staging_path: str,
              allow_new_columns: bool = False) -> int:
    """Load ``fact`` into the target incrementally; returns rows offered to the merge.

    The contract columns are validated before anything is written. Extra columns
    are rejected unless ``allow_new_columns``; when allowed they are appended
    to the stored schema.
    """
    enforce_contract(fact.select(*CONTRACT_COLUMNS))
    extra = [c for c in fact.columns if c not in CONTRACT_COLUMNS]
    if extra and not allow_new_columns:
        raise ValueError(f"new columns {extra} need allow_new_columns=True")
    stamped = fact.withColumn(PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))
    if not path_exists(spark, target_path):
        write_replace(stamped, target_path, [PARTITION], spread="trip_id")
        return -1
    high_water = spark.read.parquet(target_path).agg(
        F.max("pickup_datetime").cast("string")).first()[0]
    if high_water is None:
        write_replace(stamped, target_path, [PARTITION], spread="trip_id")
        return -1
    # As text, the wall-clock time never passes through the host's time zone.
    fresh = stamped.where(F.col("pickup_datetime") > F.lit(high_water).cast("timestamp_ntz"))
    # trip_id hashes the pickup time, so a key's month never changes.
    upsert_by_key(spark, target_path, fresh, ["trip_id"], PARTITION, staging_path,
                  partition_follows_key=True, spread="trip_id")
    return 0


def merge_fact(spark: SparkSession, target_path: str, batch: DataFrame, staging_path: str) -> None:
    """Merge fact rows by ``trip_id``: matching stored rows are replaced, others inserted.

    Only the pickup months that receive batch rows, or hold an old version of a
    batch key, are rewritten; merging the same batch again changes nothing.
    """
    enforce_contract(batch.select(*CONTRACT_COLUMNS))
    stamped = batch.withColumn(PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))
    upsert_by_key(spark, target_path, stamped, ["trip_id"], PARTITION, staging_path,
                  partition_follows_key=True, spread="trip_id")
