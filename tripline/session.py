"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Trip times are wall-clock values and message times are UTC instants; every
# job reads and renders them in UTC so results do not depend on the host zone.
SESSION_TIME_ZONE = "UTC"
# Parts that a new stream's state has at most, or as many as there are cores.
STATE_PARTITIONS = 16


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC rendering and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A message that repeats a field is still a JSON object; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start new streams with no more parts of state than can be worked on at once.

    Every micro-batch opens and commits every part, however few rows it brings. A stream that goes on from
    a checkpoint keeps the number it has.
    """
    key = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    spark.conf.set(key, str(min(int(configured), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, configured)


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder that holds written tables.

    An explicit ``root`` wins; otherwise the cluster's shared
    ``spark.checkpoint.dir`` is used, so executors and the driver see the same
    files; failing that, the session's warehouse folder, where Spark keeps its
    own managed tables.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir", None)
    if not configured:
        raise RuntimeError(
            "no storage folder: pass root= or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/") + "/tripline"


def run_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run of job ``name``; runs never share files."""
    return f"{storage_root(spark, root)}/{name}/{uuid.uuid4().hex}"


def checkpoint_folder(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/_lineage")
