"""A growing Parquet table whose rows lie in buckets of their key, for merges that only insert.

Spark knows where a key's rows must be, so a merge moves the batch to the stored rows and never shuffles those,
however many they are. Where equal keys also agree in something coarser, such as a month, the table is partitioned
by that, and a merge reads only the partitions that the batch may repeat.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.operators.load import path_exists

PART = "_part"


class BucketedTable:
    """A table with its files in ``folder``; its name in Spark's catalog follows from that.

    Choose as many ``buckets`` as the table will need one day, since their number must never change. A later
    application that names the same folder and number finds the same rows. Keys must not be NULL.
    ``part`` is a text that rows with equal keys always share and that has few values; it must not be NULL either.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int, part: Column | None = None):
        self.spark, self.folder, self.key, self.buckets = spark, folder, key, buckets
        self.part = F.lit("all") if part is None else part
        label = "".join(c if c.isalnum() else "_" for c in folder.rsplit("/", 1)[-1])
        self.name = f"{label}_{zlib.crc32(folder.encode()):08x}"

    def create(self, schema: StructType) -> None:
        """Create the table unless it exists; files that the folder has already are its rows."""
        if self.spark.catalog.tableExists(self.name):
            return
        columns = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in schema.fields)
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}`{PART}` string) USING parquet PARTITIONED BY (`{PART}`) "
                       f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        if path_exists(self.spark, self.folder):
            self.spark.catalog.recoverPartitions(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name).drop(PART)

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key the table lacks, repeats included, dealt into the table's buckets."""
        parts = [row[0] for row in batch.select(self.part).distinct().collect()]
        stored = self.spark.table(self.name).where(F.col(PART).isin(parts)).select(self.key)
        dealt = batch.repartition(self.buckets, self.key)
        return dealt.join(stored, self.key, "left_anti").select(batch.columns)

    def insert_new(self, batch: DataFrame) -> None:
        """Insert the :func:`new_rows` of ``batch``; running it again inserts nothing."""
        self.new_rows(batch).withColumn(PART, self.part).write.insertInto(self.name)
