"""Parquet tables whose partitions are entries in Spark's catalog.

New content of a partition is written to a fresh folder; then the catalog entry is pointed at it. Readers see
the old or the new partition, never a half-written one, and a load that stops on the way has lost nothing:
running it again gives the same table. Partitions without rows are dropped from the catalog.

The catalog must outlive the session for the table to do so, as a Hive metastore does. Folders that no entry
names any more stay until their owner removes them.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.operators.load import NULL_PARTITION, write_replace


def _quoted(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A table partitioned by one text column, with its files below ``folder``.

    Its name in the catalog follows from the folder, unless given.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_col: str, name: str | None = None):
        self.spark, self.folder, self.partition_col = spark, folder, partition_col
        label = "".join(c if c.isalnum() else "_" for c in folder.rsplit("/", 1)[-1])
        self.name = name or f"{label}_{zlib.crc32(folder.encode()):08x}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        """Create the table unless it exists, and add columns of ``schema`` that it lacks."""
        declared = {field.name: f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields}
        if not self.exists():
            self.spark.sql(f"CREATE TABLE {self.name} ({', '.join(declared.values())}) USING parquet "
                           f"PARTITIONED BY (`{self.partition_col}`) LOCATION {_quoted(self.folder + '/unpartitioned')}")
        added = [text for name, text in declared.items() if name not in self.rows().columns]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(added)})")

    def adopt(self, path: str) -> None:
        """Take in the partitions of a folder that is laid out by the partition column."""
        stored = self.spark.read.option("mergeSchema", "true").parquet(path)
        self.create(stored.schema)
        self._point_at(path, self._values(stored))

    def rows(self, partitions: Sequence[str | None] | None = None) -> DataFrame:
        """The stored rows; only those of some partitions, if named."""
        stored = self.spark.table(self.name)
        return stored if partitions is None else stored.where(self._lies_in(partitions))

    def replace(self, content: DataFrame, affected: Sequence[str | None]) -> None:
        """Make ``content`` all that the ``affected`` partitions hold. It may read the table itself."""
        self.create(content.schema)
        version = f"{self.folder}/{uuid.uuid4().hex}"
        write_replace(content, version, [self.partition_col], spread=self.partition_col)
        written = self._values(self.spark.read.schema(content.schema).parquet(version))
        self._point_at(version, written)
        for value in set(affected) - set(written):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self._spec(value)})")

    def refresh_window(self, fresh: DataFrame, time_col: str, start: Column, end: Column,
                       partitions: Sequence[str | None]) -> None:
        """Delete the rows with ``start <= time_col < end`` and insert those of ``fresh``.

        ``partitions`` are all that the window touches. A window without fresh rows stays empty.
        """
        within = (F.col(time_col) >= start) & (F.col(time_col) < end)
        content = fresh.where(within)
        if self.exists():
            outside = self.rows(partitions).where(~within | F.col(time_col).isNull())
            content = content.unionByName(outside.select(*[c for c in outside.columns if c in fresh.columns]),
                                          allowMissingColumns=True)
        self.replace(content, partitions)

    def upsert(self, batch: DataFrame, key: str) -> None:
        """Replace the rows that share their key with a batch row, and insert the rest of the batch.

        A key must always lie in the same partition, so only those of the batch are read and written.
        """
        partitions = self._values(batch)
        if partitions:
            keys = batch.select(F.col(key).alias("_key")).distinct()
            kept = self.rows(partitions).join(keys, F.col(key) == F.col("_key"), "left_anti")
            self.replace(kept.unionByName(batch, allowMissingColumns=True), partitions)

    def delete_insert(self, batch: DataFrame, key: str) -> None:
        """Replace the rows that share their key with a batch row, in whatever partition they lie."""
        keys = batch.select(F.col(key).alias("_key")).distinct()
        same_key = F.col(key).eqNullSafe(F.col("_key"))
        held = self.rows().join(keys, same_key, "left_semi")
        partitions = sorted({*self._values(held), *self._values(batch)}, key=str)
        kept = self.rows(partitions).join(keys, same_key, "left_anti")
        self.replace(kept.unionByName(batch, allowMissingColumns=True), partitions)

    def _values(self, rows: DataFrame) -> list[str | None]:
        return [row[0] for row in rows.select(F.col(self.partition_col).cast("string")).distinct().collect()]

    def _lies_in(self, partitions: Sequence[str | None]) -> Column:
        named = F.col(self.partition_col).isin([value for value in partitions if value is not None])
        return named | F.col(self.partition_col).isNull() if None in partitions else named

    def _spec(self, value: str | None) -> str:
        return f"`{self.partition_col}` = {_quoted(value)}"

    def _point_at(self, path: str, values: Sequence[str | None]) -> None:
        for value in values:
            place = _quoted(f"{path}/{self.partition_col}={NULL_PARTITION if value is None else value}")
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self._spec(value)}) LOCATION {place}")
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({self._spec(value)}) SET LOCATION {place}")
