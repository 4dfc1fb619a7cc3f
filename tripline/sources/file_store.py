"""Published trip files kept in a folder, one Parquet dataset for each service and URL.

The folder is laid out as ``service=<service>/url=<escaped URL>/``, so Spark itself finds the files of a
listing: services and URLs are partition columns, and a join with the listing leaves out all other files
before any is opened. They also tell for every row which file it came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripline.functions.columns import null_columns
from tripline.operators.load import path_exists
from tripline.sources.files import merged_schema
from tripline.sources.ingest import FileStore

PARTITIONS = ("service", "url")


def folder_file_store(spark: SparkSession, folder: str, service: str,
                      columns: Sequence[tuple[str, str]] = ()) -> FileStore:
    """Serve a service's files from ``folder``, their URL in ``source_url``.

    The files may differ in their columns: all are read by name in one scan, absent ones as NULL.
    ``columns`` (name, type) are there even if no file has them. URLs without a file give no rows, and one
    that is asked for twice is read once.
    """
    files = f"{folder}/service={service}"

    def fetch(urls: DataFrame) -> DataFrame:
        schema = merged_schema(spark, [files]) if path_exists(spark, files) else StructType([])
        own = [field for field in schema.fields if field.name not in PARTITIONS]
        # A URL must stay text, whatever it looks like as a folder name.
        typed = StructType([*own, StructField("url", StringType())])
        stored = spark.read.schema(typed).parquet(files) if own else spark.createDataFrame([], typed)
        wanted = urls.select(F.col("url").alias("_url")).distinct()
        found = stored.join(wanted, stored["url"] == wanted["_url"], "left_semi")
        return null_columns(found.withColumnRenamed("url", "source_url"), columns)

    return fetch
