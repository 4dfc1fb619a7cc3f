"""Named input tables stored as one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips")
SEED_TABLES = ("taxi_zones", "payment_types", "payment_names")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; projections and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))
