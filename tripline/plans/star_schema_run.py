"""Whole star-schema build in dependency order, then its data tests.

Seeds are loaded as typed tables, staging models are published as views,
the conformed trips, dimensions and mart are written as tables, and the fact
is loaded incrementally (a full build on the first run). After every model is
built the 33 data tests run and their report is stored; a strict run fails
after writing the report when any test fails.

A development build does the same in a folder of its own, with street-hail
trips limited to a short window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.columns import dev_sample
from tripline.operators.load import write_replace
from tripline.plans import star_schema as ss
from tripline.plans.incremental_fact import load_fact, read_fact
from tripline.sources.tables import read_table

SEED_TYPES = {
    "taxi_zones": [("locationid", "int"), ("borough", "string"), ("zone", "string"),
                   ("service_zone", "string")],
    "payment_types": [("payment_type", "int"), ("description", "string")],
}
MODEL_KINDS = [("stg_green_trips", "view"), ("stg_yellow_trips", "view"),
               ("stg_fhv_trips", "view"), ("int_trips", "table"), ("dim_zones", "table"),
               ("fct_trips", "incremental"), ("dim_vendors", "table"),
               ("monthly_zone_revenue", "table"), ("payment_types", "seed"),
               ("taxi_zones", "seed")]
DEVELOPMENT_WINDOW = ("2019-01-01", "2019-02-01")


class DataTestFailure(RuntimeError):
    """At least one data test failed; the report was written first."""


@dataclass
class StarSchemaRun:
    folder: str
    models: dict[str, DataFrame] = field(default_factory=dict)
    tests: DataFrame | None = None

    def row_counts(self, spark: SparkSession) -> DataFrame:
        rows = [(name, kind, self.models[name].count()) for name, kind in MODEL_KINDS]
        return spark.createDataFrame(rows, "model string, kind string, rows bigint")


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None,
                      folder: str | None = None, run_tests: bool = True,
                      strict: bool = False, window: tuple[str, str] | None = None,
                      view_prefix: str = "") -> StarSchemaRun:
    """Build every model into ``folder`` (a fresh run folder by default).

    ``window`` limits green and yellow trips to pickups in ``[start, end)``. ``view_prefix``
    keeps the staging views of one target apart from another's.
    """
    session.prepare(spark)
    folder = folder or session.run_folder(spark, "star_schema_run", root)
    run = StarSchemaRun(folder)
    for seed, columns in SEED_TYPES.items():
        typed = read_table(spark, data_dir, seed).select(
            *[F.col(c).cast(t).alias(c) for c, t in columns])
        write_replace(typed, f"{folder}/seeds/{seed}")
        run.models[seed] = spark.read.parquet(f"{folder}/seeds/{seed}")
    green = ss.stage_green(read_table(spark, data_dir, "green_trips"))
    yellow = ss.stage_yellow(read_table(spark, data_dir, "yellow_trips"))
    views = {"stg_green_trips": dev_sample(green, "pickup_datetime", window),
             "stg_yellow_trips": dev_sample(yellow, "pickup_datetime", window),
             "stg_fhv_trips": ss.stage_fhv(read_table(spark, data_dir, "fhv_trips"))}
    for name, df in views.items():
        df.createOrReplaceTempView(view_prefix + name)
        run.models[name] = spark.table(view_prefix + name)
    trips = ss.conform_trips(run.models["stg_green_trips"], run.models["stg_yellow_trips"],
                             run.models["payment_types"])
    write_replace(trips, f"{folder}/int_trips")
    run.models["int_trips"] = spark.read.parquet(f"{folder}/int_trips")
    write_replace(ss.zone_dimension(run.models["taxi_zones"]), f"{folder}/dim_zones")
    run.models["dim_zones"] = spark.read.parquet(f"{folder}/dim_zones")
    fact = ss.trip_fact(run.models["int_trips"], run.models["dim_zones"])
    load_fact(spark, f"{folder}/fct_trips", fact, f"{folder}/_staged/fct_trips")
    run.models["fct_trips"] = read_fact(spark, f"{folder}/fct_trips")
    write_replace(ss.vendor_dimension(run.models["fct_trips"]), f"{folder}/dim_vendors")
    run.models["dim_vendors"] = spark.read.parquet(f"{folder}/dim_vendors")
    write_replace(ss.monthly_zone_revenue(run.models["fct_trips"]), f"{folder}/monthly_zone_revenue")
    run.models["monthly_zone_revenue"] = spark.read.parquet(f"{folder}/monthly_zone_revenue")
    if run_tests:
        from tripline.plans.quality_reports import star_schema_test_results
        write_replace(star_schema_test_results(run.models), f"{folder}/test_results")
        run.tests = spark.read.parquet(f"{folder}/test_results")
        if strict and run.tests.where(F.col("status") == "fail").limit(1).count():
            raise DataTestFailure(f"data tests failed; report at {folder}/test_results")
    return run


def star_schema_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the whole star schema from empty storage and report each model's row count."""
    run = build_star_schema(spark, data_dir, root=root)
    return run.row_counts(spark)


def star_schema_dev_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema for development, with one month of street-hail trips, and report
    each model's row count. Tables and views of other builds stay as they are."""
    folder = session.run_folder(spark, "star_schema_dev_run", root)
    run = build_star_schema(spark, data_dir, folder=folder, window=DEVELOPMENT_WINDOW, view_prefix="dev_")
    return run.row_counts(spark)
