"""Take the trips of one bad monthly file out of all tables built from raw trips, as if it had never landed.

The tables are partitioned by pickup month, and a trip only ever competes with others of the same pickup time.
So only the months that the file has pickups in are built again, from the trips of all other files. A trip
that another file holds too stays, with that file's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.operators.catalog_table import CatalogTable
from tripline.plans.fact_repair import picked_up_in
from tripline.plans.incremental_fact import PARTITION
from tripline.plans.star_schema import MONTHLY_ZONE_REVENUE_SQL, TRIP_FACT_SQL, fact_from_raw, monthly_zone_revenue
from tripline.plans.windowed_load import (DAILY_PAYMENT_REPORT_SQL, DEFAULT_END, DEFAULT_START, WINDOWED_STAGING_SQL,
                                          WindowedStore, daily_report, landed_trips, stage_window)
from tripline.sources.tables import read_table


class TripTables:
    """The trip fact with its revenue mart, and the staged trips with their daily report, below one folder."""

    def __init__(self, spark: SparkSession, folder: str, payment_types: DataFrame, payment_names: DataFrame,
                 zones: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END):
        self.payment_types, self.payment_names, self.zones = payment_types, payment_names, zones
        self.start, self.end = start, end
        self.fact = CatalogTable(spark, f"{folder}/fct_trips", PARTITION)
        self.mart = CatalogTable(spark, f"{folder}/monthly_zone_revenue", PARTITION)
        self.windowed = WindowedStore(spark, folder)

    def build(self, yellow: DataFrame, green: DataFrame, months: list[str | None] | None = None) -> None:
        """Write all tables from raw trips, or only what they hold of some pickup months (None: no pickup time)."""
        fact = fact_from_raw(green, yellow, self.payment_types, self.zones)
        landed = landed_trips(yellow, green)
        if months is not None:
            fact, landed = fact.where(picked_up_in(months)), landed.where(picked_up_in(months))
        affected = months or []
        pickup_month = F.date_format("pickup_datetime", "yyyy-MM")
        self.fact.replace(fact.withColumn(PARTITION, pickup_month), affected)
        self.mart.replace(monthly_zone_revenue(self.fact.rows(months)).withColumn(
            PARTITION, F.date_format("revenue_month", "yyyy-MM")), affected)
        staged = stage_window(landed, self.payment_names, self.start, self.end)
        self.windowed.staging.replace(staged.withColumn("pickup_month", pickup_month), affected)
        self.windowed.report.replace(daily_report(self.windowed.staging.rows(months), self.start, self.end).withColumn(
            "trip_month", F.date_format("trip_date", "yyyy-MM")), affected)

    def held(self, yellow: DataFrame, green: DataFrame) -> dict[str, tuple[int, float]]:
        """Rows and total amount of the raw trips and of each table."""
        amounts = {
            "raw_trips": yellow.select("total_amount").union(green.select("total_amount")),
            "fct_trips": self.fact.rows().select("total_amount"),
            "monthly_zone_revenue": self.mart.rows().select("revenue_monthly_total_amount"),
            "windowed_staging": self.windowed.staging.rows().select("total_amount"),
            "daily_payment_report": self.windowed.report.rows().select("total_amount_sum"),
        }
        return {name: tuple(amount.toDF("amount").agg(
            F.count("*"), F.coalesce(F.sum("amount").cast("double"), F.lit(0.0))).first())
            for name, amount in amounts.items()}


def recall_file(tables: TripTables, yellow: DataFrame, green: DataFrame, service: str, month: str) -> dict[str, DataFrame]:
    """Make ``tables`` what they are without the service's file for ``month``; return the raw trips that stay.

    A file that isn't there, or was recalled before, changes nothing.
    """
    raw = {"yellow": yellow, "green": green}
    pickup = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}[service]
    from_file = F.coalesce(F.col("source_url").endswith(f"_tripdata_{month}.parquet"), F.lit(False))
    touched = raw[service].where(from_file).select(F.date_format(pickup, "yyyy-MM")).distinct().collect()
    raw[service] = raw[service].where(~from_file)
    if touched:
        tables.build(**raw, months=[row[0] for row in touched])
    return raw


def source_file_recall(spark: SparkSession, data_dir: str, service: str = "yellow", month: str = "2019-06",
                       root: str | None = None) -> DataFrame:
    """Build all tables, recall one monthly file, and report what each table held before and after."""
    session.prepare(spark)
    tables = TripTables(spark, session.run_folder(spark, "source_file_recall", root),
                        *[read_table(spark, data_dir, name) for name in ("payment_types", "payment_names", "taxi_zones")])
    raw = {name: read_table(spark, data_dir, f"{name}_trips") for name in ("yellow", "green")}
    tables.build(**raw)
    before = tables.held(**raw)
    after = tables.held(**recall_file(tables, **raw, service=service, month=month))
    return spark.createDataFrame(
        [(name, before[name][0], after[name][0], before[name][1], after[name][1]) for name in before],
        "table_name string, rows_before bigint, rows_after bigint, total_before double, total_after double")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_HELD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS held, coalesce(CAST(sum({amount}) AS DOUBLE), 0) AS total FROM ({rows})"
    for name, amount, rows in (
        ("raw_trips", "total_amount", "SELECT total_amount FROM yellow_trips UNION ALL SELECT total_amount FROM green_trips"),
        ("fct_trips", "total_amount", TRIP_FACT_SQL),
        ("monthly_zone_revenue", "revenue_monthly_total_amount", MONTHLY_ZONE_REVENUE_SQL),
        ("windowed_staging", "total_amount", WINDOWED_STAGING_SQL),
        ("daily_payment_report", "total_amount_sum", DAILY_PAYMENT_REPORT_SQL)))

SOURCE_FILE_RECALL_SQL = f"""
SELECT table_name, b.held AS rows_before, a.held AS rows_after, b.total AS total_before, a.total AS total_after
FROM ({_HELD_SQL}) b JOIN (
  WITH yellow_trips AS (SELECT * FROM main.yellow_trips
                        WHERE NOT suffix(coalesce(source_url, ''), '_tripdata_2019-06.parquet'))
  {_HELD_SQL}) a USING (table_name)
"""
