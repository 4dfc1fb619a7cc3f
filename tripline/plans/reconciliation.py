"""What the three ways of loading street-hail trips keep of the raw trips.

The trip fact keeps one trip per vendor, pickup second and zone; the windowed load one per complete
record within its window; the monthly merge all rows of a file whose fingerprint no earlier month
had. Their counts and revenue by service and pickup month, side by side with the raw trips, show
where a load loses more than the repeats it is meant to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.columns import to_money
from tripline.plans.monthly_merge import PREFIX, fingerprint_sql, merged_months
from tripline.plans.star_schema import TRIP_FACT_SQL, build_fact
from tripline.plans.windowed_load import DEFAULT_END, DEFAULT_START, WINDOWED_STAGING_SQL, staged_window
from tripline.sources.tables import read_table

LOADS = ("raw", "fact", "windowed", "merged")


def _kept(trips: DataFrame, load: str, service: Column, pickup: str = "pickup_datetime") -> DataFrame:
    return trips.select(F.lit(load).alias("load"), service.alias("service"),
                        F.trunc(F.col(pickup).cast("date"), "month").alias("pickup_month"),
                        to_money("total_amount").alias("total"))


def load_reconciliation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Trips and revenue of the raw trips and of each load, per service and pickup month.

    Counts are 0 and totals NULL where a load keeps nothing. ``start`` and ``end`` bound the windowed
    load. Nothing is written: each load's rows come from the plan that its table is built from, and all
    are counted in one aggregation.
    """
    session.prepare(spark)
    kept = _kept(build_fact(spark, data_dir), "fact", F.lower("service_type")).union(
        _kept(staged_window(spark, data_dir, start, end), "windowed", F.col("taxi_type")))
    for service, prefix in PREFIX.items():
        raw = read_table(spark, data_dir, f"{service}_trips")
        kept = (kept.union(_kept(raw, "raw", F.lit(service), f"{prefix}_pickup_datetime"))
                .union(_kept(merged_months(raw, service), "merged", F.lit(service))))
    measures = []
    for load in LOADS:
        measures += [F.count_if(F.col("load") == load).alias(f"{load}_trips"),
                     F.sum(F.when(F.col("load") == load, F.col("total"))).cast("decimal(38,3)").alias(f"{load}_total")]
    return kept.groupBy("service", "pickup_month").agg(*measures)


# Expected result as DuckDB SQL.
LOAD_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, total_amount, source_url,
    {fingerprint_sql('tpep')} AS fingerprint FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, total_amount, source_url, {fingerprint_sql('lpep')} FROM green_trips
), merged AS (
  SELECT * FROM (SELECT *, regexp_extract(source_url, '_tripdata_([0-9-]+)\\.parquet$', 1) AS file_month FROM raw)
  WHERE file_month <> '' QUALIFY rank() OVER (PARTITION BY service, fingerprint ORDER BY file_month) = 1
), kept AS (
  SELECT 'raw' AS load, service, pickup, total_amount FROM raw
  UNION ALL SELECT 'merged', service, pickup, total_amount FROM merged
  UNION ALL SELECT 'fact', lower(service_type), pickup_datetime, total_amount FROM ({TRIP_FACT_SQL})
  UNION ALL SELECT 'windowed', taxi_type, pickup_datetime, total_amount FROM ({WINDOWED_STAGING_SQL})
)
SELECT service, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month,
  {', '.join(f"count_if(load = '{load}') AS {load}_trips, "
             f"sum(CAST(total_amount AS DECIMAL(18,3))) FILTER (load = '{load}') AS {load}_total" for load in LOADS)}
FROM kept GROUP BY 1, 2
"""
