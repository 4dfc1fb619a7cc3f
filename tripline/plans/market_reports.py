"""Reports over several sources: market shares of the services, growth by quarter, and the API's payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import session
from tripline.plans.ingestion import paged_json_ingest
from tripline.plans.star_schema import TRIP_FACT_SQL, build_fact, stage_fhv
from tripline.sources.tables import read_table


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's trips, and their share of all trips, by pickup month and borough.

    Trips are counted by zone first, so the zones are looked up once for each count instead of each trip.
    """
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month")
    street = build_fact(spark, data_dir).select(month, F.col("pickup_location_id").alias("zone_id"), "service_type")
    hired = stage_fhv(read_table(spark, data_dir, "fhv_trips")).select(
        month, F.col("pulocationid").alias("zone_id"), F.lit("FHV").alias("service_type"))
    by_zone = street.union(hired).groupBy("pickup_month", "zone_id", "service_type").agg(F.count("*").alias("trips"))
    zones = read_table(spark, data_dir, "taxi_zones").select("locationid", "borough")
    by_borough = (by_zone.join(zones, by_zone["zone_id"] == zones["locationid"], "left")
                  .groupBy("pickup_month", F.coalesce("borough", F.lit("Unknown")).alias("pickup_borough"), "service_type")
                  .agg(F.sum("trips").alias("trips")))
    market = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_borough"))
    return by_borough.withColumn("trip_share", F.col("trips") / market)


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by service and quarter, with its growth over the same quarter a year before, if that had any."""
    quarters = build_fact(spark, data_dir).groupBy(
        "service_type", F.trunc(F.col("pickup_datetime").cast("date"), "quarter").alias("quarter_start")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").cast("decimal(38,3)").alias("revenue"))
    # A range of exactly twelve months, as quarters without trips have no row.
    months = F.year("quarter_start") * 12 + F.month("quarter_start")
    year_before = F.first("revenue").over(Window.partitionBy("service_type").orderBy(months).rangeBetween(-12, -12))
    growth = (F.col("revenue") - F.col("year_before")).cast("double") / F.col("year_before").cast("double")
    return quarters.withColumn("year_before", year_before).withColumn("growth", F.when(F.col("year_before") > 0, growth))


def api_payment_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the paged API's trips, then report them by payment method, however its text is written."""
    session.prepare(spark)
    trips = paged_json_ingest(spark, data_dir, root)
    method = F.lower(F.regexp_replace("payment_type", r"(?U)^\s+|\s+$", ""))
    reports = trips.groupBy(F.coalesce(F.nullif(method, F.lit("")), F.lit("unknown")).alias("payment_method")).agg(
        F.count("*").alias("trips"), F.coalesce(F.sum("tip_amt"), F.lit(0.0)).alias("tips"),
        F.coalesce(F.sum("total_amt"), F.lit(0.0)).alias("takings"),
        F.min("trip_pickup_datetime").alias("first_pickup"), F.max("trip_pickup_datetime").alias("last_pickup"))
    # One row for each method, so a single window over all of them is small.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(F.lit(1)))
    return reports.select("payment_method", "trips", share.alias("trip_share"), "tips", "takings", "first_pickup", "last_pickup")


SERVICE_MARKET_SHARE_SQL = f"""
WITH t AS (SELECT pickup_datetime AS picked_up, pickup_location_id AS zone, service_type FROM ({TRIP_FACT_SQL})
           UNION ALL SELECT pickup_datetime, PUlocationID, 'FHV' FROM fhv_trips WHERE dispatching_base_num IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', picked_up) AS DATE) AS pickup_month, coalesce(borough, 'Unknown') AS pickup_borough,
             service_type, count(*) AS trips
      FROM t LEFT JOIN taxi_zones z ON z.locationid = t.zone GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_borough) AS trip_share FROM c
"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (SELECT service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter_start,
                  count(*) AS trips, sum(total_amount) AS revenue FROM ({TRIP_FACT_SQL}) GROUP BY ALL)
SELECT q.*, p.revenue AS year_before, CASE WHEN p.revenue > 0 THEN CAST(q.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
FROM q LEFT JOIN q p ON p.service_type = q.service_type AND p.quarter_start + INTERVAL 1 YEAR = q.quarter_start
"""
