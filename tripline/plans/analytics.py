"""Ad-hoc questions over the raw trip tables and small derived reports.

Every answer is one aggregation over a pruned scan: only the referenced columns
are read and the time and value predicates reach the Parquet reader. Top-k
answers use ``orderBy(...).limit(k)``, which Spark runs as a distributed
take-ordered, so no task or driver sees more than k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.columns import in_window
from tripline.functions.keys import surrogate_key
from tripline.functions.text import time_text
from tripline.plans.star_schema import stage_fhv
from tripline.sources.tables import read_table


def _trips(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, name)


def short_trip_count(spark: SparkSession, data_dir: str, start: str = "2019-11-01",
                     end: str = "2019-12-01", max_distance: float = 1.0) -> DataFrame:
    """Green trips picked up in ``[start, end)`` with distance at most ``max_distance``."""
    green = _trips(spark, data_dir, "green_trips")
    window = in_window("lpep_pickup_datetime", F.lit(start).cast("timestamp_ntz"),
                       F.lit(end).cast("timestamp_ntz"))
    return green.where(window & (F.col("trip_distance") <= max_distance)).agg(
        F.count(F.lit(1)).alias("short_trips"))


def longest_trip_day(spark: SparkSession, data_dir: str, below: float = 100.0) -> DataFrame:
    """Pickup date and distance of the longest green trip under ``below`` miles."""
    green = _trips(spark, data_dir, "green_trips")
    return (green.where(F.col("trip_distance") < below)
            .select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")
            .orderBy(F.desc("trip_distance"), F.asc_nulls_last("pickup_date")).limit(1))


def top_pickup_zone(spark: SparkSession, data_dir: str,
                    start: str = "2019-11-18 00:00:00") -> DataFrame:
    """Pickup zone with the largest total amount from ``start`` on (ties: smallest ID)."""
    green = _trips(spark, data_dir, "green_trips")
    sums = (green.where(F.col("lpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
            .groupBy("PULocationID").agg(F.sum("total_amount").alias("total_amount_sum")))
    best = sums.orderBy(F.desc_nulls_last("total_amount_sum"), F.asc("PULocationID")).limit(1)
    zones = read_table(spark, data_dir, "taxi_zones").select(
        F.col("locationid").alias("PULocationID"), "zone")
    return best.join(zones, "PULocationID", "left").select(
        "PULocationID", "zone", "total_amount_sum")


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str,
                         zone_name: str = "Corbrook Intl Airport",
                         start: str = "2019-10-01", end: str = "2019-11-01") -> DataFrame:
    """Drop-off zone with the largest single tip from one named pickup zone in a window."""
    green = _trips(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    pickup = zones.where(F.col("zone") == zone_name).agg(F.min("locationid").alias("_pu"))
    window = in_window("lpep_pickup_datetime", F.lit(start).cast("timestamp_ntz"),
                       F.lit(end).cast("timestamp_ntz"))
    trips = green.where(window).join(F.broadcast(pickup), F.col("PULocationID") == F.col("_pu"))
    best = (trips.groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip"))
            .orderBy(F.desc_nulls_last("max_tip"), F.asc("DOLocationID")).limit(1))
    names = zones.select(F.col("locationid").alias("DOLocationID"), "zone")
    return best.join(names, "DOLocationID", "left").select(
        "DOLocationID", "zone", "max_tip")


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero and a pickup time."""
    yellow = _trips(spark, data_dir, "yellow_trips")
    return yellow.where((F.col("fare_amount") == 0) & F.col("tpep_pickup_datetime").isNotNull()) \
        .agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def day_trip_count(spark: SparkSession, data_dir: str, day: str = "2019-10-15") -> DataFrame:
    """Yellow trips picked up on one day."""
    yellow = _trips(spark, data_dir, "yellow_trips")
    start = F.lit(day).cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return yellow.where(in_window("tpep_pickup_datetime", start, end)).agg(
        F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest non-negative yellow trip duration, in hours."""
    yellow = _trips(spark, data_dir, "yellow_trips")
    seconds = (F.unix_seconds(F.col("tpep_dropoff_datetime").cast("timestamp"))
               - F.unix_seconds(F.col("tpep_pickup_datetime").cast("timestamp")))
    return (yellow.select(seconds.alias("s")).where(F.col("s") >= 0)
            .agg((F.max("s") / 3600.0).alias("max_hours")))


def least_frequent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone names by ascending yellow trip count (unmatched IDs form NULL)."""
    yellow = _trips(spark, data_dir, "yellow_trips")
    # Count per ID first (map-side partial counts), then label the few IDs.
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    zones = read_table(spark, data_dir, "taxi_zones").select(
        F.col("locationid").alias("PULocationID"), "zone")
    per_zone = (per_id.join(zones, "PULocationID", "left")
                .groupBy("zone").agg(F.sum("n").cast("bigint").alias("trips")))
    # One row per zone name: the ranked set is bounded by the zone lookup.
    rank = F.row_number().over(Window.orderBy(F.asc("trips"), F.asc_nulls_first("zone")))
    return per_zone.withColumn("rank", rank.cast("int"))


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour and zone: the batch twin of the hourly stream."""
    yellow = _trips(spark, data_dir, "yellow_trips")
    hour = F.date_trunc("hour", F.col("tpep_pickup_datetime")).cast("timestamp_ntz")
    return (yellow.groupBy(hour.alias("window_start"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum("total_amount").alias("total_revenue")))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip keys (service, vendor, pickup, pickup zone) held by two or more rows."""
    def keyed(name: str, service: str, prefix: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(
            F.lit(service).alias("service"), "VendorID",
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"), "PULocationID",
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"))
    session.prepare(spark)
    both = keyed("yellow_trips", "yellow", "tpep").unionByName(keyed("green_trips", "green", "lpep"))
    return (both.groupBy("service", "VendorID", "pickup_datetime", "PULocationID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("dropoff_datetime").alias("distinct_dropoffs"))
            .where(F.col("rows") >= 2))


def green_pipe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-separated MD5 key over vendor, pickup time and pickup zone of green trips."""
    green = _trips(spark, data_dir, "green_trips")
    key = surrogate_key([F.col("VendorID"), time_text("lpep_pickup_datetime"),
                         F.col("PULocationID")], sep="|", null_text="")
    return green.select("VendorID", "lpep_pickup_datetime", "PULocationID", key.alias("key"))


def harmonized_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Stack both services by column name and fold the tpep_/lpep_ times into one."""
    stacked = (yellow.withColumn("taxi_type", F.lit("yellow"))
               .unionByName(green.withColumn("taxi_type", F.lit("green")),
                            allowMissingColumns=True))
    return stacked.withColumns({
        "pickup_datetime": F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime"),
        "dropoff_datetime": F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    })


def harmonize_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green raw trips as one table with service-neutral time columns."""
    session.prepare(spark)
    both = harmonized_trips(read_table(spark, data_dir, "yellow_trips"),
                            read_table(spark, data_dir, "green_trips"))
    return both.select("taxi_type", "VendorID", "pickup_datetime", "dropoff_datetime",
                       "PULocationID", "DOLocationID", "trip_type", "ehail_fee", "Airport_fee",
                       "total_amount", "source_url", "extracted_at")


def base_code(c) -> "F.Column":
    """Dispatching base with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(c))


def base_number(code) -> "F.Column":
    """Digits after the leading 'B' as an int; NULL unless all of them are digits."""
    return F.when(code.rlike(r"^B[0-9]+$"), F.substr(code, F.lit(2)).try_cast("int"))


def safe_cast_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire base codes and numbers cast safely: bad text becomes NULL, never an error."""
    fhv = _trips(spark, data_dir, "fhv_trips")
    code = base_code(F.col("dispatching_base_num"))
    return fhv.select("dispatching_base_num", code.alias("base_code"),
                      base_number(code).alias("base_number"),
                      F.to_date("pickup_datetime").alias("pickup_date"))


def fhv_staged_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly for-hire trips per dispatching base, exactly as stored, from the staged view."""
    staged = stage_fhv(_trips(spark, data_dir, "fhv_trips"))
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    return (staged.groupBy("dispatching_base_num", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count("pulocationid").alias("with_zone")))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per (pickup zone, drop-off zone, month) of the trip fact.

    Corridors between zone names (NULL names become 'Unknown Zone'); the
    aggregation is partial per partition first, so a hot airport pair costs no
    more than any other.
    """
    from tripline.plans.star_schema import build_fact
    fact = build_fact(spark, data_dir)
    unknown = F.lit("Unknown Zone")
    return (fact.groupBy(F.coalesce("pickup_zone", unknown).alias("pickup_zone"),
                         F.coalesce("dropoff_zone", unknown).alias("dropoff_zone"),
                         F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,3)").alias("revenue"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes")))


def fhv_base_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized dispatching base and month: trips, trips without a pickup zone,
    and trips whose affiliated base holds characters outside printable ASCII."""
    fhv = _trips(spark, data_dir, "fhv_trips")
    junk = F.col("Affiliated_base_number").rlike(r"[^\x20-\x7E]")
    return (fhv.groupBy(base_code(F.col("dispatching_base_num")).alias("base_code"),
                        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("PUlocationID").isNull()).alias("no_pickup_zone"),
                 F.count_if(junk).alias("non_ascii_affiliated")))


# ---------------------------------------------------------------- expected results as DuckDB SQL

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS short_trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  AND trip_distance <= 1.0
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance < 100 ORDER BY trip_distance DESC, pickup_date ASC LIMIT 1
"""

TOP_PICKUP_ZONE_SQL = """
WITH s AS (SELECT PULocationID, sum(total_amount) AS total_amount_sum FROM green_trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-18 00:00:00' GROUP BY 1
           ORDER BY total_amount_sum DESC NULLS LAST, PULocationID ASC LIMIT 1)
SELECT s.PULocationID, z.zone, s.total_amount_sum FROM s LEFT JOIN taxi_zones z ON z.locationid = s.PULocationID
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
WITH pu AS (SELECT min(locationid) AS id FROM taxi_zones WHERE zone = 'Corbrook Intl Airport'),
m AS (SELECT DOLocationID, max(tip_amount) AS max_tip FROM green_trips, pu
      WHERE PULocationID = pu.id AND lpep_pickup_datetime >= TIMESTAMP '2019-10-01'
        AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'
      GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, DOLocationID ASC LIMIT 1)
SELECT m.DOLocationID, z.zone, m.max_tip FROM m LEFT JOIN taxi_zones z ON z.locationid = m.DOLocationID
"""

ZERO_FARE_COUNT_SQL = """
SELECT count(*) AS zero_fare_trips FROM yellow_trips
WHERE fare_amount = 0 AND tpep_pickup_datetime IS NOT NULL
"""

DAY_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-10-15' AND tpep_pickup_datetime < TIMESTAMP '2019-10-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS max_hours
FROM yellow_trips
WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) >= 0
"""

LEAST_FREQUENT_ZONES_SQL = """
WITH c AS (SELECT z.zone, count(*) AS trips FROM yellow_trips y
           LEFT JOIN taxi_zones z ON y.PULocationID = z.locationid GROUP BY z.zone)
SELECT zone, trips, CAST(row_number() OVER (ORDER BY trips ASC, zone ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID,
  count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM yellow_trips GROUP BY 1, 2
"""

DUPLICATE_KEY_GROUPS_SQL = """
WITH k AS (
  SELECT 'yellow' AS service, VendorID, tpep_pickup_datetime AS pickup_datetime, PULocationID,
         tpep_dropoff_datetime AS d FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, PULocationID, lpep_dropoff_datetime FROM green_trips)
SELECT service, VendorID, pickup_datetime, PULocationID, count(*) AS rows, count(DISTINCT d) AS distinct_dropoffs
FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

GREEN_PIPE_KEYS_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID,
  md5(coalesce(CAST(VendorID AS VARCHAR), '') || '|' ||
      coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || '|' ||
      coalesce(CAST(PULocationID AS VARCHAR), '')) AS key
FROM green_trips
"""

HARMONIZED_TRIPS_SQL = """
SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, CAST(NULL AS INTEGER) AS trip_type,
  CAST(NULL AS DOUBLE) AS ehail_fee, Airport_fee, total_amount, source_url, extracted_at FROM yellow_trips
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  trip_type, ehail_fee, CAST(NULL AS DOUBLE), total_amount, source_url, extracted_at FROM green_trips
"""

SAFE_CAST_TRIPS_SQL = """
SELECT dispatching_base_num, upper(trim(dispatching_base_num)) AS base_code,
  CASE WHEN regexp_full_match(upper(trim(dispatching_base_num)), 'B[0-9]+')
       THEN TRY_CAST(substr(upper(trim(dispatching_base_num)), 2) AS INTEGER) END AS base_number,
  CAST(pickup_datetime AS DATE) AS pickup_date
FROM fhv_trips
"""

FHV_STAGED_MONTHLY_SQL = """
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
  count(*) AS trips, count(PUlocationID) AS with_zone
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""

FHV_BASE_QUALITY_SQL = r"""
SELECT upper(trim(dispatching_base_num)) AS base_code,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count_if(PUlocationID IS NULL) AS no_pickup_zone,
  count_if(coalesce(regexp_matches(Affiliated_base_number, '[^\x20-\x7E]'), false))
    AS non_ascii_affiliated
FROM fhv_trips GROUP BY 1, 2
"""


def _zone_pair_flows_sql() -> str:
    from tripline.plans.star_schema import TRIP_FACT_SQL
    return f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
  coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
  avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({TRIP_FACT_SQL}) GROUP BY 1, 2, 3
"""


ZONE_PAIR_FLOWS_SQL = _zone_pair_flows_sql()
