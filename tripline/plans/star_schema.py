"""Star schema over street-hail trips.

Layers, each a function from DataFrames to a DataFrame:

* staging views type and rename the raw yellow, green and for-hire records;
* ``conform_trips`` stacks both services, keys every trip and keeps one row per
  vendor, pickup second, pickup zone and service;
* ``zone_dimension``, ``trip_fact`` and ``vendor_dimension`` form the star;
* ``monthly_zone_revenue`` is the reporting mart.

The whole chain is one lazy plan. Where Spark broadcasts the lookups, data shuffles
twice: once to deduplicate trips and once for the mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.columns import in_window, minutes_crossed, safe_cast, to_money, vendor_name
from tripline.functions.keys import SURROGATE_NULL_TEXT, surrogate_key
from tripline.functions.text import time_text
from tripline.operators.dedup import keep_first
from tripline.operators.load import write_replace
from tripline.sources.tables import read_table

YELLOW_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount"]
GREEN_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
               "improvement_surcharge", "total_amount"]
REVENUE_MEASURES = [("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
                    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
                    ("ehail_fee", "ehail_fee"),
                    ("improvement_surcharge", "improvement_surcharge"),
                    ("total_amount", "total_amount")]
DEDUP_KEYS = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Declared column contract of the trip fact: name and Spark type, in order.
FCT_TRIPS_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"), ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", "decimal(18,3)"),
    ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"), ("tip_amount", "decimal(18,3)"),
    ("tolls_amount", "decimal(18,3)"), ("ehail_fee", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"), ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"), ("payment_type_description", "string"),
]


class ContractError(ValueError):
    """A table's columns differ from its declared contract."""


# ---------------------------------------------------------------- staging


def _stage_common(raw: DataFrame, prefix: str) -> list:
    return [
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        safe_cast("passenger_count", "int").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
    ]


def _extra(extra) -> list:
    return [safe_cast(name, data_type).alias(name) for name, data_type in extra]


def stage_yellow(raw: DataFrame, extra: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Typed, renamed yellow trips with a vendor; nothing else is filtered.

    ``extra`` names further source columns, with their types, to carry along
    after the standard ones (how a new source column reaches the fact).
    """
    return raw.where(F.col("VendorID").isNotNull()).select(
        *_stage_common(raw, "tpep"),
        *[to_money(c).alias(c) for c in YELLOW_MONEY],
        safe_cast("payment_type", "int").alias("payment_type"),
        *_extra(extra),
    )


def stage_green(raw: DataFrame, extra: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Typed, renamed green trips with a vendor, plus trip type and e-hail fee."""
    common = _stage_common(raw, "lpep")
    return raw.where(F.col("VendorID").isNotNull()).select(
        *common,
        safe_cast("trip_type", "int").alias("trip_type"),
        *[to_money(c).alias(c) for c in GREEN_MONEY],
        safe_cast("payment_type", "int").alias("payment_type"),
        *_extra(extra),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips that name a dispatching base, source values unchanged."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num", "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pulocationid"),
        F.col("DOlocationID").alias("dolocationid"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


# ---------------------------------------------------------------- conformed trips

INT_TRIPS_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]


def conform_trips(green: DataFrame, yellow: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Union staged green and yellow trips, dedupe, key and label them.

    Per (vendor, pickup second, pickup zone, service) the row with the earliest
    drop-off wins (NULL last), then the smallest other columns. ``trip_id`` is
    the MD5 of those four values joined by '-' with NULL as a sentinel text.
    """
    yellow_aligned = yellow.withColumns({
        "service_type": F.lit("Yellow"),
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast("decimal(18,3)"),
    })
    green_aligned = green.withColumn("service_type", F.lit("Green"))
    extra = [c for c in green.columns if c not in INT_TRIPS_COLUMNS]
    body = [c for c in INT_TRIPS_COLUMNS if c not in ("trip_id", "payment_type_description")]
    body += extra
    unioned = (green_aligned.unionByName(yellow_aligned)
               .withColumn("payment_type", F.coalesce("payment_type", F.lit(0)))
               .select(*body))
    deduped = keep_first(unioned, DEDUP_KEYS, [("dropoff_datetime", "asc")])
    keyed = deduped.withColumn("trip_id", surrogate_key(
        [F.col("vendor_id"), time_text("pickup_datetime"), F.col("pickup_location_id"),
         F.col("service_type")], sep="-", null_text=SURROGATE_NULL_TEXT))
    labels = payment_types.select(F.col("payment_type").alias("_code"),
                                  F.col("description").alias("_description"))
    labelled = keyed.join(labels, keyed.payment_type == labels._code, "left")
    return labelled.withColumn(
        "payment_type_description", F.coalesce("_description", F.lit("Unknown"))
    ).select(*INT_TRIPS_COLUMNS, *extra)


# ---------------------------------------------------------------- dimensions and fact


def zone_dimension(zones: DataFrame) -> DataFrame:
    """One row per zone; 'NA' and 'N/A' are names, repeated names stay apart."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        "borough", "zone", "service_zone")


def trip_fact(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Conformed trips with pickup and drop-off zone names and minutes crossed."""
    zones_small = zones_dim.select("location_id", "borough", "zone")
    pickup = zones_small.select(F.col("location_id").alias("_pu"),
                                F.col("borough").alias("pickup_borough"),
                                F.col("zone").alias("pickup_zone"))
    dropoff = zones_small.select(F.col("location_id").alias("_do"),
                                 F.col("borough").alias("dropoff_borough"),
                                 F.col("zone").alias("dropoff_zone"))
    joined = (trips.join(pickup, trips.pickup_location_id == pickup._pu, "left")
              .join(dropoff, F.col("dropoff_location_id") == dropoff._do, "left"))
    with_duration = joined.withColumn(
        "trip_duration_minutes", minutes_crossed("pickup_datetime", "dropoff_datetime"))
    contract = [name for name, _ in FCT_TRIPS_CONTRACT]
    extra = [c for c in trips.columns if c not in contract]
    return with_duration.select(*contract, *extra)


def contract_report(df: DataFrame, contract=FCT_TRIPS_CONTRACT) -> list[tuple]:
    """Compare columns with a contract: (name, position, expected, actual, status)."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_at = {name.lower(): (i + 1, t) for i, (name, t) in enumerate(actual)}
    declared = {name.lower() for name, _ in contract}
    rows = []
    for position, (name, expected) in enumerate(contract, start=1):
        found = actual_at.get(name.lower())
        actual_type = found[1] if found else None
        ok = found is not None and found[0] == position and actual_type == expected
        rows.append((name, position, expected, actual_type, "pass" if ok else "fail"))
    for i, (name, t) in enumerate(actual, start=1):
        if name.lower() not in declared:
            rows.append((name, i, None, t, "fail"))
    return rows


def enforce_contract(df: DataFrame, contract=FCT_TRIPS_CONTRACT) -> DataFrame:
    """Return ``df`` unchanged if it matches the contract, else raise before any write."""
    failures = [r for r in contract_report(df, contract) if r[4] != "pass"]
    if failures:
        raise ContractError(f"column contract violated: {failures}")
    return df


def vendor_dimension(fact: DataFrame) -> DataFrame:
    """Vendors seen in the fact, with their names (unknown codes have none)."""
    return (fact.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
            .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, trip count and averages per pickup zone name, month and service."""
    sums = [F.sum(source).cast("decimal(38,3)").alias(f"revenue_monthly_{name}")
            for name, source in REVENUE_MEASURES]
    return (fact.groupBy(
        F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("revenue_month"),
        "service_type")
        .agg(*sums,
             F.count(F.lit(1)).alias("total_monthly_trips"),
             F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
             F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")))


# ---------------------------------------------------------------- whole-input builds


def fact_from_raw(green: DataFrame, yellow: DataFrame, payment_types: DataFrame,
                  zones: DataFrame, extra: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """The trip fact as one lazy plan over raw green and yellow trips and the seeds."""
    trips = conform_trips(stage_green(green, extra), stage_yellow(yellow, extra), payment_types)
    return trip_fact(trips, zone_dimension(zones))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy plan of the trip fact over the raw tables in ``data_dir``."""
    session.prepare(spark)
    return fact_from_raw(read_table(spark, data_dir, "green_trips"),
                         read_table(spark, data_dir, "yellow_trips"),
                         read_table(spark, data_dir, "payment_types"),
                         read_table(spark, data_dir, "taxi_zones"))


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_zone_revenue(build_fact(spark, data_dir))


def mart_between(spark: SparkSession, data_dir: str, start: Column | str, end: Column | str) -> DataFrame:
    """The mart over trips picked up in ``[start, end)``, both first days of a month.

    The range is set on pickup times, so that it reaches the scans of the raw trips.
    """
    first, last = (F.lit(day).cast("date").cast("timestamp_ntz") for day in (start, end))
    return monthly_zone_revenue(build_fact(spark, data_dir).where(in_window("pickup_datetime", first, last)))


def _publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def yellow_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged yellow trips as the view ``stg_yellow_trips`` (no stored rows)."""
    session.prepare(spark)
    return _publish_view(stage_yellow(read_table(spark, data_dir, "yellow_trips")),
                         "stg_yellow_trips")


def green_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged green trips as the view ``stg_green_trips`` (no stored rows)."""
    session.prepare(spark)
    return _publish_view(stage_green(read_table(spark, data_dir, "green_trips")),
                         "stg_green_trips")


def fhv_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish for-hire trips with a base as the view ``stg_fhv_trips``."""
    session.prepare(spark)
    return _publish_view(stage_fhv(read_table(spark, data_dir, "fhv_trips")), "stg_fhv_trips")


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, root: str | None) -> DataFrame:
    path = f"{session.run_folder(spark, 'star_schema', root)}/{name}"
    write_replace(df, path)
    return spark.read.parquet(path)


def conformed_trips_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the deduplicated, keyed trips of both services in full."""
    session.prepare(spark)
    trips = conform_trips(stage_green(read_table(spark, data_dir, "green_trips")),
                          stage_yellow(read_table(spark, data_dir, "yellow_trips")),
                          read_table(spark, data_dir, "payment_types"))
    return _write_and_read(spark, trips, "int_trips", root)


def zone_dimension_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the zone seed as a typed table, then write the zone dimension from it."""
    session.prepare(spark)
    folder = session.run_folder(spark, "star_schema", root)
    seed = read_table(spark, data_dir, "taxi_zones").select(
        F.col("locationid").cast("int"), F.col("borough").cast("string"),
        F.col("zone").cast("string"), F.col("service_zone").cast("string"))
    write_replace(seed, f"{folder}/taxi_zones")
    write_replace(zone_dimension(spark.read.parquet(f"{folder}/taxi_zones")), f"{folder}/dim_zones")
    return spark.read.parquet(f"{folder}/dim_zones")


def trip_fact_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full build of the trip fact; the column contract is checked before writing."""
    fact = enforce_contract(build_fact(spark, data_dir))
    return _write_and_read(spark, fact, "fct_trips", root)


def vendor_dimension_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the vendors seen in the fact, with their names."""
    return _write_and_read(spark, vendor_dimension(build_fact(spark, data_dir)), "dim_vendors", root)


def monthly_zone_revenue_table(spark: SparkSession, data_dir: str,
                               root: str | None = None) -> DataFrame:
    """Write the monthly zone revenue mart in full and return it."""
    return _write_and_read(spark, build_mart(spark, data_dir), "fct_monthly_zone_revenue", root)


def revenue_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the monthly zone revenue mart over the whole input."""
    return build_mart(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def zone_revenue_ranking(spark: SparkSession, data_dir: str, year: int = 2020,
                         service: str = "Green") -> DataFrame:
    """Pickup zones ranked by one year's revenue of one service, from the mart."""
    from pyspark.sql import Window
    mart = mart_between(spark, data_dir, f"{year}-01-01", f"{year + 1}-01-01").where(
        F.col("service_type") == service)
    totals = mart.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    # The ranked set has one row per zone name, so a single ordered window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("pickup_zone")))
    return totals.withColumn("rank", rank.cast("int"))


def month_trip_total(spark: SparkSession, data_dir: str, month: str = "2019-10-01",
                     service: str = "Green") -> DataFrame:
    """Trips of one service in one month, summed from the mart (0 when none)."""
    mart = mart_between(spark, data_dir, month, F.add_months(F.lit(month).cast("date"), 1)).where(
        F.col("service_type") == service)
    return mart.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

STAGED_YELLOW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
  CAST(extra AS DECIMAL(18,3)) AS extra, CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount, CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
  CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(18,3)) AS total_amount, TRY_CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGED_GREEN_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
  CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, TRY_CAST(trip_type AS INTEGER) AS trip_type,
  CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
  CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(18,3)) AS total_amount, TRY_CAST(payment_type AS INTEGER) AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGED_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  PUlocationID AS pulocationid, DOlocationID AS dolocationid, SR_Flag AS sr_flag,
  Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

CONFORMED_TRIPS_SQL = f"""
WITH unioned AS (
  SELECT vendor_id, 'Green' AS service_type, rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
    total_amount, coalesce(payment_type, 0) AS payment_type
  FROM ({STAGED_GREEN_SQL})
  UNION ALL
  SELECT vendor_id, 'Yellow', rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)),
    improvement_surcharge, total_amount, coalesce(payment_type, 0)
  FROM ({STAGED_YELLOW_SQL})
), ranked AS (
  SELECT * FROM unioned
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST,
      dropoff_location_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
      passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST,
      fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
      tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
      improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
      payment_type ASC NULLS LAST) = 1
)
SELECT md5(concat_ws('-',
    coalesce(CAST(vendor_id AS VARCHAR), '{SURROGATE_NULL_TEXT}'),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_NULL_TEXT}'),
    coalesce(CAST(pickup_location_id AS VARCHAR), '{SURROGATE_NULL_TEXT}'),
    coalesce(service_type, '{SURROGATE_NULL_TEXT}'))) AS trip_id,
  vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
  dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, r.payment_type,
  coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_types p ON r.payment_type = p.payment_type
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

TRIP_FACT_SQL = f"""
SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id, t.pickup_location_id,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_location_id,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
  t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
  CAST(date_diff('minute', date_trunc('minute', t.pickup_datetime),
                 date_trunc('minute', t.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
  t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM ({CONFORMED_TRIPS_SQL}) t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.locationid
"""

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
    WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACT_SQL}) WHERE vendor_id IS NOT NULL
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
  CAST(sum(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM ({TRIP_FACT_SQL}) GROUP BY 1, 2, 3
"""

REVENUE_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({MONTHLY_ZONE_REVENUE_SQL})"

ZONE_REVENUE_RANKING_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS total_revenue,
  CAST(row_number() OVER (ORDER BY sum(revenue_monthly_total_amount) DESC, pickup_zone ASC) AS INTEGER) AS rank
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY pickup_zone
"""

MONTH_TRIP_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""
