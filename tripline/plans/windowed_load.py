"""Windowed incremental load: raw trips -> staging table -> daily payment report.

A run covers a pickup-time window ``[start, end)``. Staging cleans both
services, deduplicates re-landed records (the latest extraction wins) and labels
payment codes; it then replaces exactly that window in the stored table. The
daily report aggregates the staged window and replaces the same days. Both
tables are partitioned by month, so a refresh rewrites only the months the
window overlaps; a backfill is the same call with a wider window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.keys import skip_null_key
from tripline.functions.text import decimal_text, time_text
from tripline.operators import quality as q
from tripline.operators.catalog_table import CatalogTable
from tripline.operators.dedup import keep_first
from tripline.sources.tables import read_table

DEFAULT_START, DEFAULT_END = "2019-01-01", "2021-01-01"
STAGING_COLUMNS = ["trip_id", "taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
                   "pickup_location_id", "dropoff_location_id", "payment_type_id",
                   "payment_type_name", "passenger_count", "trip_distance", "fare_amount",
                   "total_amount"]
DEDUP_KEYS = ["taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
              "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount"]
REPORT_COLUMNS = ["trip_date", "taxi_type", "payment_type_name", "trip_count",
                  "total_amount_sum", "avg_trip_distance"]


def months_overlapping(start: str, end: str) -> list[str]:
    """'yyyy-MM' labels of the months that ``[start, end)`` touches."""
    first = dt.date.fromisoformat(start[:10]).replace(day=1)
    last_day = dt.date.fromisoformat(end[:10]) - dt.timedelta(days=1)
    out, cur = [], first
    while cur <= last_day:
        out.append(cur.strftime("%Y-%m"))
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def _require_days(start: str, end: str) -> None:
    for value in (start, end):
        if len(value) > 10 and value[10:].strip(" T0:") != "":
            raise ValueError(f"window bounds must be whole days, got {value!r}")


def landed_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services in one shape, with service-neutral names and the extraction time."""
    def shape(df: DataFrame, service: str, prefix: str) -> DataFrame:
        return df.select(
            F.lit(service).alias("taxi_type"), F.col("VendorID").alias("vendor_id"),
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            F.col("PULocationID").alias("pickup_location_id"),
            F.col("DOLocationID").alias("dropoff_location_id"),
            F.col("payment_type").try_cast("int").alias("payment_type_id"),
            F.col("passenger_count").try_cast("double").alias("passenger_count"),
            F.col("trip_distance").try_cast("double").alias("trip_distance"),
            F.col("fare_amount").try_cast("double").alias("fare_amount"),
            F.col("total_amount").try_cast("double").alias("total_amount"),
            "extracted_at")
    return shape(yellow, "yellow", "tpep").unionByName(shape(green, "green", "lpep"))


def landed_from_union(landed: DataFrame) -> DataFrame:
    """The :func:`landed_trips` shape from one table holding both services by column name.

    The table is what ingestion lands: a ``taxi_type`` column and, per service,
    either ``tpep_`` or ``lpep_`` time columns (the other NULL or absent).
    """
    def first_present(*names: str):
        present = [F.col(n) for n in names if n in landed.columns]
        return F.coalesce(*present) if len(present) > 1 else present[0]
    return landed.select(
        "taxi_type", F.col("VendorID").alias("vendor_id"),
        first_present("tpep_pickup_datetime", "lpep_pickup_datetime").alias("pickup_datetime"),
        first_present("tpep_dropoff_datetime", "lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("payment_type").try_cast("int").alias("payment_type_id"),
        F.col("passenger_count").try_cast("double").alias("passenger_count"),
        F.col("trip_distance").try_cast("double").alias("trip_distance"),
        F.col("fare_amount").try_cast("double").alias("fare_amount"),
        F.col("total_amount").try_cast("double").alias("total_amount"),
        "extracted_at")


def stage_window(landed: DataFrame, payment_names: DataFrame, start: str, end: str) -> DataFrame:
    """Clean, deduplicate, key and label the landed trips picked up in ``[start, end)``."""
    window = ((F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
              & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz")))
    required = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                "dropoff_location_id", "payment_type_id"]
    clean = landed.where(window)
    for c in required:
        clean = clean.where(F.col(c).isNotNull())
    latest = keep_first(clean, DEDUP_KEYS, [("extracted_at", "desc")],
                        tie_break=["payment_type_id", "passenger_count", "fare_amount"])
    key = skip_null_key([F.col("taxi_type"), F.col("vendor_id"), time_text("pickup_datetime"),
                         time_text("dropoff_datetime"), F.col("pickup_location_id"),
                         F.col("dropoff_location_id"),
                         decimal_text(F.coalesce("trip_distance", F.lit(0.0))),
                         decimal_text(F.coalesce("total_amount", F.lit(0.0)))], sep="||")
    names = payment_names.select(F.col("payment_type_id").alias("_id"),
                                 F.col("payment_type_name").alias("_name"))
    labelled = latest.join(names, latest.payment_type_id == names._id, "left")
    return labelled.withColumns({
        "trip_id": key,
        "payment_type_name": F.coalesce("_name", F.lit("unknown")),
    }).select(*STAGING_COLUMNS)


def daily_report(staged: DataFrame, start: str, end: str) -> DataFrame:
    """Trips, revenue (NULL as 0) and mean distance (NULL as 0) per day, service and payment."""
    window = ((F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
              & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz")))
    return (staged.where(window)
            .groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                     "payment_type_name")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("total_amount_sum"),
                 F.avg(F.coalesce("trip_distance", F.lit(0.0))).alias("avg_trip_distance")))


# ---------------------------------------------------------------- stored tables


def staging_checks(staged: DataFrame) -> DataFrame:
    """The staging table's 15 checks, as (table_name, column_name, check, failures)."""
    name = "windowed_staging"
    return q.union_all([
        q.not_null(staged, name, ["trip_id", "taxi_type", "vendor_id", "pickup_datetime",
                                  "dropoff_datetime", "pickup_location_id",
                                  "dropoff_location_id", "payment_type_id",
                                  "payment_type_name"]),
        q.repeated_values(staged, name, ["trip_id"], "unique"),
        q.non_negative(staged, name, ["passenger_count", "trip_distance", "fare_amount",
                                      "total_amount"]),
        q.repeated_values(staged, name, ["trip_id"], "duplicate_trip_ids"),
    ])


def report_checks(report: DataFrame) -> DataFrame:
    """The report's 6 checks."""
    name = "daily_payment_report"
    return q.union_all([
        q.not_null(report, name, ["taxi_type", "trip_date", "payment_type_name"]),
        q.non_negative(report, name, ["trip_count", "total_amount_sum", "avg_trip_distance"]),
    ])


def seed_checks(seed: DataFrame) -> DataFrame:
    """The payment seed's 3 checks."""
    name = "payment_names"
    return q.union_all([
        q.not_null(seed, name, ["payment_type_id"]),
        q.repeated_values(seed, name, ["payment_type_id"], "unique"),
        q.not_null(seed, name, ["payment_type_name"]),
    ])


class WindowedStore:
    """The windowed load's tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.staging = CatalogTable(spark, f"{folder}/staging_trips", "pickup_month")
        self.report = CatalogTable(spark, f"{folder}/trips_report", "trip_month")
        self.checks = f"{folder}/check_results"

    def refresh_staging(self, staged: DataFrame, start: str, end: str) -> DataFrame:
        """Replace the window's rows in the staging table, then check the months they lie in.

        A trip's ID holds its pickup time, so repeats can't lie in different months.
        """
        months = months_overlapping(start, end)
        fresh = staged.withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
        self.staging.refresh_window(fresh, "pickup_datetime", F.lit(start).cast("timestamp_ntz"),
                                    F.lit(end).cast("timestamp_ntz"), months)
        results = q.with_status(staging_checks(self.staging.rows(months)))
        results.write.mode("append").parquet(self.checks)
        return results

    def refresh_report(self, start: str, end: str) -> DataFrame:
        """Replace the window's days in the report from the stored staging rows."""
        _require_days(start, end)
        months = months_overlapping(start, end)
        report = daily_report(self.staging.rows(months), start, end).withColumn(
            "trip_month", F.date_format("trip_date", "yyyy-MM"))
        self.report.refresh_window(report, "trip_date", F.lit(start[:10]).cast("date"), F.lit(end[:10]).cast("date"), months)
        results = q.with_status(report_checks(self.report.rows(months)))
        results.write.mode("append").parquet(self.checks)
        return results

    def staging_table(self) -> DataFrame:
        return self.staging.rows().select(*STAGING_COLUMNS)

    def report_table(self) -> DataFrame:
        if not self.report.exists():
            return daily_report(self.staging_table(), "1900-01-01", "1900-01-01")
        return self.report.rows().select(*REPORT_COLUMNS)


def _store(spark: SparkSession, root: str | None) -> WindowedStore:
    return WindowedStore(spark, session.run_folder(spark, "windowed_load", root))


def staged_window(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Lazy plan of the cleaned, deduplicated, labelled trips of ``[start, end)``."""
    landed = landed_trips(read_table(spark, data_dir, "yellow_trips"),
                          read_table(spark, data_dir, "green_trips"))
    return stage_window(landed, read_table(spark, data_dir, "payment_names"), start, end)


def windowed_staging(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """Stage the window into an empty staging table and return the stored rows."""
    session.prepare(spark)
    store = _store(spark, root)
    store.refresh_staging(staged_window(spark, data_dir, start, end), start, end)
    return store.staging_table()


def daily_payment_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """Stage the window, then build and store the daily report for its days."""
    session.prepare(spark)
    store = _store(spark, root)
    store.refresh_staging(staged_window(spark, data_dir, start, end), start, end)
    store.refresh_report(start, end)
    return store.report_table()


def windowed_load_checks(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """All 24 checks of the windowed load, each run right after its table is written."""
    session.prepare(spark)
    store = _store(spark, root)
    seed_path = f"{store.folder}/payment_lookup"
    read_table(spark, data_dir, "payment_names").write.mode("overwrite").parquet(seed_path)
    seed = q.with_status(seed_checks(spark.read.parquet(seed_path)))
    seed.write.mode("append").parquet(store.checks)
    store.refresh_staging(staged_window(spark, data_dir, start, end), start, end)
    store.refresh_report(start, end)
    return spark.read.parquet(store.checks).select(
        "table_name", "column_name", "check", "failures", "status")


def custom_duplicate_check(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Groups of staged rows that repeat the deduplication key; expected 0."""
    session.prepare(spark)
    staged = staged_window(spark, data_dir, start, end)
    repeats = (staged.groupBy(*DEDUP_KEYS).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("actual")))
    return q.scalar_check(repeats, 0)


def delete_insert_zones(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace all staged trips of every pickup zone present in December 2020's batch.

    The target is the staging table for 2019-2020; the batch is the staging run
    for December 2020. A zone in the batch loses all its earlier rows, whatever
    their date, and gets the batch rows instead.
    """
    session.prepare(spark)
    store = _store(spark, root)
    store.refresh_staging(staged_window(spark, data_dir, DEFAULT_START, DEFAULT_END),
                          DEFAULT_START, DEFAULT_END)
    batch = staged_window(spark, data_dir, "2020-12-01", "2021-01-01").withColumn(
        "pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
    store.staging.delete_insert(batch, "pickup_location_id")
    return store.staging_table().select("trip_id", "pickup_location_id", "pickup_datetime",
                                        "total_amount")


# ---------------------------------------------------------------- expected results as DuckDB SQL

WINDOWED_STAGING_SQL = """
WITH raw AS (
  SELECT 'yellow' AS taxi_type, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id, payment_type AS payment_type_id,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, total_amount, extracted_at
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
    payment_type, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, total_amount, extracted_at
  FROM green_trips
), kept AS (
  SELECT * FROM raw
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
    AND vendor_id IS NOT NULL AND dropoff_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
    AND dropoff_location_id IS NOT NULL AND payment_type_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
      dropoff_location_id, trip_distance, total_amount
    ORDER BY extracted_at DESC NULLS LAST, payment_type_id ASC NULLS LAST,
      passenger_count ASC NULLS LAST, fare_amount ASC NULLS LAST) = 1
)
SELECT md5(concat_ws('||', taxi_type, CAST(vendor_id AS VARCHAR),
    strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
    CAST(pickup_location_id AS VARCHAR), CAST(dropoff_location_id AS VARCHAR),
    CAST(CAST(coalesce(trip_distance, 0) AS DECIMAL(18,3)) AS VARCHAR),
    CAST(CAST(coalesce(total_amount, 0) AS DECIMAL(18,3)) AS VARCHAR))) AS trip_id,
  taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
  k.payment_type_id, coalesce(p.payment_type_name, 'unknown') AS payment_type_name,
  passenger_count, trip_distance, fare_amount, total_amount
FROM kept k LEFT JOIN payment_names p ON k.payment_type_id = p.payment_type_id
"""

DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name,
  count(*) AS trip_count, sum(coalesce(total_amount, 0)) AS total_amount_sum,
  avg(coalesce(trip_distance, 0)) AS avg_trip_distance
FROM ({WINDOWED_STAGING_SQL}) GROUP BY 1, 2, 3
"""

CUSTOM_DUPLICATES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS actual, CAST(0 AS BIGINT) AS expected,
  CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT 1 FROM ({WINDOWED_STAGING_SQL})
      GROUP BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, trip_distance, total_amount HAVING count(*) > 1)
"""

DELETE_INSERT_ZONES_SQL = f"""
WITH target AS ({WINDOWED_STAGING_SQL}),
batch AS (SELECT * FROM target WHERE pickup_datetime >= TIMESTAMP '2020-12-01')
SELECT trip_id, pickup_location_id, pickup_datetime, total_amount FROM target
WHERE pickup_location_id NOT IN (SELECT pickup_location_id FROM batch)
UNION ALL
SELECT trip_id, pickup_location_id, pickup_datetime, total_amount FROM batch
"""

WINDOWED_LOAD_CHECKS_SQL = f"""
WITH s AS ({WINDOWED_STAGING_SQL}),
r AS ({DAILY_PAYMENT_REPORT_SQL}),
checks AS (
  SELECT 'payment_names' AS table_name, 'payment_type_id' AS column_name, 'not_null' AS "check",
    count_if(payment_type_id IS NULL) AS failures FROM payment_names
  UNION ALL SELECT 'payment_names', 'payment_type_id', 'unique',
    (SELECT count(*) FROM (SELECT payment_type_id FROM payment_names WHERE payment_type_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'payment_names', 'payment_type_name', 'not_null', count_if(payment_type_name IS NULL)
    FROM payment_names
  UNION ALL SELECT 'windowed_staging', 'trip_id', 'not_null', count_if(trip_id IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'taxi_type', 'not_null', count_if(taxi_type IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'vendor_id', 'not_null', count_if(vendor_id IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'pickup_datetime', 'not_null', count_if(pickup_datetime IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'dropoff_datetime', 'not_null', count_if(dropoff_datetime IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'pickup_location_id', 'not_null', count_if(pickup_location_id IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'dropoff_location_id', 'not_null', count_if(dropoff_location_id IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'payment_type_id', 'not_null', count_if(payment_type_id IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'payment_type_name', 'not_null', count_if(payment_type_name IS NULL) FROM s
  UNION ALL SELECT 'windowed_staging', 'trip_id', 'unique',
    (SELECT count(*) FROM (SELECT trip_id FROM s WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'windowed_staging', 'trip_id', 'duplicate_trip_ids',
    (SELECT count(*) FROM (SELECT trip_id FROM s WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'windowed_staging', 'passenger_count', 'non_negative', count_if(passenger_count < 0) FROM s
  UNION ALL SELECT 'windowed_staging', 'trip_distance', 'non_negative', count_if(trip_distance < 0) FROM s
  UNION ALL SELECT 'windowed_staging', 'fare_amount', 'non_negative', count_if(fare_amount < 0) FROM s
  UNION ALL SELECT 'windowed_staging', 'total_amount', 'non_negative', count_if(total_amount < 0) FROM s
  UNION ALL SELECT 'daily_payment_report', 'taxi_type', 'not_null', count_if(taxi_type IS NULL) FROM r
  UNION ALL SELECT 'daily_payment_report', 'trip_date', 'not_null', count_if(trip_date IS NULL) FROM r
  UNION ALL SELECT 'daily_payment_report', 'payment_type_name', 'not_null', count_if(payment_type_name IS NULL) FROM r
  UNION ALL SELECT 'daily_payment_report', 'trip_count', 'non_negative', count_if(trip_count < 0) FROM r
  UNION ALL SELECT 'daily_payment_report', 'total_amount_sum', 'non_negative', count_if(total_amount_sum < 0) FROM r
  UNION ALL SELECT 'daily_payment_report', 'avg_trip_distance', 'non_negative', count_if(avg_trip_distance < 0) FROM r
)
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""


def windowed_load_run(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, services: tuple[str, ...] = ("yellow", "green"),
                      root: str | None = None, folder: str | None = None) -> DataFrame:
    """One whole run: land the window's monthly files, refresh staging and report, check.

    ``ingestion.trips`` is appended to (a second run doubles it); the payment
    lookup is replaced; staging and the report replace only the window. A
    backfill is the same call with a wider window.
    """
    from tripline.sources.ingest import ingest_monthly_range, table_file_store
    session.prepare(spark)
    store = WindowedStore(spark, folder or session.run_folder(spark, "windowed_load_run", root))
    landed_path = f"{store.folder}/ingestion_trips"
    stores = {s: table_file_store(read_table(spark, data_dir, f"{s}_trips")) for s in services}
    ingest_monthly_range(spark, read_table(spark, data_dir, "source_files"), stores, start, end,
                         landed_path)
    seed_path = f"{store.folder}/payment_lookup"
    read_table(spark, data_dir, "payment_names").write.mode("overwrite").parquet(seed_path)
    seed = spark.read.parquet(seed_path)
    q.with_status(seed_checks(seed)).write.mode("append").parquet(store.checks)
    landed = landed_from_union(spark.read.parquet(landed_path))
    store.refresh_staging(stage_window(landed, seed, start, end), start, end)
    store.refresh_report(start, end)
    rows = [("ingestion.trips", spark.read.parquet(landed_path).count()),
            ("ingestion.payment_lookup", seed.count()),
            ("staging.trips", store.staging_table().count()),
            ("reports.trips_report", store.report_table().count())]
    return spark.createDataFrame(rows, "asset string, rows bigint")


def _listed_only(sql: str) -> str:
    """Expected-result SQL restricted to trip rows whose source file is in the listing."""
    for table in ("yellow_trips", "green_trips"):
        sql = sql.replace(f"FROM {table}\n", f"FROM (SELECT * FROM {table} WHERE source_url IN "
                          f"(SELECT url FROM source_files)) AS {table}\n")
    return sql


WINDOWED_LOAD_RUN_SQL = f"""
SELECT 'ingestion.trips' AS asset, CAST(
  (SELECT count(*) FROM yellow_trips WHERE source_url IN (SELECT url FROM source_files
     WHERE service = 'yellow' AND year_month >= '2019-01' AND year_month < '2021-01'))
  + (SELECT count(*) FROM green_trips WHERE source_url IN (SELECT url FROM source_files
     WHERE service = 'green' AND year_month >= '2019-01' AND year_month < '2021-01')) AS BIGINT) AS rows
UNION ALL SELECT 'ingestion.payment_lookup', CAST(count(*) AS BIGINT) FROM payment_names
UNION ALL SELECT 'staging.trips', CAST(count(*) AS BIGINT) FROM ({_listed_only(WINDOWED_STAGING_SQL)})
UNION ALL SELECT 'reports.trips_report', CAST(count(*) AS BIGINT)
  FROM ({_listed_only(DAILY_PAYMENT_REPORT_SQL)})
"""
