"""Re-runnable monthly load of one service's trips into a service table.

Each load takes one monthly file's rows, stamps every row with a fingerprint
(an MD5 of vendor, both times, both zones, fare and distance) and the file name,
reloads a staging table with them, and inserts into the service table only the
rows whose fingerprint the table lacks. Loading the same month again therefore
adds nothing, while repeats inside one file are all kept. Loads into one table
run one at a time. The service table is bucketed by fingerprint and partitioned
by the month of the trip, which equal fingerprints share. A load thus moves only
its own rows and compares them with stored trips of the same months, however many
others the table has. A backfill lays the raw trips out by month first, so each
load also reads only its own.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.keys import row_fingerprint
from tripline.functions.text import plain_number_text, time_text
from tripline.operators.bucketed_table import BucketedTable
from tripline.operators.load import MAX_RECORDS_PER_FILE, laid_out
from tripline.sources.tables import read_table

PREFIX = {"yellow": "tpep", "green": "lpep"}
RESULT_COLUMNS = ["unique_row_id", "filename", "VendorID", "pickup_datetime", "dropoff_datetime",
                  "PULocationID", "DOLocationID", "fare_amount", "trip_distance", "total_amount"]
TEXT_IDS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]

FILE_MONTH = r"_tripdata_([0-9]{4}-[0-9]{2})\.parquet$"
# Partition column of raw trips that are laid out by their file's month.
SOURCE_MONTH = "source_month"
ROW_GROUP_BYTES = 4 << 20
# Buckets of a service table: a load works on them side by side, each with its share of all stored fingerprints.
BUCKETS = 16

_table_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


def month_batch(raw: DataFrame, service: str, month: str) -> DataFrame:
    """Rows that came from the service's file for ``month`` (by the source URL)."""
    if SOURCE_MONTH in raw.columns:
        raw = raw.where(F.col(SOURCE_MONTH) == month).drop(SOURCE_MONTH)
    return raw.where(F.col("source_url").endswith(f"_tripdata_{month}.parquet"))


def laid_out_by_month(raw: DataFrame, path: str) -> DataFrame:
    """``raw``, stored with a folder for each file's month, in row groups small enough to share out a month among tasks."""
    monthly = raw.withColumn(SOURCE_MONTH, F.regexp_extract("source_url", FILE_MONTH, 1))
    (laid_out(monthly, [SOURCE_MONTH], SOURCE_MONTH).write.mode("overwrite").partitionBy(SOURCE_MONTH)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))
    return raw.sparkSession.read.schema(monthly.schema).parquet(path)


def stamp(batch: DataFrame, service: str) -> DataFrame:
    """Fingerprint and file name on every row; IDs stored as text, times renamed."""
    p = PREFIX[service]
    fingerprint = row_fingerprint([
        F.col("VendorID"), time_text(f"{p}_pickup_datetime"), time_text(f"{p}_dropoff_datetime"),
        F.col("PULocationID"), F.col("DOLocationID"), plain_number_text("fare_amount"),
        plain_number_text("trip_distance")])
    keyed = batch.withColumns({
        "unique_row_id": fingerprint,
        "filename": F.substring_index("source_url", "/", -1),
    })
    renamed = keyed.withColumnsRenamed({f"{p}_pickup_datetime": "pickup_datetime",
                                        f"{p}_dropoff_datetime": "dropoff_datetime"})
    typed = renamed.withColumns({c: F.col(c).cast("string") for c in TEXT_IDS})
    body = [c for c in batch.columns if c not in ("source_url", "extracted_at")]
    body = [{f"{p}_pickup_datetime": "pickup_datetime",
             f"{p}_dropoff_datetime": "dropoff_datetime"}.get(c, c) for c in body]
    return typed.select("unique_row_id", "filename", *body)


def trip_month() -> Column:
    """Month of the first time in a stamped row's fingerprint."""
    return F.coalesce(F.date_format(F.coalesce("pickup_datetime", "dropoff_datetime"), "yyyy-MM"), F.lit("none"))


def merged_months(raw: DataFrame, service: str) -> DataFrame:
    """The rows a service table holds once every month in ``raw`` was loaded into it, in order.

    That is every row whose fingerprint no earlier month has, so one pass over the trips tells what
    many loads would keep. Rows whose URL names no month are never loaded.
    """
    rows = stamp(raw.where(F.col("source_url").rlike(FILE_MONTH)), service)
    month = F.regexp_extract("filename", FILE_MONTH, 1)
    earliest = rows.groupBy(F.col("unique_row_id").alias("_seen")).agg(F.min(month).alias("_first_month"))
    return rows.join(earliest, (F.col("unique_row_id") == F.col("_seen"))
                     & (month == F.col("_first_month"))).drop("_seen", "_first_month")


class MonthlyMergeTarget:
    """A service table and its staging table under one folder."""

    def __init__(self, spark: SparkSession, folder: str, service: str, raw: DataFrame, buckets: int = BUCKETS):
        self.spark, self.service = spark, service
        self.table = BucketedTable(spark, f"{folder}/{service}_tripdata", "unique_row_id", buckets, trip_month())
        self.staging = f"{folder}/{service}_tripdata_staging"
        self.raw = raw
        self.schema = stamp(raw.drop(SOURCE_MONTH).limit(0), service).schema

    def load(self, month: str, count: bool = True) -> int | None:
        """Load one month; returns the rows inserted into the service table when ``count``."""
        with _table_locks[self.table.folder]:
            self.table.create(self.schema)
            stamped = stamp(month_batch(self.raw, self.service, month), self.service)
            stamped.write.mode("overwrite").parquet(self.staging)
            before = self.rows().count() if count else 0
            self.table.insert_new(self.spark.read.schema(self.schema).parquet(self.staging))
            return self.rows().count() - before if count else None

    def rows(self) -> DataFrame:
        return self.table.rows()

    def rows_per_month(self) -> dict[str, int]:
        """Stored rows per source file month, in one aggregation over the table."""
        month = F.regexp_extract("filename", FILE_MONTH, 1)
        counts = self.rows().groupBy(month.alias("m")).count().collect()
        return {r.m: r["count"] for r in counts}


def monthly_merge_load(spark: SparkSession, data_dir: str, service: str = "yellow",
                       month: str = "2019-03", root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Load one month twice into an empty table; the second load adds nothing."""
    session.prepare(spark)
    target = MonthlyMergeTarget(spark, session.run_folder(spark, "monthly_merge", root),
                                service, read_table(spark, data_dir, f"{service}_trips"), buckets)
    target.load(month, count=False)
    target.load(month, count=False)
    return target.rows().select(*RESULT_COLUMNS)


def monthly_merge_backfill(spark: SparkSession, data_dir: str,
                           services: tuple[str, ...] = ("yellow", "green"),
                           first: str = "2019-01", last: str = "2020-12",
                           root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run every listed month's load in order for each service, then all of them again.

    Months without a published file are skipped. The month list comes from the
    file listing and is bounded by the requested range, so it is collected.
    """
    session.prepare(spark)
    folder = session.run_folder(spark, "monthly_merge_backfill", root)
    listed = (read_table(spark, data_dir, "source_files")
              .where(F.col("service").isin(list(services))
                     & (F.col("year_month") >= first) & (F.col("year_month") <= last))
              .select("service", "year_month").distinct().collect())
    months = {s: sorted(r.year_month for r in listed if r.service == s) for s in services}
    targets = {s: MonthlyMergeTarget(spark, folder, s, laid_out_by_month(
        read_table(spark, data_dir, f"{s}_trips"), f"{folder}/{s}_raw"), buckets) for s in services}
    # Every row a load inserts carries that load's file name, so per-load
    # insert counts are the per-file growth of the table across a pass: one
    # grouped count per pass instead of two counts per load.
    before = {s: {} for s in services}
    for s in services:
        for m in months[s]:
            targets[s].load(m, count=False)
    after_first = {s: targets[s].rows_per_month() for s in services}
    for s in services:
        for m in months[s]:
            targets[s].load(m, count=False)
    after_second = {s: targets[s].rows_per_month() for s in services}

    def grown(s: str, m: str, old: dict, new: dict) -> int:
        return new[s].get(m, 0) - old[s].get(m, 0)

    rows = [(s, m, grown(s, m, before, after_first), grown(s, m, after_first, after_second))
            for s in services for m in months[s]]
    return spark.createDataFrame(
        rows, "service string, year_month string, inserted bigint, rerun_inserted bigint")


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _plain(col: str) -> str:
    return (f"regexp_replace(CAST(CAST({col} AS DECIMAL(38,10)) AS VARCHAR), "
            r"'(\.[0-9]*[1-9])0+$|\.0+$', '\1')")


def fingerprint_sql(p: str) -> str:
    parts = ["CAST(VendorID AS VARCHAR)", f"strftime({p}_pickup_datetime, '%Y-%m-%d %H:%M:%S')",
             f"strftime({p}_dropoff_datetime, '%Y-%m-%d %H:%M:%S')", "CAST(PULocationID AS VARCHAR)",
             "CAST(DOLocationID AS VARCHAR)", _plain("fare_amount"), _plain("trip_distance")]
    return "md5(" + " || ".join(f"coalesce({x}, '')" for x in parts) + ")"


MONTHLY_MERGE_LOAD_SQL = f"""
SELECT {fingerprint_sql('tpep')} AS unique_row_id, regexp_extract(source_url, '[^/]*$') AS filename,
  CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS VARCHAR) AS PULocationID,
  CAST(DOLocationID AS VARCHAR) AS DOLocationID, fare_amount, trip_distance, total_amount
FROM yellow_trips WHERE suffix(source_url, '_tripdata_2019-03.parquet')
"""

MONTHLY_MERGE_BACKFILL_SQL = f"""
WITH rows AS (
  SELECT 'yellow' AS service, regexp_extract(source_url, '_tripdata_([0-9-]+)\\.parquet$', 1) AS ym,
    {fingerprint_sql('tpep')} AS fp FROM yellow_trips
  UNION ALL
  SELECT 'green', regexp_extract(source_url, '_tripdata_([0-9-]+)\\.parquet$', 1),
    {fingerprint_sql('lpep')} FROM green_trips
), scoped AS (SELECT * FROM rows WHERE ym BETWEEN '2019-01' AND '2020-12'),
firsts AS (SELECT service, fp, min(ym) AS first_ym FROM scoped GROUP BY 1, 2),
ins AS (SELECT s.service, s.ym, count(*) AS n FROM scoped s JOIN firsts f
        ON s.service = f.service AND s.fp = f.fp AND s.ym = f.first_ym GROUP BY 1, 2),
files AS (SELECT DISTINCT service, year_month FROM source_files
          WHERE service IN ('yellow', 'green') AND year_month BETWEEN '2019-01' AND '2020-12')
SELECT f.service, f.year_month, CAST(coalesce(i.n, 0) AS BIGINT) AS inserted,
  CAST(0 AS BIGINT) AS rerun_inserted
FROM files f LEFT JOIN ins i ON f.service = i.service AND f.year_month = i.ym
"""
