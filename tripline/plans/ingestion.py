"""Ingestion jobs over the published-file listing, the trip tables and the API dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.operators.load import write_replace
from tripline.sources.file_store import folder_file_store
from tripline.sources.ingest import (convert_months, ingest_monthly_range, page_records,
                                     pages_before_first_empty, scan_skip_broken,
                                     table_file_store)
from tripline.sources.tables import read_table


def _stores(spark: SparkSession, data_dir: str, services) -> dict:
    return {s: table_file_store(read_table(spark, data_dir, f"{s}_trips")) for s in services}


def monthly_range_ingest(spark: SparkSession, data_dir: str,
                         services: tuple[str, ...] = ("yellow", "green"),
                         start: str = "2019-01", end: str = "2021-01",
                         root: str | None = None) -> DataFrame:
    """Land every listed file of the services for months ``[start, end)``; report each month."""
    session.prepare(spark)
    landed_path = f"{session.run_folder(spark, 'ingestion', root)}/trips"
    status, _ = ingest_monthly_range(spark, read_table(spark, data_dir, "source_files"),
                                     _stores(spark, data_dir, services), start, end, landed_path)
    return status


LANDED_COLUMNS = [
    ("taxi_type", "string"), ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "int"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("total_amount", "double"), ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"), ("source_url", "string"), ("extracted_at", "timestamp"),
]
_STAMPED = ("taxi_type", "source_url", "extracted_at")


def land_listed_files(spark: SparkSession, listing: DataFrame, store_folder: str, landed_path: str,
                      services: tuple[str, ...] = ("yellow", "green"),
                      start: str = "2019-01-01", end: str = "2021-01-01") -> DataFrame:
    """Append the trips of all listed monthly files to the raw table at ``landed_path``; return them.

    Files are taken for months from that of ``start`` whose first day lies before ``end``. Those absent
    from the store are skipped, unlisted ones aren't read, and one listed twice is read once. Columns that
    a file or service lacks are NULL.
    """
    session.prepare(spark)
    expected = [column for column in LANDED_COLUMNS if column[0] not in _STAMPED]
    stores = {service: folder_file_store(spark, store_folder, service, expected) for service in services}
    _, landed = ingest_monthly_range(spark, listing, stores, start, end, landed_path)
    return landed.select(*[F.col(name).cast(kind).alias(name) for name, kind in LANDED_COLUMNS])


def resumable_ingest(spark: SparkSession, data_dir: str, first: str = "2019-01",
                     last: str = "2020-12",
                     done: tuple[str, ...] = ("2019-01", "2019-02", "2019-03", "2019-04",
                                              "2019-05", "2019-06"),
                     root: str | None = None) -> DataFrame:
    """Convert for-hire months, skipping done ones and reporting failures per month."""
    session.prepare(spark)
    out = f"{session.run_folder(spark, 'fhv_converted', root)}/fhv_trips"
    return convert_months(spark, read_table(spark, data_dir, "source_files"),
                          table_file_store(read_table(spark, data_dir, "fhv_trips")),
                          "fhv", first, last, out, done)


def parquet_scan_skip_broken(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per readable monthly file; broken files are ignored."""
    session.prepare(spark)
    return scan_skip_broken(read_table(spark, data_dir, "source_files"),
                            table_file_store(read_table(spark, data_dir, "fhv_trips")), "fhv")


def paged_json_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records of every endpoint's pages up to the first empty page, landed as a table."""
    session.prepare(spark)
    pages = read_table(spark, data_dir, "api_pages")
    target = f"{session.run_folder(spark, 'api_trips', root)}/trips"
    write_replace(page_records(pages_before_first_empty(pages)), target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- expected results as DuckDB SQL

MONTHLY_RANGE_INGEST_SQL = """
WITH months AS (SELECT strftime(m, '%Y-%m') AS year_month
                FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(m)),
wanted AS (SELECT s.service, m.year_month FROM (VALUES ('yellow'), ('green')) s(service), months m),
counts AS (SELECT source_url, count(*) AS n FROM yellow_trips GROUP BY 1
           UNION ALL SELECT source_url, count(*) FROM green_trips GROUP BY 1)
SELECT w.service, w.year_month, CASE WHEN f.url IS NULL THEN 'missing' ELSE 'loaded' END AS status,
  CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM wanted w LEFT JOIN source_files f ON f.service = w.service AND f.year_month = w.year_month
LEFT JOIN counts c ON c.source_url = f.url
"""

RESUMABLE_INGEST_SQL = """
WITH months AS (SELECT strftime(m, '%Y-%m') AS year_month
                FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(m)),
counts AS (SELECT source_url, count(*) AS n FROM fhv_trips GROUP BY 1),
judged AS (
  SELECT m.year_month,
    CASE WHEN m.year_month IN ('2019-01','2019-02','2019-03','2019-04','2019-05','2019-06') THEN 'skipped'
         WHEN f.url IS NULL OR f.size_bytes <= 1024 THEN 'failed' ELSE 'ok' END AS status, f.url
  FROM months m LEFT JOIN source_files f ON f.service = 'fhv' AND f.year_month = m.year_month)
SELECT year_month, status, CAST(CASE WHEN status = 'ok' THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS rows
FROM judged j LEFT JOIN counts c ON c.source_url = j.url
"""

PARQUET_SCAN_SKIP_BROKEN_SQL = """
SELECT f.year_month, CAST(count(t.source_url) AS BIGINT) AS trips
FROM source_files f LEFT JOIN fhv_trips t ON t.source_url = f.url
WHERE f.service = 'fhv' AND f.size_bytes > 1024 GROUP BY f.year_month
"""

_API_STRUCT = ("[{" + ", ".join(f'"{n}": "{t}"' for n, t in [
    ("vendor_name", "VARCHAR"), ("trip_pickup_datetime", "VARCHAR"),
    ("trip_dropoff_datetime", "VARCHAR"), ("passenger_count", "BIGINT"),
    ("trip_distance", "DOUBLE"), ("start_lon", "DOUBLE"), ("start_lat", "DOUBLE"),
    ("end_lon", "DOUBLE"), ("end_lat", "DOUBLE"), ("payment_type", "VARCHAR"),
    ("fare_amt", "DOUBLE"), ("surcharge", "DOUBLE"), ("tip_amt", "DOUBLE"),
    ("tolls_amt", "DOUBLE"), ("total_amt", "DOUBLE")]) + "}]")

PAGED_JSON_INGEST_SQL = f"""
WITH p AS (SELECT endpoint, page_number, body, json_array_length(body) AS n FROM api_pages),
stops AS (SELECT endpoint, min(page_number) FILTER (WHERE n = 0) AS s FROM p GROUP BY 1),
taken AS (SELECT p.endpoint, p.page_number, p.body FROM p JOIN stops USING (endpoint)
          WHERE s IS NULL OR page_number < s),
recs AS (SELECT endpoint, page_number, unnest(from_json(body, '{_API_STRUCT}')) AS r FROM taken)
SELECT endpoint, page_number, r.vendor_name,
  try_strptime(r.trip_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_datetime,
  try_strptime(r.trip_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_datetime,
  r.passenger_count, r.trip_distance, r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.payment_type,
  r.fare_amt, r.surcharge, r.tip_amt, r.tolls_amt, r.total_amt
FROM recs
"""
