"""Ingestion of published monthly files and of a paged JSON API.

A manifest of (service, month) pairs is built with Spark from the run window,
matched against the listing of published files, and every listed file is read
in one multi-file scan; months without a file are reported, not fatal. In this
offline build the published files are served by a *file store*: the trip tables
themselves, where a file's content is the rows whose ``source_url`` is its URL.
A deployment with reachable files passes a store that reads the URLs instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import TIME_TEXT
from tripline.operators.load import path_exists

# A file store maps a DataFrame of file URLs (column ``url``) to those files' rows.
FileStore = Callable[[DataFrame], DataFrame]


def table_file_store(trips: DataFrame, url_col: str = "source_url") -> FileStore:
    """Serve files from a table that records each row's source file URL.

    The trip table is scanned once, in a semi join with the requested URLs.
    """
    def fetch(urls: DataFrame) -> DataFrame:
        wanted = urls.select(F.col("url").alias("_url")).distinct()
        return trips.join(wanted, trips[url_col] == wanted["_url"], "left_semi")
    return fetch


def _as_date(value: str) -> str:
    return value + "-01" if len(value) == 7 else value[:10]


def manifest(spark: SparkSession, services: Sequence[str], start: str, end: str) -> DataFrame:
    """Every (service, year_month) whose month starts in ``[month of start, end)``.

    ``start`` and ``end`` are dates or 'yyyy-MM' months (a month means its first
    day), so 2019-01 to 2021-01 lists 2019-01 through 2020-12. The list is
    generated by Spark from the two bounds; it has one row per service-month.
    """
    first = F.trunc(F.to_date(F.lit(_as_date(start))), "month")
    last = F.trunc(F.date_sub(F.to_date(F.lit(_as_date(end))), 1), "month")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    per_service = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in services])).alias("service"), months.alias("ms"))
    exploded = per_service.select("service", F.explode("ms").alias("m"))
    return exploded.select("service", F.date_format("m", "yyyy-MM").alias("year_month"))


def match_listing(wanted: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows with their listed file (url, size) or NULL when the month is missing."""
    files = listing.select("service", "year_month", "url", "size_bytes")
    return wanted.join(files, ["service", "year_month"], "left")


def ingest_monthly_range(spark: SparkSession, listing: DataFrame,
                         stores: dict[str, FileStore], start: str, end: str,
                         landed_path: str | None = None,
                         extracted_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Land every listed file of the services and months as one raw table.

    Returns ``(status, landed)``: one status row per (service, year_month) with
    'loaded' or 'missing' and the rows landed from all its files, and the landed rows
    (union by name, stamped with taxi_type, source_url and one extraction time
    for the whole run). When ``landed_path`` is given the rows are appended
    there and the status counts are taken from what was written.
    """
    services = list(stores)
    matched = match_listing(manifest(spark, services, start, end), listing)
    run_time = extracted_at or dt.datetime.now(dt.timezone.utc)
    parts = []
    for service, store in stores.items():
        urls = matched.where((F.col("service") == service) & F.col("url").isNotNull())
        rows = store(urls).withColumns({
            "taxi_type": F.lit(service),
            "extracted_at": F.lit(run_time).cast("timestamp"),
        })
        parts.append(rows)
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p, allowMissingColumns=True)
    if landed_path:
        landed.write.mode("append").parquet(landed_path)
        stored = spark.read.schema(landed.schema).parquet(landed_path)
        landed = stored.where(F.col("extracted_at") == F.lit(run_time).cast("timestamp"))
    counts = landed.groupBy(F.col("taxi_type").alias("service"), F.col("source_url").alias("url")).agg(
        F.count(F.lit(1)).alias("rows"))
    # A month may have several files, and a file may be listed more than once.
    status = (matched.select("service", "year_month", "url").distinct().join(counts, ["service", "url"], "left")
              .groupBy("service", "year_month")
              .agg(F.when(F.count("url") > 0, "loaded").otherwise("missing").alias("status"),
                   F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows")))
    return status, landed


# ---------------------------------------------------------------- resumable conversion

BROKEN_FILE_BYTES = 1024


def convert_months(spark: SparkSession, listing: DataFrame, store: FileStore, service: str,
                   first: str, last: str, out_path: str,
                   done: Sequence[str] = ()) -> DataFrame:
    """Convert one service's monthly files for ``[first, last]`` (months, inclusive) to Parquet.

    Months in ``done`` or already present under ``out_path`` are skipped. A
    month fails when no file is listed or the listed file is broken (1,024 bytes
    or less); failures do not stop other months. All converted months are
    written in one job, one partition folder per month; the commit protocol
    publishes a job's files only when it succeeds, so a failure leaves no
    partial output. Returns one status row per month.
    """
    finished = set(done)
    if path_exists(spark, out_path):
        finished |= {r[0] for r in spark.read.parquet(out_path).select("year_month")
                     .distinct().collect()}
    end = (dt.date.fromisoformat(last + "-01") + dt.timedelta(days=32)).strftime("%Y-%m")
    matched = match_listing(manifest(spark, [service], first, end), listing)
    judged = matched.withColumn(
        "status",
        F.when(F.col("year_month").isin(sorted(finished)), "skipped")
        .when(F.col("url").isNull() | (F.col("size_bytes") <= BROKEN_FILE_BYTES), "failed")
        .otherwise("ok"))
    ok = judged.where(F.col("status") == "ok")
    rows = store(ok).join(ok.select(F.col("url").alias("source_url"), "year_month"), "source_url")
    rows.write.mode("append").partitionBy("year_month").parquet(out_path)
    # With the schema given, a folder that no month was written to reads as empty.
    written = (spark.read.schema(rows.schema).parquet(out_path).groupBy("year_month")
               .agg(F.count(F.lit(1)).alias("written")))
    return (judged.join(written, "year_month", "left")
            .select("year_month", "status",
                    F.when(F.col("status") == "ok", F.coalesce("written", F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("rows"))
            # A month with several listed files is converted if any of them is.
            .groupBy("year_month").agg(F.max("status").alias("status"), F.max("rows").alias("rows")))


def scan_skip_broken(listing: DataFrame, store: FileStore, service: str) -> DataFrame:
    """Rows per kept file of a service, ignoring broken files; fails if none remain."""
    kept = listing.where((F.col("service") == service)
                         & (F.col("size_bytes") > BROKEN_FILE_BYTES))
    if kept.limit(1).count() == 0:
        raise FileNotFoundError(f"no readable {service} file: all are {BROKEN_FILE_BYTES} bytes or less")
    counts = store(kept).groupBy(F.col("source_url").alias("url")).agg(
        F.count(F.lit(1)).alias("trips"))
    return kept.join(counts, "url", "left").select(
        "year_month", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


# ---------------------------------------------------------------- paged JSON

# Declared record fields of the trips API and their types.
API_RECORD_FIELDS = [
    ("vendor_name", "string"), ("trip_pickup_datetime", "string"),
    ("trip_dropoff_datetime", "string"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("start_lon", "double"), ("start_lat", "double"),
    ("end_lon", "double"), ("end_lat", "double"), ("payment_type", "string"),
    ("fare_amt", "double"), ("surcharge", "double"), ("tip_amt", "double"),
    ("tolls_amt", "double"), ("total_amt", "double"),
]


def pages_before_first_empty(pages: DataFrame) -> DataFrame:
    """Each endpoint's pages numbered below its first empty page (all pages if none is empty).

    The stop page per endpoint is a small aggregate joined back; later pages,
    including stray non-empty ones after the stop, are never read. A taken page
    that isn't a JSON array (an error page, say) fails the run.
    """
    empty = F.json_array_length("body") == 0
    stops = pages.groupBy("endpoint").agg(F.min(F.when(empty, F.col("page_number"))).alias("_stop"))
    return (pages.join(stops, "endpoint")
            .where(F.col("_stop").isNull() | (F.col("page_number") < F.col("_stop")))
            .withColumn("body", F.when(F.json_array_length("body").isNotNull(), F.col("body")).otherwise(
                F.raise_error(F.concat(F.lit("not a JSON array: page "), "page_number", F.lit(" of "), "endpoint"))))
            .drop("_stop"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of the taken pages; absent fields are NULL, unknown ones dropped."""
    schema = "array<struct<" + ", ".join(f"{n}: {t}" for n, t in API_RECORD_FIELDS) + ">>"
    records = pages.select("endpoint", "page_number",
                           F.explode(F.from_json("body", schema)).alias("r"))
    times = {c: F.try_to_timestamp(F.col(f"r.{c}"), F.lit(TIME_TEXT)).cast("timestamp_ntz")
             for c in ("trip_pickup_datetime", "trip_dropoff_datetime")}
    return records.select("endpoint", "page_number",
                          *[times.get(n, F.col(f"r.{n}")).alias(n) for n, _ in API_RECORD_FIELDS])
