"""Warehouse-side jobs: table layouts, external tables, profiles, landing and seeds."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.columns import snake_case, snake_case_columns
from tripline.operators.layout import file_sizes, write_even_files, write_partitioned_clustered
from tripline.operators.load import write_append, write_replace
from tripline.sources.tables import TRIP_TABLES, read_table, table_path

CLUSTERED_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     "PULocationID", "total_amount", "dropoff_day"]


def day_partitioned_copy(spark: SparkSession, data_dir: str, path: str) -> None:
    """Copy yellow trips partitioned by drop-off day and clustered by vendor."""
    yellow = read_table(spark, data_dir, "yellow_trips")
    copy = yellow.withColumn("dropoff_day", F.to_date("tpep_dropoff_datetime"))
    write_partitioned_clustered(copy, path, "dropoff_day", "VendorID", "tpep_pickup_datetime")


def partitioned_clustered_copy(spark: SparkSession, data_dir: str,
                               root: str | None = None) -> DataFrame:
    """Write the day-partitioned, vendor-clustered copy and read it back."""
    session.prepare(spark)
    path = f"{session.run_folder(spark, 'yellow_by_day', root)}/yellow_trips"
    day_partitioned_copy(spark, data_dir, path)
    return spark.read.parquet(path).select(*CLUSTERED_COLUMNS)


def vendors_in_days(copy: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct vendors with drop-offs in ``[first_day, last_day]``, whole days.

    The predicate names the partition column itself, so only the requested
    days' files are read (``PartitionFilters`` in the plan).
    """
    days = F.col("dropoff_day").between(F.lit(first_day).cast("date"),
                                        F.lit(last_day).cast("date"))
    return copy.where(days).select("VendorID").distinct()


def day_folders(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """The copy restricted to the requested days' folders: only those are listed and read."""
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]
    if not days:
        return spark.read.parquet(path).limit(0)
    glob = f"{path}/dropoff_day={{{','.join(days)}}}"
    try:
        return spark.read.option("basePath", path).parquet(glob)
    except Exception as error:  # no folder matches: none of the days has trips
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.read.parquet(path).limit(0)


def vendors_in_day_range(spark: SparkSession, data_dir: str, first_day: str = "2020-03-01",
                         last_day: str = "2020-03-15", root: str | None = None) -> DataFrame:
    """Build the day-partitioned copy, then read only the requested days from it."""
    session.prepare(spark)
    path = f"{session.run_folder(spark, 'yellow_by_day', root)}/yellow_trips"
    day_partitioned_copy(spark, data_dir, path)
    return vendors_in_days(day_folders(spark, path, first_day, last_day), first_day, last_day)


def repartitioned_files(spark: SparkSession, data_dir: str, files: int = 4,
                        root: str | None = None) -> DataFrame:
    """Rewrite yellow trips as ``files`` similar files; one row per file with its rows."""
    session.prepare(spark)
    path = f"{session.run_folder(spark, 'yellow_repartitioned', root)}/yellow_trips"
    write_even_files(read_table(spark, data_dir, "yellow_trips"), path, files)
    per_file = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
                .agg(F.count(F.lit(1)).alias("rows")))
    # One row per written file: the ranked set is as small as the file count.
    index = F.row_number().over(Window.orderBy("file_name")) - 1
    return per_file.select(index.cast("int").alias("file_index"), "rows")


def external_table_counts(spark: SparkSession, data_dir: str,
                          name: str = "yellow_trips_external") -> DataFrame:
    """Register the landed yellow files as an external table and count through it."""
    session.prepare(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=table_path(data_dir, "yellow_trips"), source="parquet")
    return spark.table(name).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct("PULocationID").alias("distinct_pickup_zones"))


def table_profile(spark: SparkSession, data_dir: str,
                  tables: tuple[str, ...] = TRIP_TABLES) -> DataFrame:
    """Row count, column types and data size on disk of each trip table.

    Row counts come from Parquet footers and sizes from a file listing, so no
    data pages are read; the per-column rows are built from the schema.
    """
    session.prepare(spark)
    rows = []
    for table in tables:
        df = read_table(spark, data_dir, table)
        count = df.count()
        size = file_sizes(spark, table_path(data_dir, table)).agg(F.sum("length")).first()[0]
        for position, f in enumerate(df.schema.fields, start=1):
            rows.append((table, f.name, position, f.dataType.simpleString(), count, size))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, column_position int, data_type string, "
              "row_count bigint, bytes bigint")


def append_rerun(spark: SparkSession, data_dir: str, month: str = "2019-02",
                 root: str | None = None) -> DataFrame:
    """Append one landed month of green trips twice; each distinct row then has 2x copies."""
    session.prepare(spark)
    path = f"{session.run_folder(spark, 'green_raw', root)}/green_trips"
    batch = read_table(spark, data_dir, "green_trips").where(
        F.col("source_url").endswith(f"_tripdata_{month}.parquet"))
    write_append(batch, path)
    write_append(batch, path)
    stored = spark.read.parquet(path)
    return (stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))
            .select("lpep_pickup_datetime", "VendorID", "PULocationID", "total_amount",
                    "extracted_at", "copies"))


def column_name_map(spark: SparkSession, data_dir: str,
                    tables: tuple[str, ...] = TRIP_TABLES) -> DataFrame:
    """snake_case target name of every trip-table column; a collision fails the job."""
    rows = []
    for table in tables:
        df = read_table(spark, data_dir, table)
        snake_case_columns(df)
        rows += [(table, c, snake_case(c)) for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, source_name string, target_name string")


def landing_load_package(spark: SparkSession, data_dir: str, mode: str = "dev",
                         root: str | None = None, schema: str = "trips_raw") -> DataFrame:
    """Land one extract by schema, table and load ID, then load a dev or prod target from it.

    The landed files are the single source for every target: the same load ID
    can be loaded again into another target without touching the source.
    """
    if mode not in ("dev", "prod"):
        raise ValueError("mode must be 'dev' or 'prod'")
    session.prepare(spark)
    base = session.run_folder(spark, "landing", root)
    load_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rows = []
    for table in ("yellow_trips", "green_trips"):
        landed_path = f"{base}/{schema}/{table}/{load_id}"
        write_replace(read_table(spark, data_dir, table), landed_path)
        landed = spark.read.parquet(landed_path)
        write_replace(snake_case_columns(landed), f"{base}/{mode}/{table}")
        rows.append((table, landed.count(), load_id))
    return spark.createDataFrame(rows, "table_name string, rows bigint, load_id string")


SEEDS = {
    "taxi_zones": ("locationid", "zone"),
    "payment_types": ("payment_type", "description"),
    "payment_names": ("payment_type_id", "payment_type_name"),
}


def seed_tables_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each lookup seed as a typed table, then check key uniqueness and names."""
    session.prepare(spark)
    folder = session.run_folder(spark, "seeds", root)
    frames = []
    for seed, (key, name) in SEEDS.items():
        write_replace(read_table(spark, data_dir, seed), f"{folder}/{seed}")
        stored = spark.read.parquet(f"{folder}/{seed}")
        frames.append(stored.agg(
            F.lit(seed).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            ((F.count_distinct(key) == F.count(F.lit(1))) & (F.count_if(F.col(key).isNull()) == 0))
            .alias("key_unique"),
            (F.count_if(F.col(name).isNull()) == 0).alias("names_not_null")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def month_series(spark: SparkSession, data_dir: str, start: str = "2019-11-15",
                 end: str = "2020-03-01") -> DataFrame:
    """Months of a run window in both forms the loaders use.

    'inclusive' lists every month from start's month to end's month;
    'starts_before_end' lists month starts m with start's month <= m < end.
    """
    session.prepare(spark)
    first = F.trunc(F.lit(start).cast("date"), "month")
    last = F.trunc(F.lit(end).cast("date"), "month")
    months = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month")))
                                   .alias("month"))
    inclusive = months.select(F.lit("inclusive").alias("form"), "month")
    before_end = months.where(F.col("month") < F.lit(end).cast("date")).select(
        F.lit("starts_before_end").alias("form"), "month")
    return inclusive.unionByName(before_end)


# ---------------------------------------------------------------- expected results as DuckDB SQL

PARTITIONED_CLUSTERED_COPY_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, total_amount,
  CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day FROM yellow_trips
"""

VENDORS_IN_DAY_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""

EXTERNAL_TABLE_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT PULocationID) AS distinct_pickup_zones FROM yellow_trips
"""

_GREEN_COLUMNS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, "
                  "RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
                  "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
                  "improvement_surcharge, total_amount, payment_type, trip_type, "
                  "congestion_surcharge, source_url, extracted_at")

APPEND_RERUN_SQL = f"""
SELECT lpep_pickup_datetime, VendorID, PULocationID, total_amount, extracted_at, 2 * count(*) AS copies
FROM green_trips WHERE suffix(source_url, '_tripdata_2019-02.parquet')
GROUP BY {_GREEN_COLUMNS}
"""

_SNAKE = (r"lower(regexp_replace(regexp_replace(column_name, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'), "
          r"'([a-z0-9])([A-Z])', '\1_\2', 'g'))")

COLUMN_NAME_MAP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name AS source_name, {_SNAKE} AS target_name "
    f"FROM (DESCRIBE {t})" for t in TRIP_TABLES)

SEED_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS table_name, count(*) AS rows, "
    f"(count(DISTINCT {k}) = count(*) AND count_if({k} IS NULL) = 0) AS key_unique, "
    f"count_if({n} IS NULL) = 0 AS names_not_null FROM {s}" for s, (k, n) in SEEDS.items())

MONTH_SERIES_SQL = """
SELECT 'inclusive' AS form, CAST(m AS DATE) AS month
FROM range(DATE '2019-11-01', DATE '2020-03-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
UNION ALL
SELECT 'starts_before_end', CAST(m AS DATE)
FROM range(DATE '2019-11-01', DATE '2020-03-01', INTERVAL 1 MONTH) t(m)
"""
