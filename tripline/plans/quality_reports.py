"""Data-quality reports over the raw trip tables and the built models.

Each job returns one row per checked column (or test) with its failure count
and a pass/fail status, so the results can be stored and trended like any other
table. Checks over the same table share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.operators import quality as q
from tripline.plans import star_schema as ss
from tripline.plans import windowed_load as wl
from tripline.sources.tables import read_table

TIME_COLUMNS = {"yellow_trips": "tpep", "green_trips": "lpep"}


def raw_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required raw columns of both street-hail tables."""
    session.prepare(spark)
    frames = []
    for table, prefix in TIME_COLUMNS.items():
        cols = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime",
                "PULocationID", "DOLocationID", "payment_type"]
        frames.append(q.not_null(read_table(spark, data_dir, table), table, cols))
    return q.with_status(q.union_all(frames)).drop("check")


# Accepted codes of the raw trip columns.
ACCEPTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]
ACCEPTED_VENDORS = [1, 2, 4]
ACCEPTED_TRIP_TYPES = [1, 2]
ACCEPTED_FLAGS = ["Y", "N"]


def raw_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a non-NULL coded value outside its accepted list."""
    session.prepare(spark)
    frames = []
    for table in TIME_COLUMNS:
        allowed = {"payment_type": ACCEPTED_PAYMENT_TYPES, "VendorID": ACCEPTED_VENDORS,
                   "store_and_fwd_flag": ACCEPTED_FLAGS}
        if table == "green_trips":
            allowed["trip_type"] = ACCEPTED_TRIP_TYPES
        frames.append(q.accepted_rows(read_table(spark, data_dir, table), table, allowed))
    return q.with_status(q.union_all(frames)).drop("check")


def raw_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and non-positive amounts of the raw trip tables, one scan per table."""
    session.prepare(spark)
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count"]
    frames = []
    for table in TIME_COLUMNS:
        df = read_table(spark, data_dir, table)
        counts = df.agg(*[F.count_if(F.col(c) < 0).alias(f"n_{c}") for c in cols],
                        *[F.count_if(F.col(c) <= 0).alias(f"p_{c}") for c in cols])
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("negatives"),
                         F.col(f"p_{c}").alias("non_positive")) for c in cols]
        frames.append(counts.select(F.explode(F.array(*rows)).alias("r")).select(
            F.lit(table).alias("table_name"), "r.*"))
    out = q.union_all(frames)
    return out.withColumn("status", F.when(F.col("negatives") == 0, "pass").otherwise("fail"))


def location_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip location IDs with no zone row (NULL passes), per table and column."""
    session.prepare(spark)
    zones = read_table(spark, data_dir, "taxi_zones")
    columns = {"yellow_trips": ["PULocationID", "DOLocationID"],
               "green_trips": ["PULocationID", "DOLocationID"],
               "fhv_trips": ["PUlocationID", "DOlocationID"]}
    frames = [q.orphans(read_table(spark, data_dir, t), t, cols, zones, "locationid")
              for t, cols in columns.items()]
    return q.with_status(q.union_all(frames)).select(
        "table_name", "column_name", "failures", "orphan_ids", "status")


def trip_freshness(spark: SparkSession, data_dir: str,
                   as_of: str = "2021-01-02 12:00:00") -> DataFrame:
    """Hours since each trip source's newest pickup, relative to ``as_of``."""
    session.prepare(spark)
    pickups = {"yellow_trips": "tpep_pickup_datetime", "green_trips": "lpep_pickup_datetime",
               "fhv_trips": "pickup_datetime"}
    return q.union_all([q.freshness(read_table(spark, data_dir, t), t, c, as_of)
                        for t, c in pickups.items()])


def fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built fact's columns against its declared 27-column contract."""
    fact = ss.build_fact(spark, data_dir)
    rows = ss.contract_report(fact)
    return spark.createDataFrame(
        rows, "column_name string, position int, expected_type string, actual_type string, "
              "status string")


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip keys of the fact and of the staging table, and repeated zone IDs."""
    session.prepare(spark)
    fact = ss.build_fact(spark, data_dir)
    staged = wl.staged_window(spark, data_dir, wl.DEFAULT_START, wl.DEFAULT_END)
    frames = [q.repeated_values(fact, "fct_trips", ["trip_id"]),
              q.repeated_values(staged, "staging_trips", ["trip_id"]),
              q.repeated_values(read_table(spark, data_dir, "taxi_zones"), "taxi_zones",
                                ["locationid"])]
    return q.with_status(q.union_all(frames)).drop("check")


def grain_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain values held by more than one row in the revenue mart and the daily report."""
    session.prepare(spark)
    mart = ss.build_mart(spark, data_dir)
    staged = wl.staged_window(spark, data_dir, wl.DEFAULT_START, wl.DEFAULT_END)
    report = wl.daily_report(staged, wl.DEFAULT_START, wl.DEFAULT_END)
    frames = [q.repeated_values(mart, "monthly_zone_revenue",
                                ["pickup_zone", "revenue_month", "service_type"]),
              q.repeated_values(report, "daily_payment_report",
                                ["trip_date", "taxi_type", "payment_type_name"])]
    return q.with_status(q.union_all(frames)).select("table_name", "failures", "status")


def star_schema_test_results(models: dict[str, DataFrame]) -> DataFrame:
    """The star schema's 33 data tests over already built models."""
    nn = {
        "stg_green_trips": ["vendor_id", "pickup_datetime"],
        "stg_yellow_trips": ["vendor_id", "pickup_datetime"],
        "int_trips": ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"],
        "fct_trips": ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"],
        "dim_zones": ["location_id"],
        "dim_vendors": ["vendor_id"],
        "monthly_zone_revenue": ["pickup_zone", "revenue_month", "service_type",
                                 "revenue_monthly_total_amount", "total_monthly_trips"],
        "payment_types": ["payment_type"],
    }
    unique = [("int_trips", "trip_id"), ("fct_trips", "trip_id"), ("dim_zones", "location_id"),
              ("dim_vendors", "vendor_id"), ("payment_types", "payment_type")]
    frames = [q.not_null(models[m], m, cols) for m, cols in nn.items()]
    frames += [q.repeated_values(models[m], m, [c]) for m, c in unique]
    frames += [q.accepted_distinct(models[m], m, "service_type", ["Green", "Yellow"])
               for m in ("int_trips", "fct_trips", "monthly_zone_revenue")]
    rel = q.orphans(models["fct_trips"], "fct_trips", ["pickup_location_id", "dropoff_location_id"],
                    models["dim_zones"], "location_id").drop("orphan_ids")
    frames.append(rel)
    frames.append(q.repeated_values(models["monthly_zone_revenue"], "monthly_zone_revenue",
                                    ["pickup_zone", "revenue_month", "service_type"],
                                    "unique_combination"))
    out = q.with_status(q.union_all(frames))
    return out.select(F.col("table_name").alias("model"), "column_name",
                      F.col("check").alias("test"), "failures", "status")


def star_schema_tests(spark: SparkSession, data_dir: str, root: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Build the star schema over the whole input, run its 33 tests and store their report.

    With ``strict``, a failing test fails the run once the report is written.
    """
    from tripline.plans.star_schema_run import build_star_schema
    models = build_star_schema(spark, data_dir, root=root, run_tests=False).models
    report = f"{session.run_folder(spark, 'star_schema_tests', root)}/report"
    star_schema_test_results(models).write.parquet(report)
    stored = spark.read.parquet(report)
    if strict and (failed := [f"{row['model']}.{row['column_name']} {row['test']}"
                              for row in stored.where("status = 'fail'").collect()]):
        raise RuntimeError(f"failing tests: {', '.join(failed)}; report in {report}")
    return stored


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _nn(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS failures FROM {table}"
        for c in cols)


RAW_NOT_NULL_SQL = f"""
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
{_nn('yellow_trips', ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID', 'payment_type'])}
UNION ALL
{_nn('green_trips', ['VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'PULocationID', 'DOLocationID', 'payment_type'])})
"""

RAW_ACCEPTED_VALUES_SQL = """
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'yellow_trips' AS table_name, 'payment_type' AS column_name,
    count_if(payment_type IS NOT NULL AND payment_type NOT IN (0,1,2,3,4,5,6)) AS failures FROM yellow_trips
  UNION ALL SELECT 'yellow_trips', 'VendorID', count_if(VendorID IS NOT NULL AND VendorID NOT IN (1,2,4)) FROM yellow_trips
  UNION ALL SELECT 'yellow_trips', 'store_and_fwd_flag',
    count_if(store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y','N')) FROM yellow_trips
  UNION ALL SELECT 'green_trips', 'payment_type',
    count_if(payment_type IS NOT NULL AND payment_type NOT IN (0,1,2,3,4,5,6)) FROM green_trips
  UNION ALL SELECT 'green_trips', 'VendorID', count_if(VendorID IS NOT NULL AND VendorID NOT IN (1,2,4)) FROM green_trips
  UNION ALL SELECT 'green_trips', 'store_and_fwd_flag',
    count_if(store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y','N')) FROM green_trips
  UNION ALL SELECT 'green_trips', 'trip_type', count_if(trip_type IS NOT NULL AND trip_type NOT IN (1,2)) FROM green_trips)
"""

RAW_NON_NEGATIVE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} < 0) AS BIGINT) AS negatives, "
    f"CAST(count_if({c} <= 0) AS BIGINT) AS non_positive, "
    f"CASE WHEN count_if({c} < 0) = 0 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t in ("yellow_trips", "green_trips")
    for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count"))

LOCATION_RELATIONSHIPS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS failures, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS orphan_ids, "
    f"CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT locationid FROM taxi_zones)"
    for t, cols in (("yellow_trips", ("PULocationID", "DOLocationID")),
                    ("green_trips", ("PULocationID", "DOLocationID")),
                    ("fhv_trips", ("PUlocationID", "DOlocationID")))
    for c in cols)

TRIP_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max({c}) AS newest, "
    f"(epoch(TIMESTAMP '2021-01-02 12:00:00') - epoch(max({c}))) / 3600.0 AS age_hours, "
    f"CASE WHEN max({c}) IS NULL OR (epoch(TIMESTAMP '2021-01-02 12:00:00') - epoch(max({c}))) / 3600.0 > 48 THEN 'error' "
    f"WHEN (epoch(TIMESTAMP '2021-01-02 12:00:00') - epoch(max({c}))) / 3600.0 > 24 THEN 'warn' "
    f"ELSE 'pass' END AS status FROM {t}"
    for t, c in (("yellow_trips", "tpep_pickup_datetime"), ("green_trips", "lpep_pickup_datetime"),
                 ("fhv_trips", "pickup_datetime")))

FACT_CONTRACT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{n}', {i}, '{t}', '{t}', 'pass')" for i, (n, t) in enumerate(ss.FCT_TRIPS_CONTRACT, 1)
) + ") AS c(column_name, position, expected_type, actual_type, status)"

KEY_UNIQUENESS_SQL = f"""
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'fct_trips' AS table_name, 'trip_id' AS column_name,
    (SELECT count(*) FROM (SELECT trip_id FROM ({ss.TRIP_FACT_SQL}) WHERE trip_id IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staging_trips', 'trip_id',
    (SELECT count(*) FROM (SELECT trip_id FROM ({wl.WINDOWED_STAGING_SQL}) WHERE trip_id IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'taxi_zones', 'locationid',
    (SELECT count(*) FROM (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)))
"""

GRAIN_UNIQUENESS_SQL = f"""
SELECT table_name, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'monthly_zone_revenue' AS table_name,
    (SELECT count(*) FROM (SELECT 1 FROM ({ss.MONTHLY_ZONE_REVENUE_SQL})
     GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'daily_payment_report',
    (SELECT count(*) FROM (SELECT 1 FROM ({wl.DAILY_PAYMENT_REPORT_SQL})
     GROUP BY trip_date, taxi_type, payment_type_name HAVING count(*) > 1)))
"""


def _star_tests_sql() -> str:
    models = {
        "stg_green_trips": ss.STAGED_GREEN_SQL, "stg_yellow_trips": ss.STAGED_YELLOW_SQL,
        "int_trips": ss.CONFORMED_TRIPS_SQL, "fct_trips": ss.TRIP_FACT_SQL,
        "dim_zones": ss.ZONE_DIMENSION_SQL, "dim_vendors": ss.VENDOR_DIMENSION_SQL,
        "monthly_zone_revenue": ss.MONTHLY_ZONE_REVENUE_SQL,
        "payment_types": "SELECT * FROM payment_types",
    }
    ctes = ",\n".join(f"m_{k} AS ({v})" for k, v in models.items())
    parts = []
    nn = [("stg_green_trips", "vendor_id"), ("stg_green_trips", "pickup_datetime"),
          ("stg_yellow_trips", "vendor_id"), ("stg_yellow_trips", "pickup_datetime")]
    for m in ("int_trips", "fct_trips"):
        nn += [(m, c) for c in ("trip_id", "vendor_id", "service_type", "pickup_datetime",
                                "total_amount")]
    nn += [("dim_zones", "location_id"), ("dim_vendors", "vendor_id")]
    nn += [("monthly_zone_revenue", c) for c in ("pickup_zone", "revenue_month", "service_type",
                                                  "revenue_monthly_total_amount",
                                                  "total_monthly_trips")]
    nn += [("payment_types", "payment_type")]
    for m, c in nn:
        parts.append(f"SELECT '{m}', '{c}', 'not_null', count_if({c} IS NULL) FROM m_{m}")
    for m, c in [("int_trips", "trip_id"), ("fct_trips", "trip_id"), ("dim_zones", "location_id"),
                 ("dim_vendors", "vendor_id"), ("payment_types", "payment_type")]:
        parts.append(f"SELECT '{m}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM m_{m} "
                     f"WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
    for m in ("int_trips", "fct_trips", "monthly_zone_revenue"):
        parts.append(f"SELECT '{m}', 'service_type', 'accepted_values', count(DISTINCT service_type) "
                     f"FROM m_{m} WHERE service_type IS NOT NULL AND service_type NOT IN ('Green','Yellow')")
    for c in ("pickup_location_id", "dropoff_location_id"):
        parts.append(f"SELECT 'fct_trips', '{c}', 'relationships', count(*) FROM m_fct_trips "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT location_id FROM m_dim_zones)")
    parts.append("SELECT 'monthly_zone_revenue', 'pickup_zone,revenue_month,service_type', "
                 "'unique_combination', (SELECT count(*) FROM (SELECT 1 FROM m_monthly_zone_revenue "
                 "GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1))")
    body = "\nUNION ALL ".join(parts)
    return (f"WITH {ctes},\nt(model, column_name, test, failures) AS ({body})\n"
            "SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, "
            "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t")


STAR_SCHEMA_TESTS_SQL = _star_tests_sql()
