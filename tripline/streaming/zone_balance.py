"""Cabs that leave and reach each zone per hour, to show where they pile up or run short.

Two queries follow each other. The first keeps one copy of every trip of the topic, however late or often it
is sent again; the second counts the departure and the arrival of each kept trip. Either can stop at any time
and goes on from its own checkpoint. To tell copies apart, state holds a digest of each trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.messages import GREEN_TRIPS, decode
from tripline.operators.load import path_exists
from tripline.streaming.jobs import FILES_PER_TRIGGER, WindowedJob, topic_log
from tripline.streaming.sinks import UpsertSink

TRIP = "event_time timestamp, PULocationID int, dropoff_time timestamp, DOLocationID int"


def distinct_trips(records: DataFrame) -> DataFrame:
    """The topic's trips, each once; copies have exactly the same message text."""
    trips = decode(records.where(F.col("topic") == GREEN_TRIPS), keep=("value",))
    return (trips.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"])
            .select("event_time", "PULocationID", "dropoff_time", "DOLocationID"))


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals for each hour and zone; the half of a trip without a time or zone doesn't count."""
    ends = F.array(F.struct(F.col("event_time").alias("at"), F.col("PULocationID").alias("zone_id"), F.lit(True).alias("departs")),
                   F.struct(F.col("dropoff_time").alias("at"), F.col("DOLocationID").alias("zone_id"), F.lit(False).alias("departs")))
    return (trips.select(F.inline(ends)).where("at is not null and zone_id is not null")
            .groupBy(F.window("at", "1 hour").alias("hour"), "zone_id")
            .agg(F.count_if("departs").alias("departures"), F.count_if(~F.col("departs")).alias("arrivals"))
            .select(F.col("hour.start").alias("window_start"), "zone_id", "departures", "arrivals",
                    (F.col("arrivals") - F.col("departures")).alias("net_arrivals")))


def update_balance(records: DataFrame, folder: str) -> DataFrame:
    """Bring the table in ``folder`` up to date with all messages that have arrived since the last call."""
    spark = records.sparkSession
    keeping = (distinct_trips(records).writeStream.format("parquet").option("path", f"{folder}/trips")
               .option("checkpointLocation", f"{folder}/trips_checkpoint").trigger(availableNow=True).start())
    keeping.awaitTermination()
    kept = spark.readStream.schema(TRIP).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(f"{folder}/trips")
    table = UpsertSink(f"{folder}/table", ["window_start", "zone_id"], "window_start")
    job = WindowedJob(hourly_balance(kept), table, folder)
    job.start().awaitTermination()
    return table.read(spark) if path_exists(spark, table.path) else spark.createDataFrame([], job.result.schema)


def zone_balance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The balance of every hour and zone once the whole stored topic is read."""
    session.prepare(spark)
    return update_balance(topic_log(spark, data_dir), session.run_folder(spark, "stream_zone_balance", root))


ZONE_BALANCE_SQL = r"""
WITH sent AS (SELECT DISTINCT value FROM ride_messages
              WHERE topic = 'green-trips' AND json_valid(value) AND starts_with(ltrim(value), '{')),
ends AS (SELECT value->>'lpep_pickup_datetime' AS moment, value->>'PULocationID' AS zone, true AS departs FROM sent
         UNION ALL SELECT value->>'lpep_dropoff_datetime', value->>'DOLocationID', false FROM sent)
SELECT date_trunc('hour', try_strptime(moment, '%Y-%m-%d %H:%M:%S')) AS window_start, TRY_CAST(zone AS INTEGER) AS zone_id,
  count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
  count(*) FILTER (NOT departs) - count(*) FILTER (departs) AS net_arrivals
FROM ends WHERE regexp_full_match(moment, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(moment, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND TRY_CAST(zone AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""
