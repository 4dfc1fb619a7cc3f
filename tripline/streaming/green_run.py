"""The whole streaming run over green trips: publish a month, then keep three results up to date side by side.

Every job reads the same topic and has a checkpoint of its own, so each can stop and go on by itself.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import session
from tripline.functions.messages import GREEN_TRIPS, decode
from tripline.streaming.jobs import SESSION_GAP_SECONDS, WindowedJob, green_month_messages
from tripline.streaming.sessions import SessionSink, bucket_sums
from tripline.streaming.source import read_topic_log

# Files that the month's messages are published in; a job takes one at a time.
PUBLISHED_FILES = 4


def publish(messages: DataFrame, log_folder: str, files: int = PUBLISHED_FILES) -> None:
    """Append ``messages`` (value) to the topic log in ``log_folder``, in the order of their trips.

    A message begins with its pickup time. So each batch of a job changes a few days of its result, as on a
    live topic, and not every day of the month.
    """
    number = F.monotonically_increasing_id()
    (messages.repartitionByRange(files, "value").select(
        F.lit(GREEN_TRIPS).alias("topic"), F.lit(0).alias("kafka_partition"), number.alias("msg_offset"),
        F.current_timestamp().alias("msg_timestamp"), F.lit(None).cast("binary").alias("msg_key"), "value")
     .write.mode("append").parquet(log_folder))


def green_jobs(spark: SparkSession, log_folder: str, folder: str) -> dict[str, WindowedJob]:
    """The five-minute counts, activity sessions and hourly tips of the topic, by name of the result."""
    records = read_topic_log(spark, log_folder, max_files_per_trigger=1)
    events = decode(records.where(F.col("topic") == GREEN_TRIPS))
    sessions = SessionSink(f"{folder}/sessions", "PULocationID", SESSION_GAP_SECONDS)
    return {
        "window_counts": WindowedJob.tumbling(events, f"{folder}/window_counts", "5 minutes", ["PULocationID"],
                                              {"num_trips": F.count("*")}),
        "sessions": WindowedJob(bucket_sums(events, "PULocationID", SESSION_GAP_SECONDS), sessions, f"{folder}/sessions"),
        "hourly_tips": WindowedJob.tumbling(events, f"{folder}/hourly_tips", "1 hour", [],
                                            {"total_tip_amount": F.sum("tip_amount")}),
    }


def run_side_by_side(jobs: dict[str, WindowedJob], stop_after_batches: int | None = None) -> None:
    """Run all jobs at once until the log is read, or stop each after some batches."""
    trigger = {"availableNow": True} if stop_after_batches is None else {"processingTime": "0 seconds"}
    running = [job.start(trigger) for job in jobs.values()]
    try:
        going_on = running if stop_after_batches is not None else []
        while going_on := [query for query in going_on if query.isActive]:
            for query in going_on:
                if _has_done(query, stop_after_batches):
                    query.stop()  # at once, as a batch that it began would be done again
            time.sleep(0.1)
        if stop_after_batches is None:
            for query in running:
                query.awaitTermination()
    finally:
        for query in running:
            query.stop()
    for query in running:
        if query.exception():
            raise query.exception()


def _has_done(query, batches: int) -> bool:
    progress, status = query.lastProgress, query.status
    if progress is None:
        return False
    # The log may hold fewer batches than asked for.
    return progress["batchId"] >= batches - 1 or not (status["isDataAvailable"] or status["isTriggerActive"])


def green_stream_run(spark: SparkSession, data_dir: str, month: str = "2019-10", root: str | None = None,
                     stop_after_batches: int | None = 1) -> DataFrame:
    """Publish one month of green trips, run all jobs over it, and report what each result holds.

    The jobs are stopped once on the way and go on from their checkpoints; with None they run through.
    """
    session.prepare(spark)
    folder = session.run_folder(spark, "green_stream_run", root)
    publish(green_month_messages(spark, data_dir, month), f"{folder}/topic")
    jobs = green_jobs(spark, f"{folder}/topic", folder)
    if stop_after_batches is not None:
        run_side_by_side(jobs, stop_after_batches)
    run_side_by_side(jobs)
    messages = decode(spark.read.parquet(f"{folder}/topic")).select(
        F.lit("messages").alias("result"), F.when(F.col("trip_distance") > 5, 1).alias("value"))
    results = [messages] + [jobs[name].sink.read(spark).select(F.lit(name).alias("result"), F.col(value).alias("value"))
                            for name, value in (("window_counts", "num_trips"), ("sessions", "num_trips"),
                                                ("hourly_tips", "total_tip_amount"))]
    held = [result.agg(F.lit(name).alias("result"), F.count("*").alias("rows"),
                       F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("total"))
            for name, result in zip(("messages", *jobs), results)]
    return held[0].union(held[1]).union(held[2]).union(held[3])


GREEN_STREAM_RUN_SQL = """
WITH m AS (SELECT PULocationID AS zone, date_trunc('second', lpep_pickup_datetime) AS t, trip_distance, tip_amount FROM green_trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'),
s AS (SELECT coalesce(t > lag(t) OVER (PARTITION BY zone ORDER BY t) + INTERVAL 5 MINUTE, true) AS starts FROM m)
SELECT 'messages' AS result, count(*) AS rows, CAST(count(*) FILTER (trip_distance > 5) AS DOUBLE) AS total FROM m
UNION ALL SELECT 'window_counts', count(DISTINCT (zone, time_bucket(INTERVAL 5 MINUTE, t))), count(*) FROM m
UNION ALL SELECT 'sessions', count(*) FILTER (starts), count(*) FROM s
UNION ALL SELECT 'hourly_tips', count(DISTINCT date_trunc('hour', t)), coalesce(sum(tip_amount), 0) FROM m
"""
