import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches
from tripline.streaming import green_run, zone_balance


def green_message(offset, zone, when):
    zone_text = "null" if zone is None else str(zone)
    value = ('{"lpep_pickup_datetime": "%s", "lpep_dropoff_datetime": "%s", "PULocationID": %s, '
             '"DOLocationID": 1, "passenger_count": 1, "trip_distance": 1.0, "tip_amount": 0.0, '
             '"total_amount": 5.0}' % (when, when, zone_text))
    return ("green-trips", 0, offset, dt.datetime(2025, 11, 3, 12, 0, offset), None, value)


def test_published_files_follow_each_other_in_time(spark, scratch_dir):
    messages = [green_message(0, 7, f"2019-10-{day:02d} 10:00:00")[-1:] for day in (9, 1, 5, 3, 8, 2, 7, 4, 6)]
    green_run.publish(spark.createDataFrame(messages, "value string"), f"{scratch_dir}/topic", files=3)
    day = F.substring(F.get_json_object("value", "$.lpep_pickup_datetime"), 1, 10)
    files = spark.read.parquet(f"{scratch_dir}/topic").groupBy(F.input_file_name()).agg(F.min(day), F.max(day)).collect()
    stretches = sorted(row[1:] for row in files)
    assert len(files) == 3 and all(older[1] < newer[0] for older, newer in zip(stretches, stretches[1:]))


def test_whole_green_run_with_and_without_a_stop(spark, small_dir, mid_dir):
    assert_matches(green_run.green_stream_run(spark, mid_dir), green_run.GREEN_STREAM_RUN_SQL, mid_dir)
    assert_matches(green_run.green_stream_run(spark, small_dir, stop_after_batches=None), green_run.GREEN_STREAM_RUN_SQL, small_dir)
