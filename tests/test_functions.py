import datetime as dt

import pytest

from tripline.functions import columns as C


def test_safe_cast_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    assert [r.v for r in df.select(C.safe_cast("s", "int").alias("v")).collect()] == [12, None, None]


def test_money_rounds_to_three_places(spark):
    df = spark.createDataFrame([(12.3456,)], "x double")
    assert str(df.select(C.to_money("x").alias("m")).first().m) == "12.346"


def test_vendor_names_leave_unknown_codes_null(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (6,), (None,)], "v int")
    names = [r.n for r in df.select(C.vendor_name("v").alias("n")).collect()]
    assert names == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_snake_case_names():
    assert [C.snake_case(n) for n in ["VendorID", "PULocationID", "tpep_pickup_datetime",
                                      "dropOff_datetime", "SR_Flag", "Airport_fee"]] == [
        "vendor_id", "pu_location_id", "tpep_pickup_datetime", "drop_off_datetime", "sr_flag",
        "airport_fee"]


def test_epoch_millis_round_trip(spark):
    df = spark.createDataFrame([(1730429702000,)], "ms long")
    back = df.select(C.epoch_millis(C.from_epoch_millis("ms")).alias("x")).first().x
    assert back == 1730429702000


def test_dev_sample_and_positional_sort(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 5), 3), (dt.datetime(2019, 2, 5), 1)],
                               "t timestamp_ntz, n int")
    assert C.dev_sample(df, "t", ("2019-01-01", "2019-02-01")).count() == 1
    assert C.dev_sample(df, "t", None).count() == 2
    assert [r.n for r in C.sort_by_position(df, 2).collect()] == [1, 3]


def _write_text(path, text):
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_missing_columns_are_padded_with_typed_nulls(spark):
    df = spark.createDataFrame([(1, "x")], "VendorID int, extra_col string")
    padded = C.null_columns(df, [("vendorid", "int"), ("Airport_fee", "double")])
    assert padded.columns == ["VendorID", "extra_col", "Airport_fee"]
    assert padded.schema["Airport_fee"].dataType.simpleString() == "double"
    assert padded.first().Airport_fee is None


def test_epoch_seconds_of_wall_clock_time(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 1, 0),)], "t timestamp_ntz")
    assert df.select(C.epoch_seconds("t").alias("s")).first().s == 60


def test_positive_check(spark):
    from tripline.operators import quality as q
    df = spark.createDataFrame([(0.0, 1), (2.0, 7), (None, 2)], "x double, code int")
    assert q.positive(df, "t", ["x"]).first().failures == 1
