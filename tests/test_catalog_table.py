import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tripline.operators.catalog_table import CatalogTable
from tripline.plans.fact_repair import repair_fact
from tripline.plans.incremental_fact import CONTRACT_COLUMNS, PARTITION
from tripline.plans.star_schema import build_fact

ROW = "day string, id int, value string"


def content(table):
    return sorted((row.day or "", row.id, row.value) for row in table.rows().collect())


def test_partitions_are_replaced_added_and_dropped(spark, scratch_dir):
    table = CatalogTable(spark, f"{scratch_dir}/t", "day")
    table.replace(spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), (None, 3, "x")], ROW), [])
    table.replace(spark.createDataFrame([("b", 4, "y")], ROW), ["a", "b"])
    assert content(table) == [("", 3, "x"), ("b", 4, "y")]
    assert {row[0] for row in spark.sql(f"SHOW PARTITIONS {table.name}").collect()} == {
        "day=__HIVE_DEFAULT_PARTITION__", "day=b"}
    table.upsert(spark.createDataFrame([("b", 4, "z"), ("c", 5, "z")], ROW).withColumn("more", F.lit(1)), "id")
    assert content(table) == [("", 3, "x"), ("b", 4, "z"), ("c", 5, "z")]
    assert {row.more for row in table.rows().collect()} == {None, 1}


def test_a_replacement_that_stops_halfway_loses_nothing(spark, scratch_dir, monkeypatch):
    table = CatalogTable(spark, f"{scratch_dir}/t", "day")
    table.replace(spark.createDataFrame([(day, i, "old") for day in "abc" for i in range(3)], ROW), [])

    def refresh():
        fresh = table.rows(["a", "b", "c"]).where("id > 0").withColumn("value", F.lit("new"))
        table.replace(fresh, ["a", "b", "c"])

    point_at = table._point_at
    monkeypatch.setattr(table, "_point_at", lambda path, values: point_at(path, sorted(values)[:1]) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh()
    assert content(table) == [("a", 1, "new"), ("a", 2, "new")] + [(day, i, "old") for day in "bc" for i in range(3)]
    monkeypatch.undo()
    refresh()
    assert content(table) == [(day, i, "new") for day in "abc" for i in (1, 2)]


def test_repair_adds_and_corrects_only_what_differs(spark, small_dir, scratch_dir):
    full = build_fact(spark, small_dir)
    month = F.date_format("pickup_datetime", "yyyy-MM")
    damaged = full.where(~((month == "2019-05") & (F.col("payment_type") == 1))).withColumn(
        "pickup_zone", F.when(month == "2019-07", None).otherwise(F.col("pickup_zone")))
    stored = CatalogTable(spark, f"{scratch_dir}/fact", PARTITION)
    stored.replace(damaged.withColumn(PARTITION, month), [])
    untouched = spark.sql(f"DESCRIBE EXTENDED {stored.name} PARTITION ({PARTITION} = '2019-06')").where("col_name = 'Location'").first()
    rows = repair_fact(stored, full).collect()
    by_month = {str(row.pickup_month)[:7]: [0, 0] for row in rows}
    for row in rows:
        by_month[str(row.pickup_month)[:7]][0] += row.added
        by_month[str(row.pickup_month)[:7]][1] += row.corrected
        assert row.trips_after == row.trips_before + row.added
    assert by_month.pop("2019-05")[0] == full.where((month == "2019-05") & (F.col("payment_type") == 1)).count() > 0
    assert by_month.pop("2019-07")[1] == full.where((month == "2019-07") & F.col("pickup_zone").isNotNull()).count() > 0
    assert all(changes == [0, 0] for changes in by_month.values())
    assert_rows_equal(map(tuple, stored.rows().select(*CONTRACT_COLUMNS).collect()), map(tuple, full.select(*CONTRACT_COLUMNS).collect()))
    assert spark.sql(f"DESCRIBE EXTENDED {stored.name} PARTITION ({PARTITION} = '2019-06')").where("col_name = 'Location'").first() == untouched
    assert repair_fact(stored, full).agg(F.sum("added"), F.sum("corrected")).first() == (0, 0)
