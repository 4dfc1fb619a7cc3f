"""Bring a stored trip fact up to date with all raw trips, rewriting only what differs.

Incremental loads take only trips picked up after the latest stored one, so trips that land late never
arrive. The repair compares the stored fact with what a full build gives: first one digest for each month and
service, then the rows of the months whose digests differ. Only trips that are new or have other values are
merged, and only their months are written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.columns import in_window
from tripline.operators.catalog_table import CatalogTable
from tripline.plans.incremental_fact import CONTRACT_COLUMNS, PARTITION
from tripline.plans.star_schema import enforce_contract

GRAIN = ["service_type", PARTITION]


def month_digests(fact: DataFrame) -> DataFrame:
    """Trips and a digest of all their values for each service and month; the order of rows doesn't matter."""
    values = F.struct(*[F.col(column) for column in CONTRACT_COLUMNS])
    return fact.groupBy(*GRAIN).agg(F.count("*").alias("trips"), F.bit_xor(F.xxhash64(values)).alias("digest"))


def picked_up_in(months: list[str | None]) -> Column:
    """Ranges of pickup times, which reach the scans of the raw trips as a month's name wouldn't.

    None stands for trips without a pickup time.
    """
    firsts = [F.lit(f"{month}-01").cast("date") for month in months if month is not None]
    ranges = [in_window("pickup_datetime", first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz"))
              for first in firsts]
    return reduce(or_, ranges + [F.col("pickup_datetime").isNull()] * (None in months))


def repair_fact(stored: CatalogTable, fact: DataFrame) -> DataFrame:
    """Make ``stored`` equal to ``fact``, the full build over all raw trips; report every month of each service.

    ``added`` trips weren't stored, ``corrected`` ones had another value in some column, NULL being a value
    like any other. No trip is removed. A second repair finds nothing to do.
    """
    spark = fact.sparkSession
    enforce_contract(fact.select(*CONTRACT_COLUMNS))
    full = fact.withColumn(PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))
    before = spark.createDataFrame(month_digests(stored.rows()).collect(), f"service_type string, {PARTITION} string, trips long, digest long")
    now = month_digests(full).withColumnsRenamed({column: f"new_{column}" for column in [*GRAIN, "trips", "digest"]})
    same = [before[column].eqNullSafe(now[f"new_{column}"]) for column in [*GRAIN, "trips", "digest"]]
    differing = sorted({row[0] for row in now.join(before, same, "left_anti").select(f"new_{PARTITION}").collect()})
    changes = None
    if differing:
        changes = f"{stored.folder}/changes"
        old = stored.rows(differing).select(F.struct(*CONTRACT_COLUMNS).alias("old"))
        new = full.where(picked_up_in(differing))
        # One comparison of whole rows; it treats NULL as equal to NULL.
        compared = new.join(old, new["trip_id"] == F.col("old.trip_id"), "left").where(
            ~F.struct(*[new[column] for column in CONTRACT_COLUMNS]).eqNullSafe(F.col("old")))
        (compared.withColumn("is_new", F.col("old").isNull()).drop("old")
         .write.mode("overwrite").parquet(changes))
        stored.upsert(spark.read.parquet(changes).drop("is_new"), "trip_id")
    counted = (spark.read.parquet(changes) if changes else full.limit(0).withColumn("is_new", F.lit(True))).groupBy(*GRAIN).agg(
        F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new")).alias("corrected"))
    count = {name: F.coalesce(name, F.lit(0)) for name in ("trips", "added", "corrected")}
    return before.join(counted, GRAIN, "full").select(
        "service_type", F.to_date(F.concat(PARTITION, F.lit("-01"))).alias("pickup_month"), count["trips"].alias("trips_before"),
        count["added"].alias("added"), count["corrected"].alias("corrected"), (count["trips"] + count["added"]).alias("trips_after"))
