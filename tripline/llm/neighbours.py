"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Every vector is indexed in one leaf of each tree. A query visits the best leaves of all trees in the
order of one shared queue, and the vectors found there are compared exactly. The first leaves give every
query its nearest vectors so far; the others return only those that are at least as near as the last of
these, so a longer search doesn't move more vectors between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized
from tripline.llm.projection_forest import Forest, fit_forest, usable
from tripline.sources.tables import read_table

NEIGHBOURS = 20
TREES = 8
ROWS_PER_LEAF = 1600
# Share of all leaves that a query visits. Vectors without clusters need many.
VISITED_SHARE = 0.2
# A leaf with more vectors (many copies of one) is compared in parts of this size.
ROWS_PER_PART = 8192

_FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _with_leaves(vectors: DataFrame, forest: Forest, visits: slice | None = None) -> DataFrame:
    """``vectors`` once for each leaf that holds them, or for a part of the leaves that they visit, best first."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(pa.chunked_array([batch.column("embedding")]))
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            if visits is None:
                chosen, leaves = forest.place(rows)
            else:
                found = [forest.search(row, visits.stop)[visits] for row in rows]
                chosen, leaves = np.repeat(np.arange(len(rows)), list(map(len, found))), np.concatenate(found)
            placed = batch.take(pa.array(chosen))
            yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(leaves.astype(np.int32))], [*placed.schema.names, "leaf"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(place, f"{columns}, leaf int")


def _inner_products(asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, without the last digits: equal vectors must tie, whatever order a product adds in."""
    products = asked @ rows.T
    lengths = np.linalg.norm(asked, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    digit = np.exp2(np.ceil(np.log2(lengths)) - 40)
    return np.rint(products / digit) * digit


def nearest_in_part(neighbours: int):
    """Compare all queries and vectors of one part of a leaf.

    Gives each query's nearest vectors, best first, without those farther than its ``farthest`` score.
    """

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("id")
            ids, rows = vectors["id"].to_numpy(), _matrix(vectors["embedding"])
            own, asked = queries["id"].to_numpy(), _matrix(queries["embedding"])
            farthest = queries["farthest"].to_numpy()
            close = _inner_products(asked, rows)
            close[own[:, None] == ids[None, :]] = -np.inf
            wanted = min(neighbours, len(ids))
            least = np.partition(close, len(ids) - wanted, axis=1)[:, len(ids) - wanted]
            least = np.maximum(least, farthest - 1e-9 * np.abs(farthest))
            for query, vector, row, limit in zip(own, asked, close, least):
                best = np.flatnonzero((row >= limit) & (row > -np.inf))
                best = best[np.argsort(-row[best], kind="stable")[:wanted]]
                found.append((np.full(len(best), query), ids[best], (rows[best] * vector).sum(axis=1)))
        columns = [np.concatenate(column) for column in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
                         pa.array(columns[2].astype(np.float64))], ["query_id", "vec_id", "score"])

    return compare


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "vec_id", "score").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       visited_share: float = VISITED_SHARE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query never finds its
    own ID. Scores are inner products in double precision, ties go to the smaller ID, and repeated rows
    count once. Vectors that are NULL, zero or hold NULL or non-finite components take no part. Fewer
    than ``neighbours`` other vectors give as many rows; empty tables give none.
    """
    index = vectors.where(usable("embedding")).select(F.col("vec_id").alias("id"), "embedding")
    asked = queries.where(usable("embedding")).select(F.col("vec_id").alias("id"), "embedding")
    forest = fit_forest(index, TREES, ROWS_PER_LEAF, key="id")
    if forest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = (_with_leaves(index, forest).groupBy(F.col("leaf").alias("counted")).count()
             .select("counted", F.ceil(F.col("count") / ROWS_PER_PART).alias("parts")))
    held = (_with_leaves(index, forest).join(parts, F.col("leaf") == F.col("counted"))
            .select("id", "embedding", "leaf", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")))

    def found_in(visiting: DataFrame) -> DataFrame:
        meeting = visiting.join(parts, F.col("leaf") == F.col("counted")).select(
            "id", "embedding", "farthest", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        return (meeting.groupBy("leaf", "part").cogroup(held.groupBy("leaf", "part"))
                .applyInArrow(nearest_in_part(neighbours), _FOUND))

    visits = max(TREES, int(np.ceil(visited_share * TREES * forest.leaves)))
    anywhere = F.lit(float("-inf")).alias("farthest")
    first = materialized(_ranked(found_in(_with_leaves(asked.select("*", anywhere), forest, slice(0, TREES))), neighbours))
    if visits > TREES:
        last = first.where(F.col("rank") == neighbours).select("query_id", F.col("score").alias("farthest"))
        limited = asked.join(last, F.col("id") == F.col("query_id"), "left").select(
            "id", "embedding", F.coalesce("farthest", anywhere).alias("farthest"))
        more = found_in(_with_leaves(limited, forest, slice(TREES, visits)))
        first = materialized(_ranked(first.select("query_id", "vec_id", "score").union(more), neighbours))
    # Leaves may hold few vectors. Queries that found too few go through all leaves of one tree: the whole table.
    served = first.where(F.col("rank") == neighbours).select("query_id")
    short = asked.join(served, F.col("id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return first
    everywhere = short.select("*", anywhere, F.explode(F.sequence(F.lit(0), F.lit(forest.leaves - 1))).alias("leaf"))
    return _ranked(first.select("query_id", "vec_id", "score").union(found_in(everywhere)), neighbours)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose ID is divisible by 20, among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
