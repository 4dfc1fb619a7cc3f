"""Near-duplicate vectors of the same label, from a forest of overlapping random-projection trees.

Copies are counted as one vector. The forest splits vectors at random, and those near a split go to
both sides, so two close vectors share a leaf in almost every tree. Vectors are compared exactly
within leaves. A pair that meets in several leaves counts in the first of them only, so each leaf can
report counts and one link per vector instead of all its pairs; links are then united in groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.lineage import materialized
from tripline.llm.neighbours import _matrix
from tripline.llm.projection_forest import Forest, fit_forest, usable
from tripline.sources.tables import read_table

SIMILARITY = 0.98
TREES = 4
ROWS_PER_LEAF = 2000
# Larger leaves (many near copies of one vector) are compared part by part.
ROWS_PER_PART = 1024

_COUNTED = "rep long, links long, root long"


def overlap_for(similarity: float, dimensions: int) -> float:
    """How far from a split vectors go to both sides: half of twice the usual distance between the
    projections of two vectors that are just similar enough."""
    return float(np.sqrt(2 * (1 - similarity) / dimensions))


def _leaf_lists(vectors: DataFrame, forest: Forest, overlap: float) -> DataFrame:
    """``vectors`` with the sorted list of leaves that hold each."""

    @F.arrow_udf("array<int>")
    def leaves(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int32()))
        rows = _matrix(pa.chunked_array([column]))
        row, leaf = forest.place(rows / np.linalg.norm(rows, axis=1, keepdims=True), overlap)
        offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf.astype(np.int32)))

    return vectors.withColumn("leaves", leaves("embedding"))


def _met_before(leaves: pa.ChunkedArray, leaf: int) -> np.ndarray:
    """For all pairs of rows, whether they share a leaf before ``leaf``."""
    lists = leaves.combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    held = lists.flatten().to_numpy()
    earlier = held < leaf
    names, column = np.unique(held[earlier], return_inverse=True)
    member = np.zeros((len(lists), len(names)), dtype=np.float32)
    member[row[earlier], column] = 1
    return member @ member.T > 0


def _local_roots(one: np.ndarray, other: np.ndarray, rows: int) -> np.ndarray:
    """The first row that each row reaches over the links ``one[i]``-``other[i]``, given both ways."""
    roots = np.arange(rows)
    while True:
        lower = roots.copy()
        np.minimum.at(lower, one, roots[other])
        lower = lower[lower]
        if np.array_equal(lower, roots):
            return roots
        roots = lower


def links_in_part(similarity: float):
    """Links among the vectors of one part of a leaf, or between two parts of it.

    Gives each vector's number of newly met links, copies counted, and the smallest ID it reaches.
    """

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        leaf, first, second = (value.as_py() for value in key[1:])
        rows = rows.sort_by("rep")
        vectors = _matrix(rows["embedding"])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= similarity
        np.fill_diagonal(linked, False)
        if first != second:
            part = rows["part"].to_numpy()
            linked &= part[:, None] != part[None, :]
        reps = rows["rep"].to_numpy()
        roots = _local_roots(*np.nonzero(linked), len(reps))
        new = linked & ~_met_before(rows["leaves"], leaf) if linked.any() else linked
        counts = new @ rows["copies"].to_numpy()
        kept = linked.any(axis=1)
        return pa.table([pa.array(reps[kept]), pa.array(counts[kept].astype(np.int64)),
                         pa.array(reps[roots][kept])], ["rep", "links", "root"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors link if
    their labels are equal and their cosine, in double precision, is at least ``similarity``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ID reachable, and
    ``kept`` marks the row that has it. Vectors that are NULL, zero or hold NULL or non-finite components,
    and those without a label, link with nothing. An empty table gives no rows.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    able = rows.where(usable("embedding") & F.col("label").isNotNull())
    classes = able.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    forest = fit_forest(able, TREES, ROWS_PER_LEAF)
    if forest is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    overlap = overlap_for(similarity, forest.directions.shape[2])
    listed = materialized(_leaf_lists(classes, forest, overlap))
    placed = listed.select("label", "rep", "copies", "embedding", "leaves", F.explode("leaves").alias("leaf"))
    sizes = placed.groupBy(F.col("label").alias("sized_label"), F.col("leaf").alias("sized_leaf")).agg(
        F.ceil(F.count("*") / ROWS_PER_PART).alias("parts"))
    dealt = (placed.join(sizes, (F.col("label") == F.col("sized_label")) & (F.col("leaf") == F.col("sized_leaf")))
             .withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("label", "leaf", F.least("part", "with").alias("first"), F.greatest("part", "with").alias("second"),
                     "rep", "copies", "embedding", "leaves", "part"))
    counted = materialized(dealt.groupBy("label", "leaf", "first", "second")
                           .applyInArrow(links_in_part(similarity), _COUNTED))
    links = counted.groupBy(F.col("rep").alias("linked")).agg(F.sum("links").alias("links"))
    groups = connected_components(counted.select("rep", "root"))
    classes = (listed.select("label", "embedding", "rep", "copies")
               .join(links, F.col("rep") == F.col("linked"), "left")
               .join(groups, F.col("rep") == F.col("node"), "left")
               .select(F.col("label").alias("class_label"), F.col("embedding").alias("class_vector"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "rep").alias("component")))
    joined = rows.join(classes, (F.col("label") == F.col("class_label"))
                       & (F.col("embedding") == F.col("class_vector")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored vectors."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
