"""Operators on vectors, compared with brute force over small sets that the tests make."""

from __future__ import annotations

import numpy as np
import pytest

from tripline.llm import embedding_dedup, neighbours
from tripline.llm.components import connected_components

VECTOR = "vec_id long, embedding array<float>, label int"
ODD_VECTORS = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")]]


@pytest.fixture(scope="module")
def made_vectors():
    """Scattered vectors, near copies of some, and one with very many exact and near copies."""
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((500, 16))
    near = rows[:150] + 0.04 * draw.standard_normal((150, 16))
    crowd = rows[0] + 0.05 * draw.standard_normal((200, 16))
    rows = np.vstack([rows, near, crowd, np.repeat(rows[:1], 40, axis=0)])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def vector_table(spark, made_vectors):
    rows = [(i, row.tolist(), i % 2 if i % 11 else None) for i, row in enumerate(made_vectors)]
    odd = [(10_000 + i, row, 0) for i, row in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows + odd, VECTOR).selectExpr("*", "1 as id", "2 as leaf", "3 as part", "4 as rep")


def test_neighbours_reach_brute_force(monkeypatch, vector_table, made_vectors):
    monkeypatch.setattr(neighbours, "ROWS_PER_LEAF", 100)
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 64)
    found = neighbours.nearest_neighbours(vector_table, vector_table.where("vec_id % 10 = 0")).toPandas()
    assert not found["vec_id"].ge(10_000).any() and not found["query_id"].ge(10_000).any()
    rows, hits, total = made_vectors.astype(np.float64), 0, 0
    for query, group in found.groupby("query_id"):
        scores = (rows * rows[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:20]
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 21))
        assert np.allclose(group["score"], scores[group["vec_id"]], atol=1e-12)
        assert group.sort_values(["score", "vec_id"], ascending=[False, True])["vec_id"].tolist() == group["vec_id"].tolist()
        hits, total = hits + len(set(best) & set(group["vec_id"])), total + 20
    assert found["query_id"].nunique() == len(range(0, len(rows), 10)) and hits / total >= 0.9


def test_few_or_no_vectors(vector_table):
    few = vector_table.where("vec_id in (1, 2, 3, 10000)")
    rows = neighbours.nearest_neighbours(few, few).collect()
    assert sorted((row["query_id"], row["vec_id"]) for row in rows) == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    nothing = vector_table.limit(0)
    assert neighbours.nearest_neighbours(nothing, nothing).count() == 0
    assert embedding_dedup.near_duplicate_vectors(nothing).count() == 0


@pytest.mark.parametrize("count", [2, 12, 21, 300])
def test_all_candidates_are_found_if_there_are_few(monkeypatch, spark, count):
    """Opposite vectors lie in different leaves of every tree."""
    monkeypatch.setattr(neighbours, "ROWS_PER_LEAF", 10)
    draw = np.random.default_rng(count).standard_normal((count, 8)) * 1e-9
    rows = np.vstack([draw[:1], -draw[:1], draw[2:]])
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = neighbours.nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert [row["count"] for row in found] == [min(count - 1, 20)] * count


def test_links_and_groups_equal_brute_force(monkeypatch, vector_table, made_vectors):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_LEAF", 50)
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_PART", 40)
    found = embedding_dedup.near_duplicate_vectors(vector_table).toPandas().set_index("vec_id").sort_index()
    rows = made_vectors.astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([i % 2 if i % 11 else -1 - i for i in range(len(rows))])
    linked = (rows @ rows.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        lower = np.where(linked, group[None, :], len(rows)).min(axis=1)
        group = np.minimum(group, lower)
    usable = found.loc[:9999]
    assert usable["n_links"].tolist() == linked.sum(axis=1).tolist()
    assert usable["component_id"].tolist() == group.tolist()
    assert (found["kept"] == (found.index == found["component_id"])).all()
    odd = found.loc[10_000:]
    assert len(odd) == len(ODD_VECTORS) and (odd["n_links"] == 0).all() and odd["kept"].all()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(300, 400)] + [(7, 7), (None, 8), (500, 300)]
    rows = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == (
        {i: 100 for i in range(101, 161)} | {i: 300 for i in [*range(301, 400), 500]})
