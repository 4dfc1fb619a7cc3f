"""Forests of random-projection trees over vectors.

A tree splits vectors at the median of their projection on a random direction, then splits both
halves on the next direction, and so on. Medians are fitted on a bounded sample; every vector is
then placed by the same thresholds, so placing needs no data but the forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds are fitted on so many vectors at least, and on so many for each leaf. The driver holds them, so
# trees have no more levels than these; beyond about 26 million vectors leaves grow with the table.
SAMPLE_ROWS = 10_000
SAMPLE_ROWS_PER_LEAF = 8
MOST_LEVELS = 14


def usable(vector: Column | str) -> Column:
    """Whether a vector is neither NULL, empty nor zero and has only finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Forest:
    """Directions by (tree, level) and thresholds by (tree, node), nodes in heap order."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def leaves(self) -> int:
        """Leaves of one tree."""
        return self.thresholds.shape[1] + 1

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, levels: int, seed: int = 0) -> Forest:
        directions = np.random.default_rng(seed).standard_normal((trees, levels, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((trees, 2 ** levels - 1))
        for tree in range(trees):
            projected = sample @ directions[tree].T
            node = np.zeros(len(sample), dtype=np.int64)
            for level in range(levels):
                for split in range(2 ** level - 1, 2 ** (level + 1) - 1):
                    here = projected[node == split, level]
                    thresholds[tree, split] = np.median(here) if len(here) else 0.0
                node = 2 * node + 1 + (projected[:, level] > thresholds[tree, node])
        return cls(directions, thresholds)

    def place(self, vectors: np.ndarray, overlap: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves (numbered through all trees), sorted by row.

        Vectors closer than ``overlap`` to a threshold go to both sides, so they have several leaves
        in a tree.
        """
        rows, leaves = [], []
        for tree, directions in enumerate(self.directions):
            projected = vectors @ directions.T
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
            for level in range(len(directions)):
                side = projected[row, level] - self.thresholds[tree, node]
                right, left = side > -overlap, side <= overlap
                if not overlap:
                    left = ~(right := side > 0)
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node - self.thresholds.shape[1] + tree * self.leaves)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        return rows[order], leaves[order]

    def search(self, vector: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` leaves most likely to hold neighbours of ``vector``, over all trees.

        One queue holds the branches that the search passed by in every tree, ordered by how far
        beyond their thresholds the vector would have to lie.
        """
        sides = np.einsum("tld,d->tl", self.directions, vector).tolist()
        levels, inner = self.directions.shape[1], self.thresholds.shape[1]
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.directions))]
        found: list[int] = []
        while queue and len(found) < visits:
            cost, tree, node, level = heappop(queue)
            while level < levels:
                side = sides[tree][level] - self.thresholds[tree, node]
                near, far = (2 * node + 2, 2 * node + 1) if side > 0 else (2 * node + 1, 2 * node + 2)
                level += 1
                heappush(queue, (cost + side * side, tree, far, level))
                node = near
            found.append(tree * self.leaves + node - inner)
        return found


def fit_forest(vectors: DataFrame, trees: int, rows_per_leaf: int, column: str = "embedding",
               key: str = "vec_id", seed: int = 0) -> Forest | None:
    """A forest whose leaves hold about ``rows_per_leaf`` of ``vectors``; None if there are none.

    The trees are fitted on a bounded sample, chosen by a hash of the ID, or of the vector where there is
    none. All usable vectors must have the same length.
    """
    total = vectors.count()
    levels = int(np.clip(np.ceil(np.log2(max(total / rows_per_leaf, 1))), 1, MOST_LEVELS))
    wanted = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_LEAF << levels)
    drawn_by = F.when(F.col(key).isNull(), F.xxhash64(column)).otherwise(F.xxhash64(key))
    draw = F.pmod(drawn_by, F.lit(1 << 30)) / float(1 << 30)
    sample = vectors.where(draw <= wanted / max(total, 1)).select(key, column).toPandas()
    if sample.empty:
        sample = vectors.select(key, column).limit(1).toPandas()
    if sample.empty:
        return None
    rows = np.stack(sample.sort_values(key)[column].to_numpy()).astype(np.float64)
    return Forest.fit(rows / np.linalg.norm(rows, axis=1, keepdims=True), trees, levels, seed)
