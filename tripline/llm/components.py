"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized


def _to_minimum(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair with ``least``: the smallest ID among the node and its others.

    The minimum is aggregated first and joined back, so a node with very many links is spread over
    tasks instead of forming one group.
    """
    least = (pairs.groupBy(F.col("node").alias("center"))
             .agg(F.least(F.first("node"), F.min("other")).alias("least")))
    return pairs.join(least, F.col("node") == F.col("center")).select("node", "other", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    return (_to_minimum(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"),
                        F.least("node", "other").alias("other"))
    return (_to_minimum(down)
            .select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every linked node that isn't itself its component's smallest ID.

    ``links`` has two ID columns; direction, repeats, self-links and NULLs don't matter. Each pass
    hangs nodes below the smallest ID they can see, until nothing changes: then every node hangs
    directly below the smallest ID it can reach. Nodes absent from the result are their own
    component, or its smallest ID.
    """
    edges = links.toDF("node", "other").where("node <> other").distinct()
    seen = None
    while True:
        edges = materialized(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen or now[0] == 0:
            return edges.withColumnRenamed("other", "component")
        seen = now
