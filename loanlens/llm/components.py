"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.texts import saved, spread_join


def _with_least(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (u, v) with the ``least`` of ``u`` and all its neighbours, and that least one for each ``u``.

    A node with one neighbour needs no join.  The links of the others are spread over several
    tasks, so that a node with very many does not end up in one.
    """
    nodes = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"), F.min("v").alias("v"), F.count("*").alias("n"))
    single = nodes.where("n = 1").select("u", "v", "least")
    several = spread_join(pairs, nodes.where("n > 1").select("u", "least"), ["u"])
    return several.select("u", "v", "least").union(single), nodes.select("u", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``u`` and ``v``; direction, repeats and loops do
    not matter.  Returns ``node`` and ``component`` for every node but the
    smallest of each component, and no row for nodes without links.  The number
    of steps grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    edges, before = saved(edges.distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both)[0].where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        near, nodes = _with_least(large.distinct())
        linked = near.select(F.col("v").alias("u"), F.col("least").alias("v")).union(nodes.select("u", F.col("least").alias("v")))
        edges = saved(linked.where("u > v").distinct())
