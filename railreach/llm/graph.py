"""Connected components of a link table, by alternating stars; no link or component leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.common import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself. The aggregate combines before the shuffle, and the join that
    brings it back can be split by adaptive execution, so a node with very many links stays cheap."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def _is_star_forest(pairs: DataFrame) -> bool:
    """Whether every node has one parent and no parent has one."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("rows")).where("up > 0 and rows > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b long) -> (node, component), where component is the smallest node reachable from node.

    Nodes without an edge to another node are left out. Links in either direction, repeated links and links from a
    node to itself are allowed; null ends are ignored.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs = materialize(pairs)
    while not _is_star_forest(pairs):
        both = pairs.union(pairs.select("b", "a"))
        wide = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.distinct()
        low = _lowest(wide)
        near = wide.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(near.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct())
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select("b", "b").distinct())
