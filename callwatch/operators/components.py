"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    roles = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, component`` of every node in ``a, b``; the component is its smallest node.

    Large-star and small-star steps alternate until the graph is a set of stars around the
    smallest nodes. Each step links neighbours to the smallest one among them, so it keeps
    the components, never lists a node's neighbours and needs few rounds even for chains.
    The edges of each round are checkpointed; edges that are such stars already need no round.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    for _ in range(max_rounds):
        if _settled(stars):
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(least, "a")
        small = (joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        stars = small.checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
