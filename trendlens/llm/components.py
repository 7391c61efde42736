"""Connected components of a graph too large for one machine, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the least node among its neighbours and itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = edges.unionByName(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least_neighbours")
    linked = sides.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (the least node it reaches) for every node of ``edges`` (a, b).

    Each round links nodes to smaller ones until every component is a star; the
    number of rounds grows with the logarithm of the longest chain. Links of a
    node to itself are ignored.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        current = stored(_star(stored(_star(current, True), "large_star"), False), "small_star")
