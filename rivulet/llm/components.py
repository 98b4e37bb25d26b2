"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import land


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links reach) for all nodes
    of ``edges`` (a, b) but the roots themselves.

    Neighbours are moved to their smallest common neighbour in turn until every
    component is a star around its root, after about as many rounds as its
    diameter has binary digits. Every round is a written table, so a lost
    executor never brings back earlier rounds.
    """
    edges = land(edges.where("a <> b").select("a", "b").distinct(), "component-edges")
    before = None
    while True:
        # Larger neighbours of each node go to the smallest neighbour.
        near = _both_ways(edges)
        least = near.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Each node and its smaller neighbours go to the smallest of them.
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = land(small.where("a <> b").distinct(), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
