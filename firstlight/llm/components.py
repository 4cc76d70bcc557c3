"""Connected components of links between integer ids, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each id's neighbours (the larger or the smaller ones, itself included) with the least of them all."""
    around = _both_ways(edges) if larger else edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = around.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = around.join(least, "src")
    if larger:
        return moved.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    own = least.select("src", F.col("low").alias("dst"))
    return moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(own).where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``src, dst``: the least id that links reach.

    Large-star and small-star steps alternate until every id hangs on the least
    of its component. Each step is a join and an aggregate with partial sums,
    so no task holds a component, and every round is written to the shared
    folder. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = saved(edges.where("src <> dst").distinct(), "links")
    nodes = _both_ways(edges).select("src").distinct()
    state = None
    while True:
        edges = saved(_star(_star(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("src", "dst").cast("long"))).first()
        if now == state:
            break
        state = now
    return nodes.join(edges, "src", "left").select(F.col("src").alias("node"), F.coalesce("dst", "src").alias("component"))
