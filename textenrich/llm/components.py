"""Connected components by alternating large-star and small-star steps.

Every step is a grouped minimum and a join over the edges, so a centre with
very many neighbours is combined before the shuffle and its edges are spread
by adaptive execution.  The number of steps grows with the logarithm of the
graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textenrich.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Give each node of ``edges`` (a, b: long) the smallest node it can reach.

    Returns (node, component).  Loops and rows with a null end are ignored; a
    node without any other edge does not appear.
    """
    edges = scratch.table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _state(edges)
    while True:
        # Large star: link each larger neighbour of a node to the node's smallest neighbour.
        ends = edges.select(F.col("lo").alias("node"), F.col("lo").alias("other")).union(edges.select("hi", "lo"))
        low = scratch.table(ends.groupBy("node").agg(F.min("other").alias("low")))
        large = scratch.table(
            edges.join(low, edges["lo"] == low["node"]).select("hi", F.col("low").alias("lo")).distinct()
        )
        scratch.drop(edges, low)
        # Small star: link a node and its smaller neighbours to the smallest of them.
        low = scratch.table(large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low")))
        moved = large.join(low, large["hi"] == low["node"]).where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = scratch.table(moved.union(low.select("node", "low")).distinct())
        scratch.drop(large, low)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
