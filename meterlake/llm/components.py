"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import stored


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and the node.

    Both ways: the larger neighbours only, seen from every node. Otherwise the
    node and its smaller neighbours. No node's neighbours are ever gathered.
    """
    around = edges.union(edges.select("b", "a")) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = around.join(least, "a")
    if both_ways:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node but the smallest of its component.

    ``edges`` has the columns ``a`` and ``b``. The number of passes grows with the
    logarithm of the longest path; each pass is stored, so a lost executor costs
    one pass at most.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(_hook(_hook(edges, True), False), "components")
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
