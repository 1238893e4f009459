"""Connected components of links between documents, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.session import cut_lineage


def _smallest_around(edges: DataFrame) -> DataFrame:
    """(a, low): the smallest among each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Alternates between linking a node's larger neighbours and its smaller neighbours to
    the smallest node around, until every node points at its component. No step gathers a
    node's neighbours in one place. A node linked only with itself is left out.
    """
    oriented = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(edges.where("a != b").select(*oriented).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_around(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lows = _smallest_around(larger)
        moved = larger.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(moved.union(lows.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
