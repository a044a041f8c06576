"""Connected components of a graph of any size, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.sources.tables import written


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours (only those above it, or all) to the smallest node around it."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    linked = edges.join(smallest, "a")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``edges`` (a, b: bigint) that is not a root.

    Each round first links every node's larger neighbours to the smallest node
    around it, then does the same for what lies below each node; edges become
    stars. Rounds grow with the logarithm of the longest path.
    """
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(edges)
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = written(_to_smallest(both_ways, True).distinct(), "edges")
        edges = written(_to_smallest(large, False).distinct(), "edges")
        after = state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
