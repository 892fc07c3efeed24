"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if that is smaller."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``).

    Each round first hangs every larger neighbour of a node below that node's smallest
    neighbour, then does the same for the smaller ones.  Distances shrink by a constant
    factor, so the number of rounds grows with the logarithm of the longest chain, and no step
    gathers the neighbours of a node.  It ends when every link leads straight to its root.
    """
    edges = stored(links.select("a", "b").where("a <> b"), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(_lowest(both), "lowest")
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large.where("a <> b"), "large-star")
        low = stored(_lowest(large), "lowest")
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        small = stored(small.where("a <> b").distinct(), "small-star")
        changed = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if changed:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
