"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodex.runtime import stored


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected `links` (a, b): each linked node with the smallest one it reaches.

    Nodes may have any type with an order. Edges point from the larger node to the
    smaller. Until every node points to one node that points nowhere, each pass
    rewires all edges twice: to the smallest neighbour of their smaller end, then to
    that of their larger end. Both are aggregations and joins, so no node's
    neighbours are ever gathered, and the number of passes grows with the logarithm
    of the longest chain.
    """
    edges = stored(_down(links.select("a", "b")), "links")
    while True:
        reached = edges.select(F.col("a").alias("node"), "b").unionByName(edges.select(F.col("b").alias("node"), "b"))
        nodes = stored(reached.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("highest")), "components")
        if nodes.where("component < highest").isEmpty():
            return nodes.select("node", "component")
        lowest = nodes.select(F.col("node").alias("b"), F.col("component").alias("m"))
        large = edges.join(lowest, "b").select("a", F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_down(small.unionByName(least.select("a", F.col("m").alias("b")))), "links")


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges that point from the larger node to the smaller."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
