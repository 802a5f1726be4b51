"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for edges (a, b) of long ids: the smallest node of each
    component, for every node that is not itself the smallest.

    Each round hangs a node's larger neighbours, then the node itself, under its
    smallest neighbour. Only minima are aggregated, so no task ever holds all
    neighbours of one node. Rounds grow with the logarithm of the largest
    component.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Larger neighbours of every node move to the node's smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node, move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = stored(linked.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
