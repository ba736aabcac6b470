"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from edges (a, b).

    Every round links each node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones, until all edges lead to their component's
    smallest node. Rounds grow with the logarithm of the longest path. Edges never
    grow in number, and nothing but a checksum reaches the driver. Nodes without an
    edge to another node aren't returned.
    """

    def directed(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def to_smallest(rows: DataFrame) -> DataFrame:
        """Each (node, neighbour) with the smallest of the node and its neighbours."""
        smallest = rows.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        return rows.join(smallest, "a")

    current, before = saved(directed(edges), "edges"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = to_smallest(directed(larger))
        smaller = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        current = saved(directed(smaller), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
