"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.groups import attach_groups, stored


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``low``, the smallest id among ``a`` and all that it has an edge to."""
    low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count(F.lit(1)).alias("edges"))
    return attach_groups(edges, stored(low, "lowest-neighbours"), ["a"], "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) for every node of edges ``(a, b)``.

    Alternates two steps until nothing changes: every node points its larger neighbours to its smallest one, then its
    smaller neighbours and itself. Each round about halves the longest path, and a node with any number of
    edges is spread over many tasks. Edges from a node to itself and repeated ones change nothing; none may be null.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both-ways")
        larger = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "larger-neighbours")
        smaller = _with_lowest(larger)
        itself = smaller.select("a", F.col("low").alias("b"))
        smaller = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(itself)
        edges = stored(smaller.where("a <> b").distinct(), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
