"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.shared_tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b: long); the root is the component's smallest node.

    Alternates two steps until nothing changes.  In the first, each node passes its smallest neighbour
    to its larger neighbours; in the second, to its smaller ones.  Both keep components as they are and
    pull every node towards the root, in a number of steps that grows with the logarithm of the size.
    Loops, repeated edges and edges with a null end have no effect.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _pass_smallest(both, "b > a")
        edges = stored(_pass_smallest(edges, "b < a").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select("b", "b").distinct().toDF("node", "root"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _pass_smallest(edges: DataFrame, receivers: str) -> DataFrame:
    """Edges from each node's ``receivers`` among its neighbours, and from itself, to its smallest neighbour."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    passed = edges.where(receivers).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return passed.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a > b")
