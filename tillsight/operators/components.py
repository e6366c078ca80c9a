"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.sinks import stored


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least of the node and its neighbours."""
    both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m")).select(
        F.col("node").alias("n"), F.least("node", "m").alias("m"))
    return (both.join(least, F.col("node") == F.col("n")).filter("other > node")
            .select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct())


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link every neighbour below a node, and the node itself, to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "n")
    joined = edges.join(least, F.col("hi") == F.col("n"))
    return (joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("n", "m")).filter("hi > lo").distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with an edge to another; component is its least node.

    Alternates two star steps until the edges no longer change, which takes a
    number of steps that grows with the logarithm of the longest chain.  A node
    with very many edges is only ever aggregated or joined, never gathered.
    Edges with a null end and edges from a node to itself have no effect.
    """
    edges = stored(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        state = now
        edges = stored(_point_smaller(_point_larger(edges)), "edges")
