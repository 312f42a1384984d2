"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.session import materialize


def link_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Points each node's neighbours at the smallest node among them and itself.

    With `larger_only` only its larger neighbours move; without, it hands over
    its smaller ones and itself. Alternating both ends in one star for each
    component.
    """
    if larger_only:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge table (a, b) of integers.

    The component is its smallest node. Repeated edges and edges from a node to
    itself change nothing; a node that only has an edge to itself has no row. The number of
    passes grows with the logarithm of the longest chain. Each pass is written
    to the checkpoint folder, so a lost executor costs one pass at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = materialize(edges, "edges")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        edges = materialize(link_to_least(link_to_least(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
