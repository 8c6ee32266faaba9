"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them: the larger ones on the
    node's smallest neighbour, or the node and its smaller ones on the smallest."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where(F.col("b") < F.col("a"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    around = near.where(F.col("b") > F.col("a")) if larger else near.unionByName(
        lowest.select("a", F.col("a").alias("b")))
    return around.join(lowest, "a").where(F.col("b") != F.col("low")).select(
        F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the component's smallest node.

    Alternates the two star steps until nothing changes; a chain of n nodes
    takes about log n rounds.  Needs a checkpoint folder."""
    edges = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    mark = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
