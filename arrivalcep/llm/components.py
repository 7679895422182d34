"""Connected components of a graph whose edges no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    ``smaller_only`` ties the neighbours below a node (a small star), else
    those above it (a large star).  Neither splits or joins components.
    """
    if smaller_only:
        around = pairs
    else:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = around.join(least, "a")
    if smaller_only:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        tied = tied.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each node of ``edges(a, b)``; a component's name is its smallest id.

    Large and small stars alternate until every node points at its
    component's smallest one.  The number of rounds grows with the logarithm
    of the graph's size; each round's edges are written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    while True:
        # Done when each node has one edge and no edge ends in a node that has one.
        heads = pairs.groupBy("a").agg(F.count("*").alias("n"))
        open_ends = pairs.join(heads.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if open_ends.unionByName(heads.where("n > 1").select("a")).isEmpty():
            break
        pairs = _towards(_towards(pairs, smaller_only=False), smaller_only=True).checkpoint()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
