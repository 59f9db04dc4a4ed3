"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadlens.operators.dims import reliable_checkpoint


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the least of them and itself.

    With ``larger_only`` just the larger neighbours are retied, else all smaller ones and the node.
    The least neighbour comes from a pre-aggregated count-sized table, so a node with very many
    neighbours is never gathered in one place.
    """
    if larger_only:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = tied.union(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``node`` and ``component``, its least node.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction, repeats and loops don't
    matter. Stars are built in turns until they stay the same, which takes a number of rounds that
    grows with the logarithm of the longest chain. Every round is kept in the checkpoint folder.
    """
    now = reliable_checkpoint(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = reliable_checkpoint(_hang(_hang(now, larger_only=True), larger_only=False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
