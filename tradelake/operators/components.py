"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.runtime import reliable_checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return (
        both.join(smallest, both.a == smallest.n)
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest.withColumnRenamed("a", "n"), F.col("a") == F.col("n")).where(F.col("b") > F.col("m"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """One row per node of ``links``: ``node`` and ``component``, the smallest node it reaches.

    Alternates large-star and small-star steps until the links stop changing,
    which takes a number of rounds that grows with the logarithm of the longest
    chain. A node with very many links is summed before the shuffle and joined
    by a plain join, which adaptive execution can split. Links with a NULL end
    are left out; a link from a node to itself makes it a component of its own.
    """
    ends = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = reliable_checkpoint(ends.distinct())
    now, seen = ends.where("a <> b"), None
    while True:
        now = reliable_checkpoint(_small_star(_large_star(now)))
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return nodes.join(now, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
