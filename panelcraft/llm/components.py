"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is its component's least node.

    Each round hangs the neighbours of every node on the least of them, first
    the larger ones and then the smaller, until nothing changes. The number of
    rounds grows with the logarithm of the longest path. Each round is stored,
    so a lost executor repeats one round at most.
    """
    def hang(directed: DataFrame) -> DataFrame:
        least = directed.groupBy("a").agg(F.min("b").alias("m"))
        return directed.join(least, "a")

    tidy = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).head())
    current = scratch_table(tidy(edges), "graph")
    before, now = None, state(current)
    while before != now:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tidy(hang(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")))
        smaller = hang(larger)
        current = scratch_table(tidy(smaller.select("b", "m").toDF("a", "b").unionByName(
            smaller.select("a", "m").toDF("a", "b"))), "graph")
        before, now = now, state(current)
    return current.toDF("node", "root")
