"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.operators.skew import join_by_key
from cohortlearn.session import materialise


def _least_neighbour(links: DataFrame, total: int) -> DataFrame:
    """``links`` (u, v) with ``least``: the smallest node among u and its partners."""
    least = links.groupBy("u").agg(F.min("v").alias("_v"), F.count(F.lit(1)).alias("_n")).select(
        "u", F.least("u", "_v").alias("least"), "_n")
    return join_by_key(links, materialise(least, "least-neighbours"), "u", "_n", total)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` (a, b).

    The component is the smallest node reachable. Links are rewired in turn so
    that each node's larger partners, then its smaller ones, hang on the
    smallest of them, until every link points at its component. The number of
    passes grows with the logarithm of the longest chain. Each pass is written
    to the shared folder, so a lost executor costs one pass.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = materialise(pairs.where("u > v").distinct(), "links")
    while total := pairs.count():
        both = materialise(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))),
                           "links-both-ways")
        large = _least_neighbour(both, 2 * total).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v"))
        large = materialise(large.distinct(), "links")
        down = _least_neighbour(large, total)
        small = down.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            down.select("u", F.col("least").alias("v")))
        after = materialise(small.where("u > v").distinct(), "links")
        settled = after.count() == total and after.exceptAll(pairs).isEmpty()
        pairs = after
        if settled:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
