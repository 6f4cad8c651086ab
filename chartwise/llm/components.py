"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest one near it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else \
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    tied = both.join(lowest, "a")
    if larger:
        tied = tied.filter(F.col("b") > F.col("a")).select("b", "low")
    else:
        tied = tied.select("b", "low").union(lowest.select("a", "low"))
    return tied.toDF("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of the pairs (a, b).

    Stars grow until nothing changes, in a number of rounds that follows the
    logarithm of the longest chain. A node of very many pairs is reduced to
    its smallest neighbour before anything is joined.
    """
    def state(found: DataFrame) -> tuple:
        return tuple(found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(edges.toDF("a", "b").filter("a != b").distinct())
    before = state(edges)
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = after
