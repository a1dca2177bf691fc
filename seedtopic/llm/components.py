"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _swapped(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the least node of its component.

    ``edges`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Each round links neighbours to the least neighbour, first the
    larger and then the smaller ones, until every component is a star.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.unionByName(_swapped(pairs))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        moved = pairs.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = moved.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
