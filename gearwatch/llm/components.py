"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in ``edges``.

    ``edges`` has the columns ``a`` and ``b`` of any orderable type.  Large-star
    and small-star steps alternate until every component is a star around its
    smallest node: each step links all neighbours of a node to the smallest of
    them, so long chains shrink by more than half and no edge set ever grows.
    """
    either = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = materialize(either.distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Large star: a node's larger neighbours move to its smallest neighbour or itself.
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = current.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(smallest, "a")
        large = larger.select(F.col("larger").alias("a"), F.least("a", "least").alias("b")).distinct()
        # Small star: a node's smaller neighbours, and the node, move to the smallest of them.
        large = materialize(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(lowest, "a")
        small = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")
        following = materialize(small.distinct())
        discard(current, large)
        current = following
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
