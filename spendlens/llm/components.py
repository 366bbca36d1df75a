"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds to each row ``(u, v)`` the smallest ``v`` of its ``u``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def _links(rows: DataFrame, node: str) -> DataFrame:
    return rows.select(F.col(node).alias("u"), F.col("m").alias("v")).filter("u <> v")


def _digest(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``), the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step keeps the
    components and flattens them to stars, in about as many rounds as the logarithm
    of the longest path.
    """
    stars = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct())
    state = _digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).withColumn("m", F.least("u", "least")).filter("v > u")
        flatter = _links(large, "v").distinct()
        small = _with_least(flatter).withColumn("m", F.col("least"))
        stars = checkpointed(_links(small, "v").unionByName(_links(small, "u")).distinct())
        now = _digest(stars)
        if now == state:
            break
        state = now
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
