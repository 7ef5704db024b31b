"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node. Each step takes minima with partial aggregation and
joins them back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpointed


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest of u and all its neighbours as ``m``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least.withColumn("m", F.least("u", "m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_least_neighbour(both).where("v > u and v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return (_least_neighbour(down)
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .where("e.v <> e.m").select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    ``a`` and ``b`` name two long columns. Links with a null end or from a node
    to itself are ignored; nodes without a link to another do not appear. The
    lineage is cut after every round.
    """
    edges = checkpointed(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        edges = checkpointed(_small_star(_large_star(edges)))
