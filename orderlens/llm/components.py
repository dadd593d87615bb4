"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialized


def _settled(stars: DataFrame) -> bool:
    """Whether every node hangs under one node, which hangs under none."""
    nodes = stars.select(F.col("a").alias("node"), F.lit(1).alias("below")).unionByName(
        stars.select(F.col("b").alias("node"), F.lit(0).alias("below")).distinct())
    moving = (nodes.groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("seen"))
              .where("below > 0 and seen > 1"))
    return moving.agg(F.count("*")).first()[0] == 0


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in the ``edges`` (a, b), named after the
    smallest node.

    Large-star and small-star rounds hang every neighbour under the smallest
    node known nearby until all hang under the smallest of their component.  Minima are taken map-side, so a node
    with a large share of all edges is no hot key.
    """
    stars = materialized(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where(F.col("b") > F.col("a")).join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("a", "b", "low")
        stars = materialized(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(), "stars")
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
