"""Connected groups of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """Finds the smallest member (``root``) of the group of each linked ``node``.

    ``links`` has columns ``a`` and ``b`` of one comparable type, in any order and
    with repeats; links with a null end or to the node itself say nothing. Nodes
    without a link to another node have no row.

    Every round ties larger neighbours, then smaller ones, to the lowest neighbour
    until all groups are stars. A hub's edges stay spread over the cluster, since
    its lowest neighbour is aggregated first and joined back.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(large)
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.union(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
