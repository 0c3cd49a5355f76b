"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.llm.staging import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % 1_000_003)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest reachable node.

    Alternates "large star" and "small star" steps: every node hands its larger,
    then its smaller neighbours to the smallest node it knows, until each
    component is one star. The number of steps grows with the logarithm of a
    component's width. Both steps are groupings and joins, so a node with very
    many links is never gathered in one place. Links to itself or to null count
    as none.
    """
    links = (links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("low") < F.col("high"))).distinct())
    links = stage(links, "links")
    before, now = None, _state(links)
    while now != before:
        ends = (links.select(F.col("low").alias("node"), F.col("high").alias("other"))
                .union(links.select(F.col("high").alias("node"), F.col("low").alias("other"))))
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        large = (ends.where("other > node").join(least, "node")
                 .select(F.least("node", "least").alias("low"), F.col("other").alias("high")).distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(nearest, "high").where("low > least")
                 .select(F.col("least").alias("low"), F.col("low").alias("high"))
                 .union(nearest.select(F.col("least").alias("low"), "high")).distinct())
        links = stage(small, "links")
        before, now = now, _state(links)
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
