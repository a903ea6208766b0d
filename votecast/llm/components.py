"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votecast.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its
    smallest neighbour, then each node's smaller neighbours are. The number of rounds grows with
    the logarithm of a component's size, and no step gathers a component in one place: each round is
    two aggregations to one minimum per node, and joins with those. Returns ``node, root``; a graph
    without edges gives no rows.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(
            F.explode(
                F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
            ).alias("e")
        )
        after = stored(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        if _same(links, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = after


def _same(left: DataFrame, right: DataFrame) -> bool:
    """Whether two sets of links are equal, by their count and an order-free sum of hashes."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return left.agg(F.count("*"), total).first() == right.agg(F.count("*"), total).first()
