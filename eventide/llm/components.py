"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import saved


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; loops and nulls go."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node's neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has a link; the root is the component's least node.

    ``links`` has two columns ``a`` and ``b``.  Alternating star contractions halve the
    distance to the root each time, so chains of any length settle in a few passes.  Only
    aggregations and inner joins are used: a node with very many links is summed before the
    shuffle and split by adaptive execution.  A table without links gives an empty result.
    """
    links = saved(_oriented(links), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        links = saved(_oriented(_small_star(_oriented(_large_star(links)))), "links")
