"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspark.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every linked node but the roots.

    ``links`` has the columns ``a`` and ``b``. Each round first links the
    greater neighbours of a node, then its smaller ones, to the smallest node
    beside it, until every component is a star. A round costs two joins over
    at most as many links as before, and rounds grow with the logarithm of the
    longest path. No task gathers the neighbours of a node.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        greater = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = greater.groupBy("a").agg(F.min("b").alias("low"))
        smaller = greater.join(lowest, "a")
        linked = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        stars = cut_lineage(linked.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
