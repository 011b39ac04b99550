"""Connected components of links between nodes, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpulse.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); the root is the component's smallest node.

    Each round points every node's neighbours at its smallest neighbour: first the
    larger ones, then the smaller ones. Components become stars in a number of
    rounds that grows with the logarithm of their diameter. Links stay in
    Spark throughout; only their count and a checksum reach the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where(F.col("u") != F.col("v")).distinct(), "links")
    before = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.where(F.col("u") != F.col("v")).distinct(), "links")
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(lowest, "u")
        smaller = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.select("u", F.col("m").alias("v")))
        edges = stored(smaller.where(F.col("u") != F.col("v")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
