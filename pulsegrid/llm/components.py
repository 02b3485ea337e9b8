"""Connected components of a link table, by repeated contraction towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """`links` (a, b: long) as (node, component), the component being its smallest node.

    Each round points a node's larger neighbours at its smallest neighbour, then does the same with
    the smaller ones; distances halve, so the rounds grow with the logarithm of the diameter. Each
    round is written, which cuts the lineage. Only a count and a checksum reach the driver.
    """
    links = staging.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        nearer = large.join(small, "a")
        links = staging.write(
            nearer.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
