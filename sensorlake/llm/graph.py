"""Connected components of an edge list, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sensorlake.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every node that isn't the least of its component.

    ``edges`` has two columns of node ids. Each round ties the greater neighbours of a
    node to its least one (large star), then its lesser neighbours (small star), until
    only stars are left: a few rounds even for long chains, with at most as many edges
    as before. Loops and repeated edges change nothing.
    """
    a, b = (F.col(x) for x in edges.columns)
    stars = reliable_checkpoint(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = reliable_checkpoint(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
