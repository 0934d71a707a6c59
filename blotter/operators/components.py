"""Follow links between rows to groups, without bringing links to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): (node, component), the smallest node naming each.

    Nodes are of any type that can be ordered.  Each round points a node's larger neighbours, and then its smaller
    ones, at the smallest node near it, until nothing changes.  The number of rounds grows with the logarithm
    of the longest chain.  Joins shuffle both sides, as a side that is sent to every machine passes through the
    driver, and its copies of all rounds add up there.
    """
    def tally(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = checkpointed(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = tally(links)
    while before[0]:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = (both.join(lowest.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = checkpointed(
            large.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        now = tally(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
