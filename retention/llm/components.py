"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest id among them: the larger neighbours of each id, or the smaller ones."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(lowest, "a")
    if larger:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; the component is the smallest id that can be reached.

    `links` has the columns a and b.  Each round rewires links to the smallest neighbour, first of each id's
    larger neighbours, then of its smaller ones, until every component is a star around its smallest id; the
    number of rounds grows with the logarithm of the longest chain.  Links with a null end are ignored.
    """
    current = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = stored(_stars(_stars(current, True), False), "links")
    stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
