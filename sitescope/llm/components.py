"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """For the links (``a``, ``b``), each node and the smallest node it is connected with: ``node``, ``root``.

    Roots are no nodes of the result. Every round hangs the larger neighbours of each node, then its
    smaller ones, below its smallest neighbour, until nothing changes; that takes a number of rounds
    logarithmic in the length of the longest chain. A hub's links are spread by joins, not gathered.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        large = stored(large, "links")
        small = large.join(_lowest(large), "a")
        links = stored(small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select("b", "low")).distinct(), "links")
