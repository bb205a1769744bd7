"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statgrid.llm.tasks import saved


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node ``a`` with ``low``: the smallest of it and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (columns ``a`` and ``b``, both long).

    Returns ``node`` and ``component``, the smallest node of the component.
    Alternating large-star and small-star steps (Kiveris et al., 2014) turn
    each component into a star around that node, in a number of steps that
    grows with the logarithm of its size.  Each step's links are written, so
    that a lost executor costs one step.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.toDF("a", "b"))
        links = saved(small.where("a != b").distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
