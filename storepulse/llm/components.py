"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import stored


def least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def star_step(links: DataFrame) -> DataFrame:
    """Join every node's neighbours, and the node, to the least among them; ``a`` is above ``b`` before and after.

    First the greater neighbours move to the least one, then the smaller ones
    do.  Neither step parts a component, and no node's neighbours are gathered
    in one place.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = least_neighbour(both).select("a", F.least("a", "least").alias("least"))
    greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    nearest = least_neighbour(greater)
    smaller = greater.join(nearest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(nearest.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``links`` (``a``, ``b``) but that least one.

    Links may repeat and point either way; a link from a node to itself says
    nothing.  The number of steps grows with the logarithm of the components'
    size.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        # Once every node has one link, and none leads to a node that has a link itself, all are stars.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = star_step(links)
