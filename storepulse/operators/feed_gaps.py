"""Stores whose feeds went silent: a missing feed looks like a store without problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.tables import bounded_broadcast


def feed_gaps(days: DataFrame, expected: DataFrame) -> DataFrame:
    """Longest runs of days without a row, per feed and store.

    ``days`` has (feed, ds_code, day), one row or more for each day on which a
    store reported; ``expected`` lists the (feed, ds_code) that should report.
    A feed spans the days from its first to its last over all stores.
    ``still_silent`` marks gaps that reach its last day.  A store that a feed
    never names has one gap over the whole span; an empty feed has none.
    """
    days = days.where(F.col("day").isNotNull()).select("feed", "ds_code", "day").distinct()
    # One row for each feed.
    spans = F.broadcast(days.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    wanted = bounded_broadcast(expected.distinct())
    # The day before the span stands for every store, so a gap always follows a day.
    before = wanted.join(spans, "feed").select("feed", "ds_code", F.date_sub("first", 1).alias("day"))
    reported = days.join(wanted, ["feed", "ds_code"], "left_semi").unionByName(before).join(spans, "feed")
    following = F.lead("day").over(Window.partitionBy("feed", "ds_code").orderBy("day"))
    gaps = reported.withColumn("next", F.coalesce(following, F.date_add("last", 1))).where(F.datediff("next", "day") > 1)
    end = F.date_sub("next", 1)
    return gaps.select(
        "feed", "ds_code", F.date_add("day", 1).alias("gap_start"), end.alias("gap_end"),
        (F.datediff("next", "day") - 1).cast("long").alias("days"), (end == F.col("last")).alias("still_silent"),
    )
