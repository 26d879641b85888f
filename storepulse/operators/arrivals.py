"""Pick rates as they stood at each midnight, since some rows arrive days late.

A store-day's sums change only at the midnights after rows of it arrived.
Running sums over those nights give every version of its rate with the span
in which it held, so rates and cuts as of many nights come from one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import rate_per_hour, utc_day
from storepulse.operators.picking import volume_bucket
from storepulse.operators.tiering import exact_percentiles
from storepulse.sources.tables import store_countries

#: Stands for the end of a version that still holds.
OPEN = dt.date(9999, 12, 31)


def rate_versions(picking: DataFrame, stores: DataFrame) -> DataFrame:
    """Every version of a store-day's pick rate: that of the midnights from the date ``since`` up to, not including, ``until``.

    Columns are those of ``pick_rate_store``.  A row counts from the first
    midnight after it was loaded.  Versions without picking time are left out.
    """
    store_day = [F.col("store").alias("ds_code"), F.col("date").alias("day")]
    arrived = F.date_add(utc_day("loaded_at"), 1)
    by_worker = picking.groupBy(*store_day, arrived.alias("since"), "Employee_ID").agg(
        F.sum("total_orders").alias("opd"), F.sum("outbound_qty").alias("qty"), F.sum("outbound_time_picking").alias("time")
    )
    # A picker counts from the first night with a row of theirs.
    first = F.min("since").over(Window.partitionBy("ds_code", "day", "Employee_ID"))
    fresh = F.when(F.col("Employee_ID").isNotNull() & (F.col("since") == F.col("first")), 1)
    nights = by_worker.withColumn("first", first).groupBy("ds_code", "day", "since").agg(
        *[F.sum(c).alias(c) for c in ("opd", "qty", "time")], F.count(fresh).alias("jobs")
    )
    ordered = Window.partitionBy("ds_code", "day").orderBy("since")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = nights.select("ds_code", "day", "since", F.coalesce(F.lead("since").over(ordered), F.lit(OPEN)).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("opd", "qty", "time", "jobs")])
    return sums.where(F.col("time") > 0).join(store_countries(stores), "ds_code").select(
        "country", "day", "ds_code", "since", "until", "opd", F.col("qty").alias("outbound_qty"), F.col("time").alias("outbound_time"),
        rate_per_hour("qty", "time").alias("iph"), "jobs",
    )


def cuts_as_of(versions: DataFrame, asked: DataFrame, lookback_days: int = 7) -> DataFrame:
    """The rolling pick cuts of the report days in ``asked`` (``country``, ``report_day``, ``night``) as they stood at each night's midnight.

    For every volume bucket: n, p10, p20 and p50 as in ``rolling_pick_cuts``,
    with 0 for empty buckets.
    """
    report_day = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", lookback_days))).alias("report_day")
    sample = versions.where("iph > 0").select("country", volume_bucket("opd").alias("bucket"), "iph", "since", "until", report_day)
    sample = sample.join(asked, ["country", "report_day"]).where("night >= since and night < until")
    keys = ["country", "report_day", "night", "bucket"]
    cuts = exact_percentiles(sample, keys, "iph", [10, 20, 50])
    every = asked.withColumn("bucket", F.explode(F.array(*map(F.lit, config.BUCKETS))))
    return every.join(cuts, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("p10", "p20", "p50")]
    )


def midnight(night: Column) -> Column:
    """The start of a UTC date as a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(night).cast("long") * 86_400_000_000)


def cut_versions(picking: DataFrame, stores: DataFrame, countries: DataFrame, first, last) -> DataFrame:
    """Every version of the rolling pick cuts of the report days from ``first`` to ``last``.

    A report day's cuts are first taken at the midnight that ends it, and
    anew at each later one after which rows of their week arrived.  Only those
    that differ from the version before are kept; ``valid_from`` is when.
    """
    versions = rate_versions(picking, stores)
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_day")
    at_end = countries.select("country", days).withColumn("night", F.date_add("report_day", 1))
    week = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", 7))).alias("report_day")
    later = versions.select("country", week, F.col("since").alias("night")).where(
        (F.col("night") > F.date_add("report_day", 1)) & F.col("report_day").between(F.lit(first), F.lit(last))
    )
    cuts = cuts_as_of(versions, at_end.unionByName(later).distinct())
    values = F.struct("n", "p10", "p20", "p50")
    before = F.lag(values).over(Window.partitionBy("country", "report_day", "bucket").orderBy("night"))
    changed = cuts.withColumn("before", before).where(~values.eqNullSafe(F.col("before")))
    return changed.select("country", F.col("report_day").alias("day"), "bucket", midnight(F.col("night")).alias("valid_from"), "n", "p10", "p20", "p50")


def with_ends(versions: DataFrame) -> DataFrame:
    """Stored versions with ``valid_to``, when the next one of the same country, day and bucket took over; NULL for the newest."""
    following = F.lead("valid_from").over(Window.partitionBy("country", "day", "bucket").orderBy("valid_from"))
    return versions.select("country", "day", "bucket", "valid_from", following.alias("valid_to"), "n", "p10", "p20", "p50")
