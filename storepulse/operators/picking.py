"""Picking and putaway productivity: items per hour per store, worker and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import rate_per_hour, utc_day
from storepulse.sources.directories import country_union
from storepulse.sources.tables import store_countries


def pick_rate_store(picking: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country, day and store: orders, items, seconds, unrounded items per hour and distinct pickers.

    Facts are aggregated to store-day before the directory join, so the join
    sees one row per store-day.  Store-days without picking time are left out.
    """
    agg = picking.groupBy(F.col("store").alias("ds_code"), F.col("date").alias("day")).agg(
        F.sum("total_orders").alias("opd"),
        F.sum("outbound_qty").alias("outbound_qty"),
        F.sum("outbound_time_picking").alias("outbound_time"),
        F.countDistinct("Employee_ID").alias("jobs"),
    )
    return (
        agg.where(F.col("outbound_time") > 0)
        .join(store_countries(stores), "ds_code")
        .select(
            "country",
            "day",
            "ds_code",
            "opd",
            "outbound_qty",
            "outbound_time",
            rate_per_hour("outbound_qty", "outbound_time").alias("iph"),
            F.col("jobs").cast("long").alias("jobs"),
        )
    )


def pick_rate_worker(picking: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country, day, store and picker: volumes and unrounded items per hour.

    Name and title are the smallest among the picker's rows that day.
    """
    agg = (
        picking.where(F.col("Employee_ID").isNotNull())
        .groupBy(F.col("store").alias("ds_code"), F.col("date").alias("day"), F.col("Employee_ID").alias("employee_id"))
        .agg(
            F.min("user_name").alias("user_name"),
            F.min("designation").alias("designation"),
            F.sum("total_orders").alias("opd"),
            F.sum("outbound_qty").alias("outbound_qty"),
            F.sum("outbound_time_picking").alias("outbound_time"),
        )
    )
    return (
        agg.where(F.col("outbound_time") > 0)
        .join(store_countries(stores), "ds_code")
        .select(
            "country",
            "day",
            "ds_code",
            "employee_id",
            "user_name",
            "designation",
            "opd",
            "outbound_qty",
            "outbound_time",
            rate_per_hour("outbound_qty", "outbound_time").alias("iph"),
        )
    )


def putaway_sessions(putaway: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per putaway session of every country, as often as it occurs."""
    return country_union(putaway, stores, "dist_partner_code").select(
        "country", utc_day("date").alias("day"), F.col("dist_partner_code").alias("ds_code"), F.col("date").alias("worked_at"),
        "id_user", "completed_count", "total_sec",
    )


def _putaway_rate(sessions: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    agg = sessions.groupBy("country", "day", *keys).agg(
        F.coalesce(F.sum("completed_count"), F.lit(0)).alias("inbound_qty"),
        F.coalesce(F.sum("total_sec"), F.lit(0)).alias("inbound_time"),
        *more,
    )
    return agg.where(F.col("inbound_time") > 0).withColumn("iph", rate_per_hour("inbound_qty", "inbound_time"))


def putaway_rate_store(sessions: DataFrame) -> DataFrame:
    """Per country, day and store: items put away, seconds, unrounded items per hour and distinct workers.

    Sessions without a worker count in the sums.  Store-days without worked
    time are left out.
    """
    rows = _putaway_rate(sessions, ["ds_code"], F.countDistinct("id_user").alias("jobs"))
    return rows.select("country", "day", "ds_code", "inbound_qty", "inbound_time", "iph", "jobs")


def putaway_rate_worker(sessions: DataFrame) -> DataFrame:
    """Per country, day, store and putaway worker: items put away, seconds and unrounded items per hour."""
    return _putaway_rate(sessions.where(F.col("id_user").isNotNull()), ["ds_code", "id_user"])


def volume_bucket(opd_col: str = "opd"):
    """Volume bucket from orders per day: small under 500 (or unknown), medium under 1500, else large."""
    opd = F.col(opd_col)
    return (
        F.when(opd.isNull() | (opd < config.BUCKET_SMALL_BELOW), F.lit("small"))
        .when(opd < config.BUCKET_MEDIUM_BELOW, F.lit("medium"))
        .otherwise(F.lit("large"))
    )
