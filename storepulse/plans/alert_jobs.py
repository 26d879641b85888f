"""Jobs over the alert ledger: cooldown replay and the reads a dashboard or notifier needs.

With ``log_path`` a job also sees the alerts that sweeps appended to that log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators import alerts as al
from storepulse.operators import arrivals, notify
from storepulse.plans.branches import stored
from storepulse.plans.sweep import latest_run, ledger, own_table, read_if_there
from storepulse.sources.directories import clean_store_directory, vendor_directory_load
from storepulse.sources.schemas import PICK_CUTS
from storepulse.sources.tables import Tables, country_list


def cooldown_replay(spark: SparkSession, root: str, hours: float = config.COOLDOWN_HOURS) -> DataFrame:
    """Every ledger row as a candidate at its log time; the ones a ``hours`` cooldown would keep."""
    ledger = Tables(spark, root).alert_ledger
    return al.cooldown_replay(ledger, hours).select("id", "row_key", "tier", "drafted_at")


def recent_alerts(
    spark: SparkSession,
    root: str,
    now: dt.datetime = config.DEFAULT_NOW,
    hours: float = 48,
    monitor: str | None = None,
    tier: int | None = None,
    limit: int = 50,
    log_path: str | None = None,
) -> DataFrame:
    return al.recent_alerts(ledger(spark, root, log_path), now, hours, monitor, tier, limit)


def top_breaches(spark: SparkSession, root: str, now: dt.datetime = config.DEFAULT_NOW, hours: float = 48, log_path: str | None = None) -> DataFrame:
    return al.top_breaches(ledger(spark, root, log_path), now, hours)


def store_alert_rollup(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    return al.store_alert_rollup(ledger(spark, root, log_path))


def tier3_calendar(spark: SparkSession, root: str, end: dt.date = config.DEFAULT_REPORT_DAY, log_path: str | None = None) -> DataFrame:
    return al.tier3_calendar(ledger(spark, root, log_path), end)


def _routed(spark: SparkSession, root: str, log_path: str | None) -> DataFrame:
    """Logged alerts with their recipients; vendors that share a short code count as one."""
    t = Tables(spark, root)
    vendors = vendor_directory_load(t.staffing_export).where("in_scope = 1").groupBy("shortcode").agg(
        *[F.min_by(c, "id_vendor").alias(c) for c in ("vendor_name", "vendor_email")]
    )
    return notify.route_alerts(ledger(spark, root, log_path), clean_store_directory(t.stores), vendors)


def alert_routing(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Recipients and copies of every logged alert by its monitor's role policy."""
    return _routed(spark, root, log_path).select(
        "id", "agent", "sub_tab", "ds_code", "tier", "country", "routing_role", "recipients", "copies"
    )


def alert_notification_outbox(spark: SparkSession, root: str, outbox_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Draft a notification for every logged alert without a draft and add it to the outbox, by log day.

    A rerun adds what is new and leaves earlier notifications as they are.
    """
    path = outbox_path or own_table(spark, root, "outbox")
    drafts = stored(notify.notification_outbox(_routed(spark, root, log_path)), "drafts")
    known = read_if_there(spark, drafts.schema, path).select("alert_id")
    # Stored before the write into the folder that it reads.
    stored(drafts.join(known, "alert_id", "left_anti").select(*drafts.columns), "new-drafts").write.mode("append").partitionBy("day").parquet(path)
    return drafts


def alert_detail(
    spark: SparkSession, root: str, monitor: str = "attendance", view: str | None = "overall_today", log_path: str | None = None
) -> DataFrame:
    return notify.alert_detail(ledger(spark, root, log_path), clean_store_directory(Tables(spark, root).stores), monitor, view)


def monitor_tier_counts(
    spark: SparkSession, root: str, runs: DataFrame | None = None, now: dt.datetime = config.DEFAULT_NOW, log_path: str | None = None
) -> DataFrame:
    """Status tiles: per monitor, alerts of the last 48 hours on its primary view, and its last of the recorded ``runs``."""
    registry = spark.createDataFrame([(m,) for m in config.MONITOR_NAMES], "agent string")
    return al.monitor_tier_counts(ledger(spark, root, log_path), registry, None if runs is None else latest_run(runs), now)


def top_driver_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Per monitor and day, the top three stores by share of the total that are also over the monitor's critical cut."""
    return al.top_driver_tiers(Tables(spark, root).alert_ledger).where("tier = 3")


def cut_history(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Bring the stored history of rolling pick cuts up to date and return all its versions.

    Versions are only ever added, so an alert can be checked against the cuts
    in force when it was raised.  A rerun over the same rows adds none.
    """
    t = Tables(spark, root)
    path = history_path or own_table(spark, root, "pick_cut_history")
    found = arrivals.cut_versions(t.picking, t.stores, country_list(t.stores), config.DEFAULT_FIRST_REPORT_DAY, config.DEFAULT_REPORT_DAY)
    known = read_if_there(spark, PICK_CUTS, path)
    new = stored(found.join(known, ["country", "day", "bucket", "valid_from"], "left_anti").select(*PICK_CUTS.fieldNames()), "new-cuts")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return arrivals.with_ends(read_if_there(spark, PICK_CUTS, path))


def latest_thresholds(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """The newest stored rolling cuts per country and volume bucket."""
    stored_cuts = read_if_there(spark, PICK_CUTS, history_path or own_table(spark, root, "pick_cut_history"))
    return al.latest_thresholds(stored_cuts.withColumn("agent", F.lit("pick_rate")))
