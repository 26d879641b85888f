"""Store and staff metric jobs over a folder of feeds.

Each job takes a Spark session and the folder holding the feeds, reads what
it needs with declared schemas and returns a lazy DataFrame.  The operators
do the work; these functions only wire feeds to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import pct, ratio_half_up
from storepulse.operators import attendance as att
from storepulse.operators import picking as pk
from storepulse.operators import store_metrics as sm
from storepulse.operators import tiering as tr
from storepulse.sources.tables import Tables, country_list

# An inclusive (first, last) range of days.
DayWindow = tuple[dt.date, dt.date]


def looked_back(window: DayWindow, days: int = 7) -> DayWindow:
    """``window`` with the ``days`` before it, which rolling cuts are taken from."""
    return window[0] - dt.timedelta(days=days), window[1]


def last_days(end: dt.date, days: int = 8) -> DayWindow:
    """The ``days`` days that end with ``end``."""
    return end - dt.timedelta(days=days - 1), end


# ---------------------------------------------------------------- sources


def scoped_scan(
    spark: SparkSession,
    root: str,
    country: str = "ae",
    start: dt.date = dt.date(2026, 4, 24),
    end: dt.date = config.DEFAULT_REPORT_DAY,
) -> DataFrame:
    """Picking rows of one country's stores with ``date`` in ``[start, end]``, plus ``country``.

    The country may be spelled in any accepted way; an unknown country raises
    ``ValueError`` instead of returning an empty result.  The date filter
    reaches the Parquet scan.
    """
    from storepulse.sources.directories import scoped_rows

    t = Tables(spark, root)
    return scoped_rows(t.picking, t.stores, "store", "date", country, start, end)


def live_store_scope(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rows of stores that are live in the directory, as often as they occur."""
    from storepulse.sources.directories import live_store_scope as scope

    t = Tables(spark, root)
    return scope(t.attendance, t.stores, "wh_code")


def store_directory_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the store directory table with one clean row per store code and return it.

    ``target`` defaults to ``store_directory`` under the session's warehouse folder.
    """
    from storepulse.sources.directories import clean_store_directory, replace_table, warehouse_path

    t = Tables(spark, root)
    path = target or warehouse_path(spark, "store_directory")
    return replace_table(spark, clean_store_directory(t.stores), path)


# ---------------------------------------------------------------- staffing


def attendance_store(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return att.attendance_store(t.attendance, t.stores)


def attendance_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Absence gated and tiered per country, day and segment."""
    rows = attendance_store(spark, root, window)
    return tr.gate_and_tier(rows, tr.ATTENDANCE_RULE, ["country", "day", "segment"], ["ds_code"]).select(
        "country", "day", "segment", "ds_code", "absent_pct", "absent_count", "tier"
    )


def dist_attendance(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return att.core_absence_sample(t.attendance, t.stores)


# ---------------------------------------------------------------- picking


def pick_rate_store(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return pk.pick_rate_store(t.picking, t.stores)


def pick_rate_worker(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pk.pick_rate_worker(t.picking, t.stores)


def dist_pick_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return pick_rate_store(spark, root, window).select("country", "day", "ds_code", F.col("iph").alias("value"))


def rolling_pick_cuts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rates = pk.pick_rate_store(t.picking, t.stores)
    return tr.rolling_pick_cuts(rates, country_list(t.stores))


def peer_pick_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Store pick rates tiered against their bucket's rolling cuts; with ``window``, for those report days only.

    The cuts of a report day look back seven days, so the feed is read from
    seven days before the window's first day.
    """
    days = {}
    read = None
    if window is not None:
        first, last = window
        days = {"first_day": first, "last_day": last}
        read = (first - dt.timedelta(days=7), last)
    t = Tables(spark, root, read)
    rates = pk.pick_rate_store(t.picking, t.stores)
    cuts = tr.rolling_pick_cuts(rates, country_list(t.stores), **days)
    return tr.peer_tiers(rates, cuts, qty="outbound_qty", seconds="outbound_time", **days).select(
        "country", "day", "ds_code", "bucket", "iph", "tier"
    )


def worker_pick_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Single pickers' rates tiered against the rolling store cuts of the volume bucket that their own orders fall in."""
    first, last = window or (config.DEFAULT_FIRST_REPORT_DAY, config.DEFAULT_REPORT_DAY)
    days, t = {"first_day": first, "last_day": last}, Tables(spark, root, looked_back((first, last)))
    cuts = tr.rolling_pick_cuts(pk.pick_rate_store(t.picking, t.stores), country_list(t.stores), **days)
    workers = pk.pick_rate_worker(Tables(spark, root, (first, last)).picking, t.stores)
    return tr.peer_tiers(
        workers, cuts, qty="outbound_qty", seconds="outbound_time", min_col="outbound_qty", min_value=tr.WORKER_LEAST_ITEMS,
        grain=("ds_code", "employee_id", "outbound_qty"), **days,
    ).select("country", "day", "ds_code", "employee_id", "bucket", "outbound_qty", "iph", "tier")


def pick_rate_percentiles(spark: SparkSession, root: str) -> DataFrame:
    ps = [5, 10, 20, 50, 75, 90, 95, 99]
    return tr.exact_percentiles(pick_rate_store(spark, root), ["country"], "iph", ps)


def approx_pick_rate_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of picker-day rates per country and day, from a mergeable sketch."""
    rows = pick_rate_worker(spark, root)
    agg = rows.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("iph", [0.5, 0.95], accuracy).alias("q")
    )
    return agg.select("country", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# ---------------------------------------------------------------- skips


def skip_rate_store(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.skip_rate_store(t.skips, t.picking, t.stores)


def skips_by_picker(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.skips_by_picker(t.skips, t.stores)


def skip_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return tr.gate_and_tier(skip_rate_store(spark, root, window), tr.SKIP_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "skip_pct", "skips", "tier"
    )


def picker_skip_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    rows = skips_by_picker(spark, root, window)
    return tr.gate_and_tier(rows, tr.PICKER_SKIP_RULE, ["country", "day"], ["ds_code", "picker"]).select(
        "country", "day", "ds_code", "picker", "skips", "tier"
    )


def contribution_share(spark: SparkSession, root: str) -> DataFrame:
    rows = skip_rate_store(spark, root)
    return tr.contribution_share(rows, "skips", ["country", "day"]).select(
        "country", "day", "ds_code", "skips", "share_pct"
    )


def dist_skip_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return skip_rate_store(spark, root, window).select(
        "country", "day", "ds_code", pct("skips", "picked", 4).alias("value")
    )


# ---------------------------------------------------------------- complaints


def defect_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.defect_rate(t.complaints, t.picking)


def defect_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return tr.gate_and_tier(defect_rate(spark, root, window), tr.DEFECT_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "defect_rate_pct", "def_orders", "tier"
    )


def dist_defect_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return defect_rate(spark, root, window).select(
        "country", "day", "ds_code", pct("def_orders", "orders", 4).alias("value")
    )


# ---------------------------------------------------------------- expiry and sales


def store_sales(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.store_sales(t.site_sales, t.stores)


def latest_expiry_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return sm.latest_expiry_snapshot(Tables(spark, root).expiry_log)


def fefo_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.fefo_rate(sm.latest_expiry_snapshot(t.expiry_log), sm.store_sales(t.site_sales, t.stores))


def fefo_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return tr.gate_and_tier(fefo_rate(spark, root, window), tr.FEFO_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "fefo_pct_orders", "skus_breached", "tier"
    )


def dist_fefo_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    rates = sm.fefo_rate(
        sm.latest_expiry_snapshot(t.expiry_log), sm.store_sales(t.site_sales, t.stores), exclude_categories=False
    )
    return rates.select("country", "day", "ds_code", pct("skus_breached", "orders", 4).alias("value"))


# ---------------------------------------------------------------- costs and stock counts


def latest_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    return sm.latest_unit_cost(Tables(spark, root).unit_costs)


def stock_variance_value(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sm.stock_variance_value(t.stock_counts, t.unit_costs).select(
        "country", "day", "ds_code", "expected_qty", "net_variance_qty", "missing_qty", "missing_value"
    )


def missing_inventory(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return sm.missing_inventory(
        sm.stock_variance_value(t.stock_counts, t.unit_costs), sm.store_sales(t.site_sales, t.stores)
    )


def missing_inventory_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    rows = missing_inventory(spark, root, window)
    return tr.gate_and_tier(rows, tr.MISSING_INVENTORY_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "missing_value_pct", "tier"
    )


def dist_missing_inventory(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    variance = sm.stock_variance_value(t.stock_counts, t.unit_costs)
    sales = sm.store_sales(t.site_sales, t.stores).where(F.col("gmv") > 0)
    value = ratio_half_up("missing_value_exact", "gmv", 4, num_scale=4, den_scale=4)
    return (
        variance.join(sales, ["country", "day", "ds_code"])
        .select("country", "day", "ds_code", value.alias("value"))
        .where(F.col("value") > 0)
    )


# ---------------------------------------------------------------- putaway backlog


def putaway_sla_breach(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return sm.putaway_sla_breach(Tables(spark, root, window).backlog)


def putaway_breach_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    rows = putaway_sla_breach(spark, root, window)
    return tr.gate_and_tier(
        rows, tr.PUTAWAY_BREACH_RULE, ["country", "day"], ["ds_code", "storage_class"]
    ).select("country", "day", "ds_code", "storage_class", "breach_qty", "tier")


def backlog_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    return sm.backlog_age_buckets(Tables(spark, root).backlog)


def dist_putaway_breach(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Positive breach quantities per store and class, summed over ``window``: by default the eight days up to the report day."""
    rows = putaway_sla_breach(spark, root, window or last_days(config.DEFAULT_REPORT_DAY)).where("breach_qty > 0")
    return rows.groupBy("country", "ds_code", "storage_class").agg(F.sum("breach_qty").cast("long").alias("value"))


# ---------------------------------------------------------------- audits


def audit_scores(spark: SparkSession, root: str) -> DataFrame:
    return sm.audit_scores(Tables(spark, root).audits)


def audit_tiers(spark: SparkSession, root: str) -> DataFrame:
    return tr.audit_tiers(audit_scores(spark, root)).select(
        "country", "ds_code", "audit_date", "score1", "fails_in_4w", "tier"
    )


def dist_audit_score(spark: SparkSession, root: str) -> DataFrame:
    return sm.newest_audit_day_scores(Tables(spark, root).audits)



# ---------------------------------------------------------------- stock-count jobs


def stocktake_adherence(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Per store and day with five jobs or more: job and line completion and the adherence gap."""
    from storepulse.operators import inventory as inv

    return inv.stocktake_adherence(Tables(spark, root, window).stock_counts)


def stocktake_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """The stores that left the largest shares of their stock-count jobs unfinished, tiered per country and day."""
    rows = stocktake_adherence(spark, root, window)
    return tr.gate_and_tier(rows, tr.STOCKTAKE_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "jobs_created", "jobs_completed", F.col("job_completion_pct").alias("jobs_adherence_pct"), "adherence_gap_pct", "tier"
    )


def dist_stocktake_gap(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Calibration sample: the adherence gap of every store-day with five jobs or more."""
    return stocktake_adherence(spark, root, window).select("country", "day", "ds_code", F.col("adherence_gap_pct").alias("value"))


def daily_store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per store and day with attendance: staffing, picking, inbound, stock counts and defects side by side."""
    from storepulse.operators.scorecard import daily_store_scorecard as card

    t = Tables(spark, root)
    return card(t.attendance, t.stores, t.picking, t.stock_counts, t.complaints, pk.putaway_sessions(t.putaway, t.stores))
