"""Jobs over putaway sessions, the stock book, the staffing export, order timelines and user actions,
and the check that all feeds report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators import alerts as al
from storepulse.operators import attendance as att
from storepulse.operators import feed_gaps as gaps
from storepulse.operators import inventory as inv
from storepulse.operators import kpis as K
from storepulse.operators import picking as pk
from storepulse.operators import tiering as tr
from storepulse.plans.store_jobs import DayWindow, looked_back
from storepulse.sources import directories
from storepulse.sources.tables import Tables, bounded_broadcast, country_list, store_countries


def country_union(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Putaway sessions of every country, from the countries' own feed and the shared regional feed."""
    t = Tables(spark, root, window)
    return pk.putaway_sessions(t.putaway, t.stores)


def putaway_rate_store(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return pk.putaway_rate_store(country_union(spark, root, window))


def putaway_rate_worker(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return pk.putaway_rate_worker(country_union(spark, root, window))


def putaway_rate_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Stores' and workers' putaway rates graded by their country's store rates of the week before each day."""
    first, last = window or (config.DEFAULT_FIRST_REPORT_DAY, config.DEFAULT_REPORT_DAY)
    read = looked_back((first, last))

    def all_in_one_bucket(rates: DataFrame) -> DataFrame:
        # Putaway has no order volume to compare stores by.
        return rates.withColumn("opd", F.lit(None).cast("long"))

    stores, days = all_in_one_bucket(putaway_rate_store(spark, root, read)), {"first_day": first, "last_day": last}
    workers = all_in_one_bucket(putaway_rate_worker(spark, root, (first, last)))
    cuts = tr.rolling_pick_cuts(stores, country_list(Tables(spark, root).stores), **days)
    common = {"qty": "inbound_qty", "seconds": "inbound_time", **days}
    by_store = tr.peer_tiers(stores, cuts, **common).withColumn("view", F.lit("store")).withColumn("entity", F.col("ds_code"))
    by_worker = tr.peer_tiers(workers, cuts, min_col="inbound_qty", min_value=tr.WORKER_LEAST_ITEMS, grain=("ds_code", "id_user"), **common)
    by_worker = by_worker.withColumn("view", F.lit("worker")).withColumn("entity", F.concat_ws("|", "ds_code", "id_user"))
    result = ["country", "day", "view", "entity", "ds_code", "iph", "tier"]
    return by_store.select(result).unionByName(by_worker.select(result))


def dist_putaway_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Calibration sample: unrounded store-day putaway items per hour."""
    return putaway_rate_store(spark, root, window).select("country", "day", "ds_code", F.col("iph").alias("value"))


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inv.inventory_valuation(t.stock_book, t.unit_costs)


def _stock_book(spark: SparkSession, root: str, window: DayWindow | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stock book with the adjustments of ``window``, the valuation of today's stock, and the stores' countries."""
    t = Tables(spark, root)
    book = t.stock_book
    if window is not None:
        book = book.where((F.col("record") == "stock") | F.col("put_date").between(*map(F.lit, window)))
    return book, inventory_valuation(spark, root), store_countries(t.stores)


def adjustment_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return inv.adjustment_rate(*_stock_book(spark, root, window))


def adjustment_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    rows = adjustment_rate(spark, root, window)
    return tr.gate_and_tier(rows, tr.ADJUSTMENT_RULE, ["country", "day"], ["ds_code"]).select(
        "country", "day", "ds_code", "adj_pct", "adj_value", "tier"
    )


def dist_adjustment_rate(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    return inv.adjustment_sample(*_stock_book(spark, root, window))


def vendor_directory_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per vendor of the staffing export, the network's own staff flagged out of scope."""
    return directories.vendor_directory_load(Tables(spark, root).staffing_export)


def attendance_vendor(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    t = Tables(spark, root, window)
    return att.attendance_vendor(t.attendance, t.stores, t.staffing_export)


def vendor_absence_tiers(spark: SparkSession, root: str, window: DayWindow | None = None) -> DataFrame:
    """Staffing vendors gated and tiered by absence per country and day."""
    rows = attendance_vendor(spark, root, window)
    return tr.gate_and_tier(rows, tr.ATTENDANCE_RULE, ["country", "day"], ["id_vendor"]).select(
        "country", "day", "id_vendor", "stores_affected", "rostered", "present", "absent_count", "absent_pct", "tier"
    )


def vendor_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per country: temp staff attributed to a staffing vendor by name, by id prefix, or not at all."""
    t = Tables(spark, root)
    return att.vendor_match_rate(t.attendance, t.stores, t.staffing_export)


def kpi_fulfilment_p95(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    return K.kpi_fulfilment_p95(Tables(spark, root).order_timeline, exact=exact)


def kpi_delivery_p95(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    return K.kpi_delivery_p95(Tables(spark, root).order_timeline, exact=exact)


def alert_status(spark: SparkSession, root: str, actions: DataFrame) -> DataFrame:
    return al.alert_status(Tables(spark, root).alert_ledger, actions)


def action_history(spark: SparkSession, root: str, actions: DataFrame, n: int = 20) -> DataFrame:
    return al.action_history(actions, n)


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a live store sent nothing, in each daily feed."""
    t = Tables(spark, root)
    live = directories.live_store_scope(t.stores, t.stores, "partner_wh_code")
    sites = live.where(F.col("wh_code").isNotNull()).select(F.col("partner_wh_code").alias("ds_code"), F.col("wh_code").alias("site")).distinct()
    sessions = country_union(spark, root)
    own = {
        "attendance": t.attendance.select(F.col("wh_code").alias("ds_code"), F.col("created_date").alias("day")),
        "picking": t.picking.select(F.col("store").alias("ds_code"), F.col("date").alias("day")),
        "putaway": sessions.select("ds_code", "day"),
        "expiry_log": t.expiry_log.select("ds_code", F.col("date_").alias("day")),
        "backlog": t.backlog.select("ds_code", F.col("date").alias("day")),
        "stock_counts": t.stock_counts.select(F.col("partner_warehouse_code").alias("ds_code"), F.col("created_date").alias("day")),
    }
    sales = t.site_sales.select(F.col("wh_code").alias("site"), F.col("created_date_uae").alias("day")).distinct()
    # Sites of no store stay, as their days belong to the feed's span.
    days = sales.join(bounded_broadcast(sites), "site", "left").select(F.lit("site_sales").alias("feed"), "ds_code", "day")
    expected = sites.select(F.lit("site_sales").alias("feed"), "ds_code")
    stores = live.select(F.col("partner_wh_code").alias("ds_code")).distinct()
    for feed, rows in own.items():
        days = days.unionByName(rows.select(F.lit(feed).alias("feed"), "ds_code", "day"))
        expected = expected.unionByName(stores.select(F.lit(feed).alias("feed"), "ds_code"))
    return gaps.feed_gaps(days, expected)
