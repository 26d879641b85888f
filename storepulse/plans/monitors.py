"""The monitors: what each one measures, how it grades, and which days its views show.

A monitor measures and grades all days of a range in one plan, so a single
night and a backfill of months take the same steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import picking as pk
from storepulse.operators import store_metrics as sm
from storepulse.operators import tiering as tr
from storepulse.plans import feed_jobs as FJ
from storepulse.plans import store_jobs as J
from storepulse.sources.tables import Tables, country_list

Measure = Callable[[SparkSession, str, dt.date, dt.date], DataFrame]
Grade = Callable[[DataFrame, DataFrame, dt.date, dt.date], DataFrame]


@dataclass(frozen=True)
class Monitor:
    """One monitor of stores or staff.

    ``measure`` gives its metric rows for an inclusive range of days, and
    ``grade`` (metric rows, countries, first and last day) those that breach,
    with their ``tier``.  Both carry ``country``, ``day`` and ``ds_code``.

    A report day shows the days that lie ``offsets`` before it.  ``view`` names
    the column that tells a monitor's views apart, or is None where it has one
    only.  Views that show two days are named ``..._today`` and
    ``..._yesterday``.  ``entity`` is a further part of the alert's key.
    """

    agent: str
    metric: str
    measure: Measure
    grade: Grade
    offsets: tuple[int, ...]
    view: str | None = None
    entity: str | None = None
    key_has_view: bool = True


def _job(job: Callable[..., DataFrame], view: str | None = None) -> Measure:
    def measure(spark, root, first, last):
        rows = job(spark, root, (first, last))
        return rows if view is None else rows.withColumn("view", F.lit(view))

    return measure


def _rule(rule: tr.TierRule, *tie: str, group: Sequence[str] = ("country", "day")) -> Grade:
    return lambda rows, countries, first, last: tr.gate_and_tier(rows, rule, list(group), list(tie))


def _rates(by_store: DataFrame, by_worker: DataFrame, worker: str, qty: str, seconds: str, jobs: str = "jobs") -> DataFrame:
    """Store rates and worker rates in one table; ``worker`` is NULL for a store's."""
    common = ["country", "day", "ds_code", F.col(qty).alias("qty"), F.col(seconds).alias("seconds"), "opd", "iph"]
    stores = by_store.select(*common, F.col(jobs).alias("jobs"), F.lit(None).cast("string").alias("worker"), F.lit("store").alias("view"))
    workers = by_worker.select(*common, F.lit(None).cast("long").alias("jobs"), F.col(worker).cast("string").alias("worker"), F.lit("worker").alias("view"))
    return stores.unionByName(workers)


def _pick_rates(spark, root, first, last):
    """The range's rates, and the store rates of the week before it, which its cuts are taken from."""
    t = Tables(spark, root, J.looked_back((first, last)))
    workers = pk.pick_rate_worker(Tables(spark, root, (first, last)).picking, t.stores)
    return _rates(pk.pick_rate_store(t.picking, t.stores), workers, "employee_id", "outbound_qty", "outbound_time")


def _putaway_rates(spark, root, first, last):
    volume = F.lit(None).cast("long")
    stores = FJ.putaway_rate_store(spark, root, J.looked_back((first, last))).withColumn("opd", volume)
    workers = FJ.putaway_rate_worker(spark, root, (first, last)).withColumn("opd", volume)
    return _rates(stores, workers, "id_user", "inbound_qty", "inbound_time")


def _peers(rows, countries, first, last):
    stores, workers = rows.where("view = 'store'"), rows.where("view = 'worker'")
    days = {"first_day": first, "last_day": last}
    cuts = tr.rolling_pick_cuts(stores, countries, **days)
    common = {"qty": "qty", "seconds": "seconds", "grain": ("ds_code", "worker", "view"), **days}
    return tr.peer_tiers(stores, cuts, **common).unionByName(
        tr.peer_tiers(workers, cuts, min_col="qty", min_value=tr.WORKER_LEAST_ITEMS, **common)
    )


def _vendors(spark, root, first, last):
    rows = FJ.attendance_vendor(spark, root, (first, last)).withColumn("ds_code", F.lit(None).cast("string"))
    # A vendor may work in several countries, and a short code may belong to several vendors.
    return rows.withColumn("vendor", F.concat_ws("|", "vendor_shortcode", "country", "id_vendor")).withColumn("view", F.lit("vendor"))


def _audits(spark, root, first, last):
    return sm.audit_scores_by_day(Tables(spark, root).audits, first, last)


MONITORS: tuple[Monitor, ...] = (
    Monitor("attendance", "absent_pct", lambda *at: _job(J.attendance_store)(*at).withColumnRenamed("segment", "view"),
            _rule(tr.ATTENDANCE_RULE, "ds_code", group=("country", "day", "view")), (0, 1), "view"),
    Monitor("attendance", "absent_pct", _vendors, _rule(tr.ATTENDANCE_RULE, "id_vendor"), (0, 1), "view", "vendor"),
    Monitor("pick_rate", "iph", _pick_rates, _peers, (0, 1), "view", "worker"),
    Monitor("putaway_rate", "iph", _putaway_rates, _peers, (0, 1), "view", "worker"),
    Monitor("skips", "skip_pct", _job(J.skip_rate_store, "store"), _rule(tr.SKIP_RULE, "ds_code"), (1,), "view"),
    Monitor("skips", "skips", _job(J.skips_by_picker, "picker"), _rule(tr.PICKER_SKIP_RULE, "ds_code", "picker"), (1,), "view", "picker"),
    Monitor("defects", "defect_rate_pct", _job(J.defect_rate), _rule(tr.DEFECT_RULE, "ds_code"), (1,)),
    Monitor("fefo", "fefo_pct_orders", _job(J.fefo_rate), _rule(tr.FEFO_RULE, "ds_code"), (1,)),
    Monitor("adjustments", "adj_pct", _job(FJ.adjustment_rate), _rule(tr.ADJUSTMENT_RULE, "ds_code"), (0,)),
    Monitor("putaway_delay", "breach_qty", _job(J.putaway_sla_breach), _rule(tr.PUTAWAY_BREACH_RULE, "ds_code", "storage_class"), (0,),
            entity="storage_class", key_has_view=False),
    Monitor("missing_inventory", "missing_value_pct", _job(J.missing_inventory), _rule(tr.MISSING_INVENTORY_RULE, "ds_code"), (1,)),
    Monitor("stocktake", "adherence_gap_pct", _job(J.stocktake_adherence), _rule(tr.STOCKTAKE_RULE, "ds_code"), (0,)),
    Monitor("audit", "score1", _audits, lambda rows, countries, first, last: tr.audit_tiers(rows), (1,)),
)


def shown(rows: DataFrame, monitor: Monitor, report_days: Sequence[dt.date]) -> DataFrame:
    """``rows`` once for each report day that shows their day, with ``report_day`` and the view's name ``sub_tab``."""
    suffixes = ("_today", "_yesterday") if len(monitor.offsets) > 1 else ("",)
    pairs = [(day, day - dt.timedelta(days=o), suffix) for day in report_days for o, suffix in zip(monitor.offsets, suffixes)]
    days = rows.sparkSession.createDataFrame(pairs, "report_day date, day date, suffix string")
    name = F.lit(None).cast("string") if monitor.view is None else F.concat(monitor.view, "suffix")
    return rows.join(F.broadcast(days), "day").withColumn("sub_tab", name).drop("suffix")


def row_key(monitor: Monitor) -> Column:
    """Monitor, view (``main`` when unnamed) and grain joined by ``|``; the putaway backlog's key has no view."""
    parts = [F.lit(monitor.agent)]
    if monitor.key_has_view:
        parts.append(F.coalesce(F.col("sub_tab"), F.lit("main")))
    parts.append(F.coalesce(F.col("ds_code"), F.lit("")))
    if monitor.entity:
        # A store's own rate has no worker, so its key ends with the store.
        parts.append(F.col(monitor.entity).cast("string") if monitor.entity == "worker" else F.coalesce(F.col(monitor.entity).cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def alert_records(tiered: DataFrame, monitor: Monitor, names: DataFrame) -> DataFrame:
    """The alert envelope for one monitor's graded rows: key, tier, metric and the whole row as JSON."""
    rows = tiered if "ds_name" in tiered.columns else tiered.join(names, "ds_code", "left")
    payload = [F.col(c) for c in rows.columns if c not in ("sub_tab", "view", "report_day")]
    return rows.select(
        "report_day",
        "country",
        F.lit(monitor.agent).alias("agent"),
        "sub_tab",
        "ds_code",
        (F.col("vendor_shortcode") if "vendor_shortcode" in rows.columns else F.lit(None).cast("string")).alias("vendor_shortcode"),
        row_key(monitor).alias("row_key"),
        F.col("tier").cast("int").alias("tier"),
        F.lit(monitor.metric).alias("metric_name"),
        F.col(monitor.metric).cast("double").alias("metric_value"),
        F.lit(None).cast("double").alias("contribution_pct"),
        F.to_json(F.struct(*payload)).alias("payload_json"),
    )


def countries_of(spark: SparkSession, root: str) -> DataFrame:
    return country_list(Tables(spark, root).stores)
