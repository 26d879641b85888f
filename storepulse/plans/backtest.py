"""What new tier cuts would change: alerts per monitor and tier under the current cuts and under suggested ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators import tiering as tr
from storepulse.plans import feed_jobs as FJ
from storepulse.plans import store_jobs as J
from storepulse.plans.branches import stored
from storepulse.plans.sweep import own_table


@dataclass(frozen=True)
class Graded:
    """A monitor with fixed cuts: its metric rows for a range of days, its rule, and which rows its percentiles are taken from."""

    job: Callable[..., DataFrame]
    rule: tr.TierRule
    tie: str = "ds_code"
    rows: str = "true"
    sample: str = "true"


GRADED = {
    "attendance": Graded(J.attendance_store, tr.ATTENDANCE_RULE, rows="segment = 'core'"),
    "skips": Graded(J.skip_rate_store, tr.SKIP_RULE),
    "defects": Graded(J.defect_rate, tr.DEFECT_RULE),
    "fefo": Graded(J.fefo_rate, tr.FEFO_RULE),
    "adjustments": Graded(FJ.adjustment_rate, tr.ADJUSTMENT_RULE),
    "putaway_delay": Graded(J.putaway_sla_breach, tr.PUTAWAY_BREACH_RULE, tie="ds_code,storage_class", sample="metric > 0"),
    "missing_inventory": Graded(J.missing_inventory, tr.MISSING_INVENTORY_RULE),
    "stocktake": Graded(J.stocktake_adherence, tr.STOCKTAKE_RULE),
}


def threshold_backtest(spark: SparkSession, root: str, end: dt.date = config.DEFAULT_REPORT_DAY, days: int = 8, target: str | None = None) -> DataFrame:
    """Alerts per monitor, country and tier over the ``days`` ending ``end``, under the current cuts and the suggested ones.

    Suggested cuts are the country's 50th, 75th and 90th percentile of the
    metric over these days; the lowest of them is the floor.  Count tests and
    the limit to the worst stores stay as they are.  Written as a report.
    """
    window = (end - dt.timedelta(days=days - 1), end)
    parts = []
    for name, m in GRADED.items():
        tie = [F.col(c).alias(f"tie{i}") for i, c in enumerate(m.tie.split(","))] + ([] if "," in m.tie else [F.lit("").alias("tie1")])
        count = F.col(m.rule.count_col).cast("double") if m.rule.count_col else F.lit(None).cast("double")
        rows = m.job(spark, root, window).where(m.rows)
        parts.append(rows.select(F.lit(name).alias("monitor"), "country", "day", *tie, F.col(m.rule.metric).cast("double").alias("metric"), count.alias("count")))
    rows = stored(reduce(DataFrame.unionByName, parts), "backtest-rows").where("metric is not null")

    keys = ["monitor", "country"]
    sampled = reduce(lambda a, b: a | b, [(F.col("monitor") == name) & F.expr(m.sample) for name, m in GRADED.items()])
    # One row for each monitor and country.
    suggested = stored(tr.exact_percentiles(rows.where(sampled), keys, "metric", [50, 75, 90], names=["cut1", "cut2", "cut3"]), "suggested-cuts").drop("n")
    results = []
    for name, m in GRADED.items():
        own = rows.where(F.col("monitor") == name)
        base = replace(m.rule, metric="metric", count_col="count" if m.rule.count_col else None)
        fixed = suggested.where(F.col("monitor") == name).select(*keys, *[F.lit(float(x)).alias(f"cut{k}") for k, x in enumerate(m.rule.cuts, 1)])
        new = replace(base, cuts=tuple(F.col(f"cut{k}") for k in (1, 2, 3)), floor=F.col("cut1"))
        for cuts, rule, table in (("current", base, fixed), ("suggested", new, suggested.where(F.col("monitor") == name))):
            tiers = tr.gate_and_tier(own.join(F.broadcast(table), keys), rule, ["country", "day"], ["tie0", "tie1"])
            counts = tiers.groupBy(*keys).agg(*[F.count_if(F.col("tier") == k).alias(f"tier{k}") for k in (1, 2, 3)])
            results.append(
                table.join(counts, keys, "left").select(
                    *keys, F.lit(cuts).alias("cuts"), "cut1", "cut2", "cut3", *[F.coalesce(f"tier{k}", F.lit(0)).cast("long").alias(f"tier{k}") for k in (1, 2, 3)]
                )
            )
    report = reduce(DataFrame.unionByName, results)
    path = target or own_table(spark, root, "threshold_backtest")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)
