"""Threshold calibration: each monitor's recent metric distribution beside its current cuts.

Every monitor contributes a sample of (country, day, store, value) rows; the
samples are unioned and summarised with the exact nearest-rank percentiles of
``tiering.exact_percentiles`` in one pass keyed by monitor.  A sample that
fails, while planned or while run, yields an error row and leaves the others
intact.  Suggested tier cuts are p50 / p75 / p90 for monitors where
a higher value is worse; the rate and audit monitors keep their own rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators import tiering as tr
from storepulse.plans import feed_jobs as FJ
from storepulse.plans import store_jobs as J
from storepulse.plans.branches import run_branches
from storepulse.sources.directories import warehouse_path

PERCENTILES = (5, 10, 20, 50, 75, 90, 95, 99)

# Current tier-1/2/3 cuts of each monitor with a fixed rule.
FIXED_CUTS = {
    "attendance": tr.ATTENDANCE_RULE.cuts,
    "skips": tr.SKIP_RULE.cuts,
    "defects": tr.DEFECT_RULE.cuts,
    "fefo": tr.FEFO_RULE.cuts,
    "adjustments": tr.ADJUSTMENT_RULE.cuts,
    "putaway_delay": tr.PUTAWAY_BREACH_RULE.cuts,
    "missing_inventory": tr.MISSING_INVENTORY_RULE.cuts,
    "stocktake": tr.STOCKTAKE_RULE.cuts,
}
# Monitors graded by their own rules: rolling peer cuts for the rates, score bands for audits.
OWN_RULES = {
    "pick_rate": "rolling peer cuts p10/p20/p50 per volume bucket",
    "putaway_rate": "rolling peer cuts p10/p20/p50 per volume bucket",
    "audit": "score below 0.95/0.90/0.85 or 1/2/3 failing weeks",
}


Samples = dict[str, Callable[[], DataFrame]]


def default_samples(spark: SparkSession, root: str, window: J.DayWindow | None = None) -> Samples:
    """Sample builders per monitor: of the days in ``window``, which are all that is read of the daily feeds, or of every day.

    The audit sample is each country's newest audit date in either case, and
    the putaway backlog is summed over eight days where no window is given.
    """
    jobs = {
        "attendance": J.dist_attendance,
        "pick_rate": J.dist_pick_rate,
        "skips": J.dist_skip_rate,
        "defects": J.dist_defect_rate,
        "fefo": J.dist_fefo_rate,
        "putaway_delay": J.dist_putaway_breach,
        "missing_inventory": J.dist_missing_inventory,
        "stocktake": J.dist_stocktake_gap,
        "putaway_rate": FJ.dist_putaway_rate,
        "adjustments": FJ.dist_adjustment_rate,
    }
    return {monitor: lambda job=job: job(spark, root, window) for monitor, job in jobs.items()} | {"audit": lambda: J.dist_audit_score(spark, root)}


def calibration_report(spark: SparkSession, samples: Samples) -> DataFrame:
    """Per monitor: sample size, eight exact percentiles, current and suggested cuts, or an error."""

    def sample(build: Callable[[], DataFrame]) -> DataFrame:
        return build().select(F.col("value").cast("double").alias("value"))

    outcomes = run_branches({monitor: lambda build=build: sample(build) for monitor, build in samples.items()})
    errors = [(monitor, x.error) for monitor, x in outcomes.items() if x.error]
    union = spark.createDataFrame([], "monitor string, value double")
    for monitor, x in outcomes.items():
        if x.rows is not None:
            union = union.unionByName(x.rows.withColumn("monitor", F.lit(monitor)))
    stats = tr.exact_percentiles(union, ["monitor"], "value", PERCENTILES)

    rules = [
        (m, *[float(c) if c is not None else None for c in cuts], None) for m, cuts in FIXED_CUTS.items()
    ] + [(m, None, None, None, text) for m, text in OWN_RULES.items()]
    rule_df = spark.createDataFrame(rules, "monitor string, cut_t1 double, cut_t2 double, cut_t3 double, own_rule string")
    monitors = spark.createDataFrame([(m,) for m in samples], "monitor string")
    report = monitors.join(stats, "monitor", "left").join(rule_df, "monitor", "left")
    if errors:
        report = report.join(spark.createDataFrame(errors, "monitor string, error string"), "monitor", "left")
    else:
        report = report.withColumn("error", F.lit(None).cast("string"))
    fixed = F.col("own_rule").isNull()
    return report.select(
        "monitor",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[F.col(f"p{p}") for p in PERCENTILES],
        "cut_t1", "cut_t2", "cut_t3",
        F.when(fixed, F.col("p50")).alias("suggested_t1"),
        F.when(fixed, F.col("p75")).alias("suggested_t2"),
        F.when(fixed, F.col("p90")).alias("suggested_t3"),
        "own_rule",
        "error",
    )


def calibration_of_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Calibration over every day of every sample."""
    return calibration_report(spark, default_samples(spark, root))


def threshold_calibration(
    spark: SparkSession,
    root: str,
    end: dt.date = config.DEFAULT_REPORT_DAY,
    days: int = 8,
    target: str | None = None,
) -> DataFrame:
    """The eight-day calibration report ending ``end``, written as a table and returned as written."""
    report = calibration_report(spark, default_samples(spark, root, J.last_days(end, days))).withColumn("window_end", F.lit(end))
    path = target or warehouse_path(spark, "calibration_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
