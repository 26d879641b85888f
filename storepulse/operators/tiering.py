"""Gates, severity tiers and thresholds.

A rule is frozen configuration that turns into ``Column`` expressions.  Every
gate and tier works per group (normally country and day, plus a segment or
view), with a full tie-break so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import pct, rate_per_hour_rounded
from storepulse.operators.picking import volume_bucket
from storepulse.sources.tables import bounded_broadcast


@dataclass(frozen=True)
class TierRule:
    """Thresholds of one monitor view.

    ``cuts`` and ``count_cuts`` read tier 1, 2, 3; ``None`` leaves a test out.
    A tier matches when ``metric >= cut`` combined by ``combine`` ("or" or
    "and") with ``count >= count_cut``; two unset cuts never match, and a
    NULL count fails its test.  ``count_min`` drops rows whose count (NULL as 0)
    is below it; ``floor`` drops metrics below it; ``worst_n`` keeps only the
    highest metrics per group.
    """

    metric: str
    cuts: tuple[float | None, float | None, float | None]
    floor: float | None = None
    count_col: str | None = None
    count_min: float | None = None
    count_cuts: tuple[float | None, float | None, float | None] = (None, None, None)
    combine: str = "or"
    worst_n: int | None = 5
    share_min: float | None = None
    share_col: str | None = None


@dataclass(frozen=True)
class MonitorView:
    """One gated view of a monitor: its rule, grouping, tie-break and alert grain."""

    monitor: str
    view: str | None
    rule: TierRule
    grain: tuple[str, ...] = ("ds_code",)
    group: tuple[str, ...] = ("country", "day")
    day_offset: int = 0
    extra: dict = field(default_factory=dict)


def tier_test(rule: TierRule, k: int) -> Column:
    """The tier-``k`` test (1-based) of ``rule``, never NULL."""
    cut = rule.cuts[k - 1]
    ccut = rule.count_cuts[k - 1]
    m = F.col(rule.metric)
    tests = []
    if cut is not None:
        tests.append(m >= F.lit(cut))
    if ccut is not None and rule.count_col is not None:
        tests.append(F.col(rule.count_col) >= F.lit(ccut))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = (out | t) if rule.combine == "or" else (out & t)
    return F.coalesce(out, F.lit(False))


def tier_column(rule: TierRule) -> Column:
    """First matching tier of 3, 2, 1, else NULL."""
    return (
        F.when(tier_test(rule, 3), F.lit(3))
        .when(tier_test(rule, 2), F.lit(2))
        .when(tier_test(rule, 1), F.lit(1))
        .cast("int")
    )


def floor_gate(df: DataFrame, rule: TierRule) -> DataFrame:
    """Drop a NULL metric, a count below the minimum (NULL as 0) and a metric below the floor, unless it meets the tier-1 test."""
    out = df.where(F.col(rule.metric).isNotNull())
    if rule.count_min is not None and rule.count_col is not None:
        out = out.where(F.coalesce(F.col(rule.count_col), F.lit(0)) >= F.lit(rule.count_min))
    if rule.floor is not None:
        out = out.where((F.col(rule.metric) >= F.lit(rule.floor)) | tier_test(rule, 1))
    return out


def significance_gate(df: DataFrame, rule: TierRule, group: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """Keep the ``worst_n`` highest metrics per group (ties to the smaller ``tie`` keys), plus any row whose share is large.

    Without a share test Catalyst turns the rank filter into a per-group limit
    before the shuffle-side sort.
    """
    if rule.worst_n is None:
        return df
    order = [F.col(rule.metric).desc()] + [F.col(c).asc_nulls_last() for c in tie]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    keep = F.col("_rank") <= rule.worst_n
    if rule.share_min is not None and rule.share_col is not None:
        keep = keep | F.coalesce(F.col(rule.share_col) >= F.lit(rule.share_min), F.lit(False))
    return df.withColumn("_rank", rank).where(keep).drop("_rank")


def threshold_tiers(df: DataFrame, rule: TierRule) -> DataFrame:
    """Assign the tier and drop rows that match none."""
    return df.withColumn("tier", tier_column(rule)).where(F.col("tier").isNotNull())


def gate_and_tier(df: DataFrame, rule: TierRule, group: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """Floor gate, then worst-N, then tiers."""
    return threshold_tiers(significance_gate(floor_gate(df, rule), rule, group, tie), rule)


# Default rules of the store and staff monitors.
ATTENDANCE_RULE = TierRule(
    metric="absent_pct", floor=3, cuts=(3, 5, 8), count_col="absent_count", count_cuts=(None, 5, 10), worst_n=200
)
SKIP_RULE = TierRule(metric="skip_pct", floor=0.10, cuts=(0.10, 0.15, 0.20), count_col="skips", count_min=2)
PICKER_SKIP_RULE = TierRule(metric="skips", floor=3, cuts=(3, 10, 20), worst_n=10)
DEFECT_RULE = TierRule(
    metric="defect_rate_pct", floor=0.50, cuts=(0.50, 0.60, 0.80), count_col="def_orders", count_min=3
)
FEFO_RULE = TierRule(
    metric="fefo_pct_orders", floor=0.30, cuts=(0.30, 0.50, 1.00), count_col="skus_breached", count_min=3
)
ADJUSTMENT_RULE = TierRule(
    metric="adj_pct", floor=0.10, cuts=(0.10, 0.25, 0.50), count_col="adj_value",
    count_cuts=(500, 1000, 2000), combine="and",
)
PUTAWAY_BREACH_RULE = TierRule(metric="breach_qty", floor=10, cuts=(10, 25, 50), worst_n=10)
MISSING_INVENTORY_RULE = TierRule(metric="missing_value_pct", floor=0.10, cuts=(0.10, 0.20, 0.30))
STOCKTAKE_RULE = TierRule(
    metric="adherence_gap_pct", floor=15, cuts=(15, 30, 50), count_col="jobs_created", count_min=5
)
#: Workers are compared with the peer cuts from so many items a day.
WORKER_LEAST_ITEMS = 50


# ---------------------------------------------------------------- percentiles


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ps: Sequence[int],
    *,
    names: Sequence[str] | None = None,
    bins: int = 64,
    rank: str = "index",
) -> DataFrame:
    """Per group: n and the sorted value at zero-based index ``round_half_even(p/100 * (n-1))``, no interpolation.

    With ``rank="nearest"`` the value is instead the one at 1-based rank
    ``ceil(p/100 * n)`` (the nearest-rank percentile), computed in integers.

    Exact at any group size without ranking a whole group in one task:

    1. equal values collapse to (value, count) first;
    2. a mergeable quantile sketch per group gives ``bins - 1`` cut values, and
       each distinct value falls into the bin of the cuts at or below it;
    3. per group, a running count over its (at most ``bins``) bins gives each
       bin's offset; the running count of values inside a bin plus the offset
       is the value's global cumulative count;
    4. the percentile is the smallest value whose cumulative count exceeds
       the index.

    The sketch only balances the bins, so the result is exact whatever its
    accuracy.  Windows are partitioned by group and bin, and a bin holds about
    ``1/bins`` of a group's distinct values.  The per-group cuts (one row per
    group) are left to adaptive execution, which broadcasts them once their
    measured size is small and otherwise splits skewed join partitions;
    counting them up front would run the whole input plan twice.
    """
    names = list(names or [f"p{p}" for p in ps])
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / bins for i in range(1, bins)]
    cuts = counted.groupBy(*keys).agg(F.percentile_approx(value, fractions, 4 * bins).alias("_cuts"))
    binned = counted.join(cuts, keys).select(
        *keys, value, "_c", F.size(F.filter("_cuts", lambda x: x <= F.col(value))).alias("_bin")
    )
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_bc"))
    w_bins = Window.partitionBy(*keys).orderBy("_bin")
    offsets = per_bin.select(
        *keys,
        "_bin",
        F.coalesce(F.sum("_bc").over(w_bins.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    w_run = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = binned.join(offsets, [*keys, "_bin"]).withColumn("_cum", F.col("_before") + F.sum("_c").over(w_run))
    aggs = [F.max("_n").cast("long").alias("n")]
    for p, name in zip(ps, names):
        if rank == "nearest":
            idx = F.floor((F.lit(p) * F.col("_n") + F.lit(99)) / F.lit(100)) - 1
        else:
            idx = F.bround(F.lit(p / 100.0) * (F.col("_n") - 1), 0)
        aggs.append(F.min(F.when(F.col("_cum") > idx, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def rolling_pick_cuts(
    rates: DataFrame,
    countries: DataFrame,
    first_day=config.DEFAULT_FIRST_REPORT_DAY,
    last_day=config.DEFAULT_REPORT_DAY,
    lookback_days: int = 7,
) -> DataFrame:
    """Per country, report day and volume bucket: p10, p20 and p50 of positive store-day rates over the previous days.

    ``rates`` has (country, day, opd, iph).  Each store-day is fanned out to
    the ``lookback_days`` report days that look back on it, which keeps the
    work linear in store-days.  Every country of ``countries`` and every report
    day yields all three buckets; an empty bucket gives n = 0 and 0.0 cuts.
    """
    sample = (
        rates.where(F.col("iph") > 0)
        .select(
            "country",
            volume_bucket("opd").alias("bucket"),
            "iph",
            F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", lookback_days))).alias("report_day"),
        )
        .where(F.col("report_day").between(F.lit(first_day), F.lit(last_day)))
    )
    cuts = exact_percentiles(sample, ["country", "report_day", "bucket"], "iph", [10, 20, 50])
    days = countries.select("country").distinct().select(
        "country",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_day"),
        F.explode(F.array(*[F.lit(b) for b in config.BUCKETS])).alias("bucket"),
    )
    return days.join(cuts, ["country", "report_day", "bucket"], "left").select(
        "country",
        F.col("report_day").alias("day"),
        "bucket",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("p10", "p20", "p50")],
    )


def peer_tiers(
    rates: DataFrame,
    cuts: DataFrame,
    *,
    qty: str,
    seconds: str,
    min_col: str = "jobs",
    min_value: int = 10,
    first_day=config.DEFAULT_FIRST_REPORT_DAY,
    last_day=config.DEFAULT_REPORT_DAY,
    grain: Sequence[str] = ("ds_code",),
) -> DataFrame:
    """Tier rates against their volume bucket's rolling cuts.

    The rate is rounded exactly to one place from ``qty`` and ``seconds``;
    below p10 is tier 3, below p20 tier 2, below p50 tier 1, and a zero cut
    never fires.  No floor or worst-N gate applies.
    """
    rows = rates.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return graded_by_peers(rows, cuts, qty=qty, seconds=seconds, min_col=min_col, min_value=min_value, grain=grain)


def graded_by_peers(
    rates: DataFrame,
    cuts: DataFrame,
    *,
    qty: str,
    seconds: str,
    min_col: str = "jobs",
    min_value: int = 10,
    grain: Sequence[str] = ("ds_code",),
    keys: Sequence[str] = ("country", "day"),
) -> DataFrame:
    """The rates below the cuts that have the same ``keys`` and volume bucket, with their tier; see :func:`peer_tiers`."""
    rows = rates.where(F.col(min_col) >= min_value).withColumn("bucket", volume_bucket("opd")).withColumn("iph_r", rate_per_hour_rounded(qty, seconds, 1))
    # Cuts hold one row per country, report day and bucket, so adaptive execution
    # broadcasts them once their measured size is known.
    joined = rows.join(cuts.select(*keys, "bucket", "p10", "p20", "p50"), [*keys, "bucket"])
    r = F.col("iph_r")
    tier = (
        F.when((F.col("p10") > 0) & (r < F.col("p10")), F.lit(3))
        .when((F.col("p20") > 0) & (r < F.col("p20")), F.lit(2))
        .when((F.col("p50") > 0) & (r < F.col("p50")), F.lit(1))
        .cast("int")
    )
    return joined.withColumn("tier", tier).where(F.col("tier").isNotNull()).select(
        "country", "day", *grain, "bucket", F.col("iph_r").alias("iph"), "tier", "p10", "p20", "p50"
    )


def audit_tiers(scores: DataFrame) -> DataFrame:
    """Tier 3: score < 0.85 or 3+ fails; tier 2: < 0.90 or 2 fails; tier 1: < 0.95 or 1 fail; else no row."""
    s, f = F.col("score1"), F.col("fails_in_4w")
    tier = (
        F.when((s < 0.85) | (f >= 3), F.lit(3))
        .when((s < 0.90) | (f == 2), F.lit(2))
        .when((s < 0.95) | (f == 1), F.lit(1))
        .cast("int")
    )
    return scores.withColumn("tier", tier).where(F.col("tier").isNotNull())


def contribution_share(df: DataFrame, metric: str, group: Sequence[str], places: int = 2) -> DataFrame:
    """Each row's share of its group's total ``metric`` (NULL as 0), in percent; NULL when the total is not positive."""
    total = F.sum(F.col(metric)).over(Window.partitionBy(*group))
    return df.withColumn("_total", total).withColumn(
        "share_pct", pct(F.coalesce(F.col(metric), F.lit(0)), "_total", places)
    ).drop("_total")
