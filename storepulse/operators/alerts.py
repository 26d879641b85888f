"""The alert ledger: building alert rows, the 48-hour cooldown, and reads of the log.

The cooldown is a chain: a suppressed candidate is not logged, so it never
restarts the wait.  ``lag`` or session windows get this wrong, so
:func:`cooldown_replay` follows the chain exactly.  It gives every candidate a
pointer to the first candidate of its key at least ``hours`` later, found with
as-of windows inside fixed time buckets (so a busy key spreads over as many
tasks as it has buckets), and then walks the chains from each key's first
candidate by pointer doubling: ``log2(chain length)`` joins on the unique
candidate id, none of which gathers a key's history in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from storepulse import config

MICROS_PER_HOUR = 3_600_000_000


_EPOCH = dt.datetime(1970, 1, 1)


def micros(value: dt.datetime) -> int:
    """Microseconds from 1970 to a naive UTC datetime."""
    return (value - _EPOCH) // dt.timedelta(microseconds=1)


def _utc_ts(value: dt.datetime) -> Column:
    """A naive UTC datetime as a timestamp literal, whatever the session time zone."""
    return F.timestamp_micros(F.lit(micros(value)))


def in_window(ts: Column, now: dt.datetime, hours: float) -> Column:
    """``ts`` strictly after ``now - hours`` and not after ``now`` (``now`` in UTC)."""
    end = _utc_ts(now)
    start = _utc_ts(now - dt.timedelta(hours=hours))
    return (ts > start) & (ts <= end)


# ---------------------------------------------------------------- cooldown replay


def _next_pointers(c: DataFrame, window_us: int) -> DataFrame:
    """For each candidate, the id of the first candidate of its key at least ``window_us`` later.

    ``c`` has (cid, key, us).  Candidates are bucketed by ``us div window_us``;
    a probe at ``us + window_us`` always lands in the next bucket, so the answer
    is the first candidate at or after the probe inside that bucket, or else
    the first candidate of any later bucket.
    """
    c = c.withColumn("bucket", F.floor(F.col("us") / F.lit(window_us)))
    first = F.struct(F.col("us"), F.col("cid"))

    # First candidate of each later bucket, from a per-key table of buckets.
    buckets = c.groupBy("key", "bucket").agg(F.min(first).alias("bmin"))
    # Ordered by the negated bucket, "two or more before" means bucket + 2 or later.
    later = Window.partitionBy("key").orderBy(-F.col("bucket")).rangeBetween(Window.unboundedPreceding, -2)
    buckets = buckets.withColumn("after_next", F.min("bmin").over(later))

    # As-of inside the next bucket: targets of bucket B with probes from bucket B-1.
    targets = c.select("key", "bucket", "us", F.col("cid"), F.lit(0).alias("is_probe"), F.lit(None).cast("long").alias("src"))
    probes = c.select(
        "key",
        (F.col("bucket") + 1).alias("bucket"),
        (F.col("us") + F.lit(window_us)).alias("us"),
        F.lit(None).cast("long").alias("cid"),
        F.lit(1).alias("is_probe"),
        F.col("cid").alias("src"),
    )
    seen = (
        Window.partitionBy("key", "bucket")
        .orderBy(F.col("us").desc(), F.col("is_probe").asc(), F.col("cid").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    target = F.when(F.col("is_probe") == 0, F.struct(F.col("us"), F.col("cid")))
    asof = (
        targets.unionByName(probes)
        .withColumn("hit", F.last(target, ignorenulls=True).over(seen))
        .where(F.col("is_probe") == 1)
        .select(F.col("src").alias("cid"), F.col("hit.cid").alias("in_next"))
    )
    fallback = c.join(buckets.select("key", "bucket", "after_next"), ["key", "bucket"]).select(
        "cid", F.col("after_next.cid").alias("after_next")
    )
    return asof.join(fallback, "cid").select("cid", F.coalesce("in_next", "after_next").alias("nxt"))


def _cut_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialise an iteration's frame: a reliable checkpoint where the cluster names a folder, else a cache.

    The folder is the session's ``spark.checkpoint.dir``; the context's own
    checkpoint folder is set from it when only the session names one.  Without
    either, the frame is cached and a lost executor recomputes it from lineage.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def cooldown_replay(
    candidates: DataFrame,
    hours: float = config.COOLDOWN_HOURS,
    key: str = "row_key",
    ts: str = "drafted_at",
    ident: str = "id",
    checkpoint_every: int = 1,
) -> DataFrame:
    """The candidates that repeated runs with an ``hours`` cooldown would log.

    Per ``key`` (exact text) in ``ts`` order, ties by ``ident``: the first
    candidate is emitted, and a later one when the last *emitted* one is at
    least ``hours`` older.  Returns the emitted rows of ``candidates`` with
    their columns unchanged.  ``ident`` must be unique.
    """
    spark = candidates.sparkSession
    window_us = int(hours * MICROS_PER_HOUR)
    c = candidates.select(
        F.col(ident).alias("cid"), F.col(key).alias("key"), F.unix_micros(F.col(ts).cast("timestamp")).alias("us")
    ).where(F.col("key").isNotNull() & F.col("us").isNotNull())
    jump = _next_pointers(c, window_us).where(F.col("nxt").isNotNull())
    heads = c.groupBy("key").agg(F.min(F.struct("us", "cid")).alias("h")).select(F.col("h.cid").alias("cid"))

    emitted = heads
    rounds = 0
    while True:
        rounds += 1
        # Nodes reached by one jump of the current length from the emitted set.
        reached = emitted.join(jump, "cid").select(F.col("nxt").alias("cid"))
        emitted = emitted.unionByName(reached).distinct()
        # Double the jump length: nxt2(x) = nxt(nxt(x)).
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.nxt") == F.col("b.cid"))
            .select(F.col("a.cid").alias("cid"), F.col("b.nxt").alias("nxt"))
        )
        if rounds % checkpoint_every == 0:
            emitted = _cut_lineage(emitted, spark)
            jump = _cut_lineage(jump, spark)
        if jump.isEmpty():
            break
    # After round r the emitted set holds the first 2**r links of every chain;
    # the loop ends once no chain has a link 2**r further on.
    return candidates.join(emitted.withColumnRenamed("cid", ident), ident, "left_semi")


def alert_cooldown(
    candidates: DataFrame, ledger: DataFrame, now: dt.datetime, hours: float = config.COOLDOWN_HOURS
) -> DataFrame:
    """One run's candidates that survive the cooldown against the ledger.

    A candidate goes when its key was logged strictly after ``now - hours``
    (and not after ``now``), whatever the tier or status.  Within the run the
    first row per key wins, in tier order (worst first), then metric.
    """
    recent = ledger.where(in_window(F.col("drafted_at"), now, hours)).select("row_key").distinct()
    w = Window.partitionBy("row_key").orderBy(
        F.col("tier").desc(), F.col("metric_value").desc_nulls_last(), F.col("ds_code").asc_nulls_last()
    )
    first = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.join(recent, "row_key", "left_anti")


def cooldown_of_runs(candidates: DataFrame, ledger: DataFrame, times: list[dt.datetime], hours: float = config.COOLDOWN_HOURS) -> DataFrame:
    """What several runs would log one after another, each at one of ``times``.

    ``candidates`` carry their run's time as ``now``.  In a run the first row
    per key wins, as in :func:`alert_cooldown`.  It goes when ``ledger`` has
    its key within the ``hours`` up to then, or when one of the earlier runs
    logged it so recently; a candidate that goes never restarts the wait.
    """
    wait = dt.timedelta(hours=hours)
    order = Window.partitionBy("row_key", "now").orderBy(
        F.col("tier").desc(), F.col("metric_value").desc_nulls_last(), F.col("ds_code").asc_nulls_last()
    )
    first = candidates.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")
    # The runs that each logged alert silences: few for any alert, however many runs there are.
    runs = F.array(*[_utc_ts(x) for x in sorted(times)])
    logged = F.col("drafted_at").cast("timestamp")
    silenced = F.filter(runs, lambda now: (now >= logged) & (now < logged + F.expr(f"INTERVAL '{int(wait.total_seconds())}' SECOND")))
    known = ledger.select("row_key", F.explode(silenced).alias("now")).distinct()
    open_ = first.join(known, ["row_key", "now"], "left_anti")
    # A key has one candidate for each run at most, so its list is no longer than ``times``.
    due = F.aggregate(
        F.array_sort(F.collect_set(F.unix_micros("now"))),
        F.array().cast("array<long>"),
        lambda kept, now: F.when((F.size(kept) == 0) | (now - F.element_at(kept, -1) >= micros(_EPOCH + wait)), F.concat(kept, F.array(now))).otherwise(kept),
    )
    kept = open_.groupBy("row_key").agg(due.alias("due")).select("row_key", F.explode(F.transform("due", F.timestamp_micros)).alias("now"))
    return open_.join(kept, ["row_key", "now"], "left_semi")


# ---------------------------------------------------------------- reads of the log


def payload_field(payload: Column | str, name: str) -> Column:
    """A top-level string field of the JSON payload; NULL when the text is not valid JSON or lacks it."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(col, StructType([StructField(name, StringType())]), {"mode": "PERMISSIVE"})[name]


def recent_alerts(
    ledger: DataFrame,
    now: dt.datetime = config.DEFAULT_NOW,
    hours: float = 48,
    monitor: str | None = None,
    tier: int | None = None,
    limit: int = 50,
) -> DataFrame:
    """The ``limit`` newest alerts logged in ``(now - hours, now]``, filtered before the limit.

    The payload's store name is parsed out; a payload that is not valid JSON
    gives NULL.
    """
    rows = ledger.where(in_window(F.col("drafted_at"), now, hours))
    if monitor is not None:
        rows = rows.where(F.col("agent") == monitor)
    if tier is not None:
        rows = rows.where(F.col("tier") == tier)
    return (
        rows.orderBy(F.col("drafted_at").desc(), F.col("id").desc())
        .limit(limit)
        .select(
            "id", "agent", "sub_tab", "ds_code", "row_key", "tier", "metric_name", "metric_value", "drafted_at",
            "status", payload_field("payload_json", "ds_name").alias("ds_name"),
        )
    )


def top_breaches(ledger: DataFrame, now: dt.datetime = config.DEFAULT_NOW, hours: float = 48, n: int = 3) -> DataFrame:
    """The ``n`` worst alerts per monitor in the window: highest tier, then newest, then greatest id."""
    w = Window.partitionBy("agent").orderBy(F.col("tier").desc(), F.col("drafted_at").desc(), F.col("id").desc())
    return (
        ledger.where(in_window(F.col("drafted_at"), now, hours))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("agent", F.col("rank").cast("int").alias("rank"), "id", "ds_code", "sub_tab", "tier", "metric_value", "drafted_at")
    )


def store_alert_rollup(ledger: DataFrame) -> DataFrame:
    """All logged alerts of each store in one row: counts, worst tier, monitors and first and last log time.

    The monitor list is bounded by the number of monitors, so collecting it is safe.
    """
    return ledger.groupBy("ds_code").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("tier").alias("max_tier"),
        F.count_if(F.col("tier") == 3).alias("tier3_alerts"),
        F.array_sort(F.collect_set("agent")).alias("monitors"),
        F.min("drafted_at").alias("first_at"),
        F.max("drafted_at").alias("last_at"),
    )


def tier3_calendar(ledger: DataFrame, end: dt.date = config.DEFAULT_REPORT_DAY, days: int = 7) -> DataFrame:
    """Tier-3 alerts per monitor and UTC day for the ``days`` days ending ``end``; empty days show 0."""
    start = end - dt.timedelta(days=days - 1)
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("drafted_at").cast("timestamp_ntz")))
    counts = (
        ledger.where(F.col("tier") == 3)
        .withColumn("day", day)
        .where(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("agent", "day")
        .agg(F.count(F.lit(1)).alias("tier3_alerts"))
    )
    calendar = (
        ledger.select("agent")
        .where(F.col("agent").isNotNull())
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    )
    return calendar.join(counts, ["agent", "day"], "left").select(
        "agent", "day", F.coalesce(F.col("tier3_alerts"), F.lit(0)).cast("long").alias("tier3_alerts")
    )


# ---------------------------------------------------------------- user actions and status


def alert_status(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Current status of every logged alert: the latest user action, else ``breach``.

    Actions carry the alert id.  Only the first draft of an alert counts (a
    second draft is refused); send and dismiss may follow in any order, and
    the newest valid action sets the status.
    """
    acts = actions.where(F.col("alert_id").isNotNull() & F.col("action_type").isin("draft", "sent", "dismissed"))
    drafts = (
        acts.where(F.col("action_type") == "draft")
        .groupBy("alert_id")
        .agg(F.min(F.struct("created_at", "id", "draft_id")).alias("d"))
        .select("alert_id", F.col("d.id").alias("draft_action"), F.col("d.draft_id").alias("first_draft_id"))
    )
    valid = acts.join(drafts, "alert_id", "left").where(
        (F.col("action_type") != "draft") | (F.col("id") == F.col("draft_action"))
    )
    latest = valid.groupBy("alert_id").agg(
        F.max_by(F.struct("action_type", "created_at"), F.struct("created_at", "id")).alias("a"),
        F.first("first_draft_id", ignorenulls=True).alias("first_draft_id"),
    )
    joined = ledger.join(latest, ledger["id"] == latest["alert_id"], "left")
    return joined.select(
        "id", "agent", "sub_tab", "ds_code", "row_key", "tier", "drafted_at",
        F.coalesce(F.col("a.action_type"), F.lit("breach")).alias("status"),
        F.coalesce(F.col("first_draft_id"), F.col("draft_id")).alias("draft_id"),
        F.col("a.created_at").alias("status_at"),
    )


def action_history(actions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest user actions per monitor and alert key, newest first (``rank`` 1)."""
    w = Window.partitionBy("agent", "row_key").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (
        actions.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("agent", "row_key", F.col("rank").cast("int").alias("rank"), "id", "action_type", "alert_id", "draft_id", "created_at")
    )


def monitor_tier_counts(
    ledger: DataFrame, registry: DataFrame, last_runs: DataFrame | None, now: dt.datetime, hours: float = 48
) -> DataFrame:
    """Per monitor of ``registry``: alerts of the window on its primary view by tier and in total, last run and state.

    The primary view is the monitor's entry in ``config.PRIMARY_VIEWS``, else
    its unnamed view.  Without alerts the tier counts are NULL, the total is 0
    and the state is ``idle``.
    """
    pairs = []
    for agent, view in config.PRIMARY_VIEWS.items():
        pairs += [F.lit(agent), F.lit(view)]
    primary = F.element_at(F.create_map(*pairs), F.col("agent"))
    on_primary = F.when(primary.isNull(), F.col("sub_tab").isNull()).otherwise(F.col("sub_tab") == primary)
    counts = (
        ledger.where(in_window(F.col("drafted_at"), now, hours) & F.coalesce(on_primary, F.lit(False)))
        .groupBy("agent")
        .agg(
            *[F.count_if(F.col("tier") == k).alias(f"tier{k}") for k in (1, 2, 3)],
            F.count(F.lit(1)).alias("total"),
            F.max("tier").alias("max_tier"),
        )
    )
    out = registry.join(counts, "agent", "left")
    if last_runs is not None:
        out = out.join(
            last_runs.select("agent", F.col("started_at").alias("last_run_at"), F.col("error_message").alias("last_error")),
            "agent",
            "left",
        )
    else:
        out = out.withColumn("last_run_at", F.lit(None).cast("timestamp")).withColumn("last_error", F.lit(None).cast("string"))
    return out.select(
        "agent",
        *[F.col(f"tier{k}").cast("long").alias(f"tier{k}") for k in (1, 2, 3)],
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
        "max_tier",
        F.when(F.col("max_tier").isNull(), F.lit("idle")).otherwise(F.concat(F.lit("tier "), F.col("max_tier"))).alias("state"),
        "last_run_at",
        "last_error",
    )


def top_driver_tiers(ledger: DataFrame, n: int = 3, share_min: float = 10.0) -> DataFrame:
    """Per monitor and UTC log day: stores ranked by their share of the day's metric total.

    Tier 3 when a store is among the top ``n`` by share with ``share_min``
    percent or more *and* over the monitor's critical cut; tier 2 when one of
    the two holds; tier 1 otherwise.  A store's value for the day is its
    largest logged metric.
    """
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("drafted_at").cast("timestamp_ntz")))
    per_store = (
        ledger.where(F.col("metric_value").isNotNull() & (F.col("metric_value") >= 0))
        .withColumn("day", day)
        .groupBy("agent", "day", "ds_code")
        .agg(F.max("metric_value").alias("metric_value"))
    )
    totals = Window.partitionBy("agent", "day")
    # A day whose values are all 0 has no shares (NULL), rather than failing on a zero total.
    share = F.round(F.try_divide(F.lit(100.0) * F.col("metric_value"), F.sum("metric_value").over(totals)), 2)
    ranked = per_store.withColumn("share_pct", share).withColumn(
        "share_rank",
        F.row_number().over(totals.orderBy(F.col("share_pct").desc_nulls_last(), F.col("ds_code").asc())),
    )
    pairs = []
    for agent, cut in config.CRITICAL_CUTS.items():
        pairs += [F.lit(agent), F.lit(float(cut))]
    cut = F.element_at(F.create_map(*pairs), F.col("agent"))
    top = (F.col("share_rank") <= n) & F.coalesce(F.col("share_pct") >= share_min, F.lit(False))
    over = F.coalesce(F.col("metric_value") >= cut, F.lit(False))
    tier = F.when(top & over, F.lit(3)).when(top | over, F.lit(2)).otherwise(F.lit(1))
    return ranked.select(
        "agent", "day", "ds_code", "metric_value", "share_pct", F.col("share_rank").cast("int").alias("share_rank"),
        cut.alias("critical_cut"), tier.cast("int").alias("tier"),
    )


def latest_thresholds(history: DataFrame) -> DataFrame:
    """The newest stored rolling cuts per monitor, country and volume bucket: those of the last day, in their last version."""
    keys = ["agent", "country", "bucket"]
    rest = F.struct(*[c for c in history.columns if c not in keys])
    return history.groupBy(*keys).agg(F.max_by(rest, F.struct("day", "valid_from")).alias("t")).select(*keys, "t.*")
