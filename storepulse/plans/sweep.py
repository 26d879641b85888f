"""Sweeps of all monitors: one report day at a time, or a range of days at once.

Every monitor measures, grades and stores its candidates by itself, so one
that fails leaves the others whole and its run record names the error.  The
candidates of all report days then pass the 48-hour cooldown together, and
what remains is appended to the alert log.  The log and the ledger that the
feeds bring are one ledger to every reader (:func:`ledger`).

A run replaces what it logged before, so running it again adds nothing.  One
writer at a time may append to a log.
"""

from __future__ import annotations

import datetime as dt
import zlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from storepulse import config
from storepulse.operators import alerts as al
from storepulse.plans.branches import Outcome, run_branches, stored, utc_now
from storepulse.plans.monitors import MONITORS, Monitor, alert_records, countries_of, shown
from storepulse.sources.directories import warehouse_path
from storepulse.sources.schemas import ALERT_LEDGER, RUN_EVENTS
from storepulse.sources.tables import Tables, bounded_broadcast, store_dim

LOG = StructType([*ALERT_LEDGER.fields, StructField("country", StringType()), StructField("report_day", DateType()), StructField("run_id", StringType())])


def own_table(spark: SparkSession, root: str, name: str) -> str:
    """Where the jobs over the feeds at ``root`` keep a table of their own, under the session's warehouse folder."""
    return warehouse_path(spark, f"{name}-{zlib.crc32(root.rstrip('/').encode()):08x}")


def read_if_there(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The table at ``path``, empty before its first write; any other failure to read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def logged_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """The alerts that sweeps appended to the log."""
    return read_if_there(spark, LOG, log_path).where(F.col("id").isNotNull())


def ledger(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """All logged alerts: the ledger among the feeds, and with ``log_path`` those that sweeps appended."""
    rows = Tables(spark, root).alert_ledger
    return rows if log_path is None else rows.unionByName(logged_alerts(spark, log_path).select(*rows.columns))


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def run_id(now: dt.datetime) -> str:
    return f"sweep-{now:%Y%m%dT%H%M%S}"


def _write_events(spark: SparkSession, runs_path: str, event: str, rows: list[tuple]) -> None:
    """Replace one kind of event of these runs in the journal."""
    columns = "run_id string, agent string, report_day date, at long, rows_scanned long, t1_count long, t2_count long, t3_count long, error_message string"
    events = spark.createDataFrame([(*x[:3], al.micros(x[3]), *x[4:]) for x in rows], columns)
    _replace_partitions(events.coalesce(1).withColumn("at", F.timestamp_micros("at")).withColumn("event", F.lit(event)), runs_path, "run_id", "event")


def run_records(spark: SparkSession, runs_path: str) -> DataFrame:
    """One row for each monitor and run in the journal.

    ``completed_at`` is NULL for a run that has not ended.  Rows scanned and
    candidates per tier are counted before the cooldown; drafts are made later,
    by the outbox.
    """
    events = read_if_there(spark, RUN_EVENTS, runs_path)
    started = events.where("event = 'start'").select("run_id", "agent", "report_day", F.col("at").alias("started_at"))
    counts = [f"t{k}_count" for k in (1, 2, 3)]
    ended = events.where("event = 'end'").select("run_id", "agent", F.col("at").alias("completed_at"), "rows_scanned", *counts, "error_message")
    # A start without its end, or with that of an earlier try, is a run that has not ended.
    rows = started.join(ended, ["run_id", "agent"], "left").withColumn("_own", F.coalesce(F.col("completed_at") >= F.col("started_at"), F.lit(False)))
    return rows.select(
        F.concat_ws(":", "run_id", "agent").alias("id"), "agent", "started_at", *[F.when(F.col("_own"), F.col(c)).alias(c) for c in ("completed_at", "rows_scanned", *counts)],
        F.lit(0).cast("long").alias("drafts_created"), F.when(F.col("_own"), F.col("error_message")).alias("error_message"), "report_day",
    )


def run_summary(spark: SparkSession, root: str, day: dt.date = config.DEFAULT_REPORT_DAY, runs_path: str | None = None) -> DataFrame:
    """The newest sweep of ``day``: per monitor, metric rows scanned and candidates per tier, with start, end and error."""
    rows = run_records(spark, runs_path or own_table(spark, root, "monitor_runs")).where(F.col("report_day") == F.lit(day))
    return latest_run(rows)


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recently started run of each monitor, finished or not (ties to the greater id)."""
    newest = F.max_by(F.struct(*runs.columns), F.struct("started_at", "id"))
    return runs.groupBy("agent").agg(newest.alias("r")).select("r.*")


def _candidates(spark: SparkSession, root: str, runs: dict[dt.date, dt.datetime], monitors: tuple[Monitor, ...]) -> tuple[dict[str, Outcome], dict[str, DataFrame]]:
    """What every monitor found, by its place in ``monitors``, and its measured rows as shown on the report days."""
    days = sorted(runs)
    names = bounded_broadcast(store_dim(Tables(spark, root).stores).select("ds_code", "ds_name"))
    countries, measured = countries_of(spark, root), {}

    def branch(key: str, monitor: Monitor):
        def build() -> DataFrame:
            first, last = days[0] - dt.timedelta(days=max(monitor.offsets)), days[-1] - dt.timedelta(days=min(monitor.offsets))
            rows = stored(monitor.measure(spark, root, first, last), f"{monitor.agent}-rows")
            measured[key] = shown(rows, monitor, days)
            return alert_records(shown(monitor.grade(rows, countries, first, last), monitor, days), monitor, names)

        return build

    return run_branches({f"{i}-{m.agent}": branch(f"{i}-{m.agent}", m) for i, m in enumerate(monitors)}), measured


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def sweep_days(
    spark: SparkSession, root: str, runs: dict[dt.date, dt.datetime], log_path: str, runs_path: str, monitors: tuple[Monitor, ...] = MONITORS
) -> DataFrame:
    """Run the monitors for every report day of ``runs``, each at its time, and return the alerts as appended to the log.

    The result equals the runs one after another: the cooldown of each sees
    the alerts of those before it.  Two events are journalled for each monitor
    and report day, its start before any work and its end after it.
    """
    ids = spark.createDataFrame([(day, run_id(now), al.micros(now)) for day, now in runs.items()], "report_day date, run_id string, now long")
    ids = F.broadcast(ids.withColumn("now", F.timestamp_micros("now")))
    agents = list(dict.fromkeys(m.agent for m in monitors))
    journal = [(run_id(now), agent, day) for day, now in runs.items() for agent in agents]
    _write_events(spark, runs_path, "start", [(*x, utc_now(), None, None, None, None, None) for x in journal])

    outcomes, measured = _candidates(spark, root, runs, monitors)
    found = {key: x.rows for key, x in outcomes.items() if x.rows is not None}
    counts = {}
    if found:
        candidates = stored(_union(list(found.values())), "candidates")
        scanned = _union([measured[key].select("report_day", F.lit(key.split("-", 1)[1]).alias("agent"), F.lit(0).alias("tier")) for key in found])
        tiers = scanned.unionByName(candidates.select("report_day", "agent", "tier")).groupBy("report_day", "agent").agg(
            *[F.count_if(F.col("tier") == k) for k in range(4)]
        )
        # One row for each monitor and report day.
        counts = {(r[0], r[1]): tuple(r[2:]) for r in tiers.collect()}
        earlier = ledger(spark, root, log_path=None).select("row_key", "drafted_at").unionByName(
            logged_alerts(spark, log_path).where(~F.col("run_id").isin([run_id(now) for now in runs.values()])).select("row_key", "drafted_at")
        )
        kept = al.cooldown_of_runs(candidates.join(ids, "report_day"), earlier, list(runs.values()))
        new = kept.select(
            F.xxhash64("run_id", "row_key").alias("id"), "agent", "sub_tab", "ds_code", "vendor_shortcode", "row_key", "tier", "metric_name",
            "metric_value", "contribution_pct", "payload_json", F.col("now").alias("drafted_at"), F.lit(None).cast("string").alias("draft_id"),
            F.lit("breach").alias("status"), "country", "report_day", "run_id",
        )
        # A row without an id marks each run, so that a run without alerts replaces its earlier ones too.
        marks = ids.select("report_day", "run_id")
        # Stored before the write, which replaces files that the cooldown reads.
        _replace_partitions(stored(new, "new-alerts").unionByName(marks, allowMissingColumns=True), log_path, "report_day", "run_id")

    ends = []
    for own_id, agent, day in journal:
        own = [x for key, x in outcomes.items() if key.split("-", 1)[1] == agent]
        errors = list(dict.fromkeys(x.error for x in own if x.error))
        ends.append((own_id, agent, day, max(x.completed_at for x in own), *counts.get((day, agent), (0, 0, 0, 0)), "; ".join(errors) or None))
    _write_events(spark, runs_path, "end", ends)
    return logged_alerts(spark, log_path).join(ids.select("report_day", "run_id"), ["report_day", "run_id"], "left_semi")


def daily_monitor_sweep(
    spark: SparkSession,
    root: str,
    day: dt.date = config.DEFAULT_REPORT_DAY,
    now: dt.datetime | None = None,
    ledger_path: str | None = None,
    runs_path: str | None = None,
    monitors: tuple[Monitor, ...] = MONITORS,
) -> DataFrame:
    """Run every monitor for ``day`` at ``now`` (the midnight after it), append new alerts and run records, and return the new alerts."""
    paths = ledger_path or own_table(spark, root, "alert_log"), runs_path or own_table(spark, root, "monitor_runs")
    new = sweep_days(spark, root, {day: now or midnight_after(day)}, *paths, monitors)
    return new.select(*ALERT_LEDGER.fieldNames())


def midnight_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def monitor_backfill(
    spark: SparkSession,
    root: str,
    first: dt.date = config.DEFAULT_FIRST_REPORT_DAY,
    last: dt.date = config.DEFAULT_REPORT_DAY,
    ledger_path: str | None = None,
    runs_path: str | None = None,
) -> DataFrame:
    """Append the alerts that daily sweeps from ``first`` to ``last`` would have logged, each at the midnight after its day.

    Unit costs, stock on hand and directories are today's for all days.
    """
    paths = ledger_path or own_table(spark, root, "alert_log"), runs_path or own_table(spark, root, "monitor_runs")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    new = sweep_days(spark, root, {day: midnight_after(day) for day in days}, *paths)
    return new.select(
        "report_day", F.col("agent").alias("monitor"), F.col("sub_tab").alias("view"), "row_key", "country", "ds_code", "tier", "metric_value"
    )
