"""Sweeps of all monitors: every view, failures, run records, the one ledger, and backfills against daily runs."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators.alerts import cooldown_of_runs
from storepulse.plans import alert_jobs, sweep
from storepulse.plans.monitors import MONITORS

from .conftest import data_dir

TWO_DAYS = {
    "attendance": ("overall", "core", "temp", "vendor"),
    "pick_rate": ("store", "worker"),
    "putaway_rate": ("store", "worker"),
}
VIEWS = {(agent, f"{view}_{day}") for agent, views in TWO_DAYS.items() for view in views for day in ("today", "yesterday")}
VIEWS |= {("skips", "store"), ("skips", "picker")}
VIEWS |= {(x, None) for x in ("defects", "fefo", "missing_inventory", "putaway_delay", "stocktake", "audit", "adjustments")}
DAY = dt.date(2026, 4, 29)


def paths(scratch_dir, name):
    return {"ledger_path": f"{scratch_dir}/{name}/alerts", "runs_path": f"{scratch_dir}/{name}/runs"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_every_view_has_rows(spark):
    outcomes, measured = sweep._candidates(spark, data_dir("sf0.01"), {DAY: sweep.midnight_after(DAY)}, MONITORS)
    assert [x.error for x in outcomes.values() if x.error] == []
    seen = {(key.split("-", 1)[1], r.sub_tab) for key, df in measured.items() for r in df.select("sub_tab").distinct().collect()}
    assert len(VIEWS) == 25 and seen == VIEWS


def test_a_backfill_equals_daily_sweeps_one_after_another(spark, scratch_dir):
    root, first = data_dir("sf0.001"), dt.date(2026, 4, 26)
    daily, filled = paths(scratch_dir, "daily"), paths(scratch_dir, "filled")
    days = [first + dt.timedelta(days=i) for i in range(4)]
    for day in days:
        sweep.daily_monitor_sweep(spark, root, day, **daily)
    columns = ["report_day", "agent", "sub_tab", "row_key", "country", "ds_code", "tier", "metric_value", "drafted_at", "id"]
    want = rows(sweep.logged_alerts(spark, daily["ledger_path"]).select(*columns))
    for _ in range(2):  # A rerun adds nothing.
        found = sweep.monitor_backfill(spark, root, days[0], days[-1], **filled)
        assert rows(sweep.logged_alerts(spark, filled["ledger_path"]).select(*columns)) == want
        assert found.count() == len(want)
    assert {r[0] for r in want} == set(days)
    records = [sweep.run_records(spark, x["runs_path"]).drop("started_at", "completed_at") for x in (daily, filled)]
    assert rows(records[0]) == rows(records[1])
    assert records[0].count() == len(days) * len(config.MONITOR_NAMES)


def test_a_new_alert_reaches_every_reader_of_the_ledger(spark, scratch_dir):
    root, own = data_dir("sf0.001"), paths(scratch_dir, "ledger")
    new = {r.id for r in sweep.daily_monitor_sweep(spark, root, **own).collect()}
    log = own["ledger_path"]
    assert new
    assert new <= {r.alert_id for r in alert_jobs.alert_notification_outbox(spark, root, f"{scratch_dir}/ledger/outbox", log).collect()}
    assert new <= {r.id for r in alert_jobs.alert_routing(spark, root, log).collect()}
    assert new == {r.id for r in alert_jobs.recent_alerts(spark, root, hours=1, limit=100_000, log_path=log).collect()}
    # An hour later the same breaches are silent, and so is a second try of the first run.
    later = sweep.daily_monitor_sweep(spark, root, now=config.DEFAULT_NOW + dt.timedelta(hours=1), **own)
    assert later.count() == 0
    assert {r.id for r in sweep.daily_monitor_sweep(spark, root, **own).collect()} == new


def test_a_monitor_that_fails_leaves_the_others_whole(spark, scratch_dir):
    def broken(spark, root, first, last):
        # Fails only while it runs.
        return next(m for m in MONITORS if m.agent == "defects").measure(spark, root, first, last).withColumn("orders", F.expr("raise_error('feed torn')").cast("long"))

    own = paths(scratch_dir, "broken")
    monitors = tuple(m for m in MONITORS if m.agent in ("skips", "defects"))
    torn = tuple(dataclasses.replace(m, measure=broken) if m.agent == "defects" else m for m in monitors)
    found = sweep.daily_monitor_sweep(spark, data_dir("sf0.01"), DAY, **own, monitors=torn)
    assert {r.agent for r in found.select("agent").distinct().collect()} == {"skips"}
    runs = {r.agent: r for r in sweep.run_summary(spark, data_dir("sf0.01"), DAY, own["runs_path"]).collect()}
    assert "feed torn" in runs["defects"].error_message and runs["skips"].error_message is None
    assert runs["skips"].rows_scanned > 0 and all(r.completed_at > r.started_at for r in runs.values())


def test_a_run_without_an_end_is_unfinished(spark, scratch_dir):
    path, at = f"{scratch_dir}/unfinished", dt.datetime(2026, 4, 30, 1)
    nothing = (None,) * 5
    sweep._write_events(spark, path, "start", [("r1", "skips", DAY, at, *nothing), ("r1", "fefo", DAY, at, *nothing)])
    sweep._write_events(spark, path, "end", [("r1", "skips", DAY, at + dt.timedelta(minutes=3), 9, 3, 2, 1, None)])
    got = {r.agent: (r.completed_at is None, r.rows_scanned, r.t3_count) for r in sweep.run_records(spark, path).collect()}
    assert got == {"skips": (False, 9, 1), "fefo": (True, None, None)}
    # The run starts anew: what the earlier try counted no longer holds.
    sweep._write_events(spark, path, "start", [("r1", "skips", DAY, at + dt.timedelta(hours=1), *nothing)])
    assert {r.agent: r.rows_scanned for r in sweep.run_records(spark, path).collect()} == {"skips": None}


def test_cooldown_of_many_runs(spark):
    times = [dt.datetime(2026, 4, d) for d in range(1, 8)]
    ts = "timestamp'2026-04-01' + make_interval(0, 0, 0, 0, h)"
    # Made up: a key that breaches daily, and one whose second candidate an alert from elsewhere silences.
    keys = [("daily", h * 24) for h in range(7)] + [("known", 0), ("known", 48), ("known", 72)]
    candidates = spark.createDataFrame(keys, "row_key string, h int").selectExpr("row_key", f"{ts} as now", "1 as tier", "1.0D as metric_value", "'a' as ds_code")
    ledger = spark.createDataFrame([("known", 25), ("daily", -48)], "row_key string, h int").selectExpr("row_key", f"{ts} as drafted_at")
    got = sorted((r.row_key, r.now.day) for r in cooldown_of_runs(candidates, ledger, times).collect())
    # 72 hours: 47 after the silencing alert, which still holds.
    assert got == [("daily", 1), ("daily", 3), ("daily", 5), ("daily", 7), ("known", 1)]


def test_sweep_raises_when_its_log_cannot_be_read(spark, scratch_dir):
    import os

    # Made up: a log folder that holds no Parquet.
    os.makedirs(f"{scratch_dir}/torn/run_id=x")
    with open(f"{scratch_dir}/torn/run_id=x/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        sweep.daily_monitor_sweep(spark, data_dir("sf0.001"), ledger_path=f"{scratch_dir}/torn", runs_path=f"{scratch_dir}/torn-runs")


def test_a_rerun_adds_no_version_of_the_cuts(spark, scratch_dir):
    root, path = data_dir("sf0.001"), f"{scratch_dir}/cuts"
    first = rows(alert_jobs.cut_history(spark, root, path))
    assert rows(alert_jobs.cut_history(spark, root, path)) == first
    newest = {(r.country, r.bucket): r for r in alert_jobs.latest_thresholds(spark, root, path).collect()}
    assert {r.day for r in newest.values()} == {config.DEFAULT_REPORT_DAY}
    # A newer stored version takes over.
    newer = spark.createDataFrame([("ae", config.DEFAULT_REPORT_DAY, "small", dt.datetime(2026, 6, 1), 1, 7.0, 8.0, 9.0)], "country string, day date, bucket string, valid_from timestamp, n long, p10 double, p20 double, p50 double")
    newer.write.mode("append").parquet(path)
    assert next(r.p10 for r in alert_jobs.latest_thresholds(spark, root, path).collect() if (r.country, r.bucket) == ("ae", "small")) == 7.0
