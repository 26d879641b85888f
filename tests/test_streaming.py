"""Streams end where the batch jobs end, whatever the arrival order, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from storepulse.operators.alerts import cooldown_replay
from storepulse.sources.schemas import PICKING
from storepulse.streaming.cooldown import CANDIDATE, STORED, emitted_candidates, start_cooldown_stream, stored_since
from storepulse.streaming.monitor import monitor_alerts, start_stream_monitor
from storepulse.streaming.pick_rates import start_pick_rate_stream
from storepulse.plans import store_jobs
from storepulse.sources.tables import Tables

from .conftest import data_dir


def _rows(spark, rows):
    start = (dt.datetime(2026, 4, 1) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    df = spark.createDataFrame(rows, "id long, row_key string, tier int, hour double")
    return df.select("id", "row_key", "tier", F.timestamp_micros((F.lit(start) + F.col("hour") * 3_600_000_000).cast("long")).alias("drafted_at"))


def _run(spark, base):
    stream = spark.readStream.schema(CANDIDATE).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    start_cooldown_stream(stream, f"{base}/candidates", f"{base}/emitted", f"{base}/ck").awaitTermination()


def test_stream_cooldown_equals_replay_with_rows_days_late_and_a_restart(spark, scratch_dir):
    base = os.path.join(scratch_dir, "cooldown-stream")
    hours = [0, 30, 48, 60, 96, 97, 150, 151, 200]
    first = [(i, "k1", 1, float(h)) for i, h in enumerate(hours)] + [(100, "k2", 3, 1.0), (101, "k2", 3, 50.0)]
    # A week late, and each changes which later candidates of its key are emitted.
    late = [(50, "k1", 1, -20.0), (102, "k2", 3, -10.0), (103, "k3", 2, 5.0)]
    for rows in (first, late):
        _rows(spark, list(reversed(rows))).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        _run(spark, base)
    got = sorted(tuple(r) for r in emitted_candidates(spark, f"{base}/emitted").collect())
    assert got == sorted(tuple(r) for r in cooldown_replay(_rows(spark, first + late)).collect())
    assert [r[0] for r in got] == [1, 4, 6, 8, 50, 101, 102, 103]


def test_stream_cooldown_in_any_order_of_arrival_and_with_batches_without_keys(spark, scratch_dir):
    base = os.path.join(scratch_dir, "cooldown-any-order")
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", "A", "b"]), 1, float(draw.randrange(0, 700, 6))) for i in range(90)]
    draw.shuffle(rows)
    parts = [[(900, None, 1, 5.0)], rows[:40], rows[40:70], rows[70:71], rows[71:]]
    for part in parts:
        _rows(spark, part).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        _run(spark, base)
    got = sorted(r.id for r in emitted_candidates(spark, f"{base}/emitted").collect())
    assert got == sorted(r.id for r in cooldown_replay(_rows(spark, rows)).collect())
    # The scan skips the folders of earlier weeks.
    plan = stored_since(spark, f"{base}/candidates", STORED, 0)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(drafted_week" in plan


def _monitor(spark, base, t, parts):
    """The alerts after each part has landed and the stream has run, without a cooldown."""
    for part in parts:
        part.write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(PICKING).parquet(f"{base}/landing")
        query = start_stream_monitor(stream, t.stores, t.alert_ledger.where("false"), f"{base}/facts", f"{base}/alerts", f"{base}/ck", hours=0)
        query.awaitTermination()
    return monitor_alerts(spark, f"{base}/alerts")


def test_many_nights_at_once_equal_a_run_each_night(spark, scratch_dir):
    root = data_dir("sf0.1")
    t = Tables(spark, root)
    # Every night of two weeks that bring rows of the last of those days or of late ones.
    picking = t.picking.where("date >= date'2026-04-12' and loaded_at >= timestamp'2026-04-13'")
    nights = sorted(r[0] for r in picking.select(F.to_date("loaded_at")).distinct().collect())
    early = picking.where(F.to_date("loaded_at") < F.lit(nights[-5]))
    each = [early] + [picking.where(F.to_date("loaded_at") == F.lit(x)) for x in nights[-5:]]
    one_by_one = _monitor(spark, os.path.join(scratch_dir, "monitor-nights"), t, each)
    together = _monitor(spark, os.path.join(scratch_dir, "monitor-at-once"), t, [picking])
    columns = ["night", "row_key", "tier", "metric_value", "payload_json"]
    got, want = (sorted(map(tuple, x.select(*columns).collect())) for x in (together, one_by_one))
    assert got == want and len({x[0] for x in got}) > 5
    # A night's view of today that no late row touched later equals the batch job's day.
    newest = max(x[0] for x in got)
    graded = {(r.day, r.ds_code): r.tier for r in store_jobs.peer_pick_tiers(spark, root, (dt.date(2026, 4, 25), dt.date(2026, 4, 30))).collect()}
    last = together.where(F.col("night") == F.lit(newest)).select("ds_code", "tier", F.get_json_object("payload_json", "$.day").cast("date").alias("day")).collect()
    assert last and all(graded.get((r.day, r.ds_code)) == r.tier for r in last)


def test_stream_pick_rate_equals_batch(spark, scratch_dir):
    root = data_dir("sf0.001")
    base = os.path.join(scratch_dir, "pick-stream")
    t = Tables(spark, root)
    picking = t.picking
    arrivals = sorted(r[0] for r in picking.select(F.to_date("loaded_at")).distinct().collect())
    # Late arrivals first, then the rest: the order must not matter.
    for d in arrivals[-3:] + arrivals[:-3]:
        picking.where(F.to_date("loaded_at") == F.lit(d)).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    stream = spark.readStream.schema(PICKING).option("maxFilesPerTrigger", 10).parquet(f"{base}/landing")
    start_pick_rate_stream(stream, t.stores, f"{base}/facts", f"{base}/rates", f"{base}/ck").awaitTermination()
    got = spark.read.parquet(f"{base}/rates")
    want = store_jobs.pick_rate_store(spark, root)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
