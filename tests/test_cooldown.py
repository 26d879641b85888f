"""The cooldown replay against a direct walk of each key's candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.operators.alerts import alert_cooldown, cooldown_replay

T0 = dt.datetime(2026, 4, 1)


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "id long, row_key string, tier int, hour double")
    start = (T0 - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return df.withColumn("drafted_at", F.timestamp_micros((F.lit(start) + F.col("hour") * 3_600_000_000).cast("long")))


def _walk(rows, hours=48.0):
    kept = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        by_key.setdefault(r[1], []).append(r)
    for cands in by_key.values():
        last = None
        for r in cands:
            if last is None or r[3] - last >= hours:
                kept.append(r[0])
                last = r[3]
    return sorted(kept)


def test_documented_example(spark):
    rows = [(i, "k", 1, float(h)) for i, h in enumerate([0, 30, 48, 60, 96])]
    got = sorted(r.id for r in cooldown_replay(_frame(spark, rows)).collect())
    assert got == [0, 2, 4]


def test_long_chains_and_ties_match_a_direct_walk(spark):
    rows = []
    ident = 0
    # Key a: one candidate every 7 hours for 60 days (a long chain, many doubling rounds).
    for i in range(0, 60 * 24, 7):
        rows.append((ident, "a", 3, float(i)))
        ident += 1
    # Key b: bursts with exact 48-hour gaps and ties on time.
    for h in [0, 0, 47.999, 48, 48, 95, 96, 200, 247.5, 248]:
        rows.append((ident, "b", 1, float(h)))
        ident += 1
    # Keys differing only in case stay apart; a lone candidate is always kept.
    rows += [(ident, "B", 2, 10.0), (ident + 1, "c", 1, 5.0)]
    got = sorted(r.id for r in cooldown_replay(_frame(spark, rows)).collect())
    assert got == _walk(rows)


def test_run_cooldown_drops_recent_keys_and_keeps_the_worst_per_key(spark):
    ledger = _frame(spark, [(1, "x", 1, 0.0), (2, "y", 1, -49.0)])
    cands = spark.createDataFrame(
        [("x", 3, 9.0, "s1"), ("y", 1, 5.0, "s2"), ("y", 2, 4.0, "s2"), ("z", 1, 1.0, "s3")],
        "row_key string, tier int, metric_value double, ds_code string",
    )
    now = T0 + dt.timedelta(hours=1)
    got = sorted((r.row_key, r.tier) for r in alert_cooldown(cands, ledger, now).collect())
    assert got == [("y", 2), ("z", 1)]
