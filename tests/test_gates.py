"""The gates before tiering, on hand-made rows."""

from __future__ import annotations

from storepulse.operators.tiering import TierRule, gate_and_tier


def test_a_metric_below_the_floor_stays_where_it_meets_the_first_tier(spark):
    rows = [("below both", 0.5, 9), ("below the floor", 1.5, 9), ("too few", 1.5, 1), ("above", 6.0, 9), ("no metric", None, 9)]
    df = spark.createDataFrame([("x", *r) for r in rows], "country string, ds_code string, pct double, n int")
    rule = TierRule(metric="pct", floor=2, cuts=(1, 3, 5), count_col="n", count_min=2)
    got = {r.ds_code: r.tier for r in gate_and_tier(df, rule, ["country"], ["ds_code"]).collect()}
    assert got == {"below the floor": 1, "above": 3}
