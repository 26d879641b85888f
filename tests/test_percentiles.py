"""Exact percentiles equal a brute-force nearest-rank pick, for any number of value bins."""

from __future__ import annotations

import random

import pytest

from storepulse.operators.tiering import exact_percentiles

PS = [5, 10, 20, 50, 75, 90, 95, 99]


def _brute(values, p):
    values = sorted(values)
    return values[round(p / 100 * (len(values) - 1))]


@pytest.mark.parametrize("bins", [2, 16, 256])
def test_binned_percentiles_equal_brute_force(spark, bins):
    rnd = random.Random(11)
    rows = []
    for group, size in [("one", 1), ("two", 2), ("four", 4), ("wide", 3000)]:
        rows += [(group, round(rnd.random() * 100, 2)) for _ in range(size)]
    # A group where one value holds most rows, and ties across bin edges.
    rows += [("hot", rnd.choice([0.0, 0.0, 0.0, 1.5, 2.25])) for _ in range(2000)]
    rows += [("one", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", PS, bins=bins).collect()}
    assert "nulls" not in got
    for group in ("one", "two", "four", "wide", "hot"):
        values = [v for g, v in rows if g == group and v is not None]
        assert got[group].n == len(values)
        for p in PS:
            assert getattr(got[group], f"p{p}") == _brute(values, p), (group, p)


def test_integer_values(spark):
    df = spark.createDataFrame([("x", v) for v in (5, 1, 4, 2, 3, 3)], "g string, v long")
    row = exact_percentiles(df, ["g"], "v", [50, 99], bins=4).first()
    assert (row.n, row.p50, row.p99) == (6, 3, 5)


def test_nearest_rank_option(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(1, 21)], "g string, v double")
    row = exact_percentiles(df, ["g"], "v", [5, 50, 95, 100], rank="nearest", bins=4).first()
    # ceil(p/100 * 20): ranks 1, 10, 19, 20.
    assert (row.p5, row.p50, row.p95, row.p100) == (1.0, 10.0, 19.0, 20.0)
