"""Jobs without a SQL statement, checked against a direct computation in Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from storepulse.operators.inventory import stocktake_adherence
from storepulse.plans import store_jobs

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_percentiles_are_sample_members_within_one_percent_rank(spark, scale):
    root = data_dir(scale)
    sample = defaultdict(list)
    for r in store_jobs.pick_rate_worker(spark, root).where("iph IS NOT NULL").collect():
        sample[(r.country, r.day)].append(r.iph)
    got = store_jobs.approx_pick_rate_percentiles(spark, root).collect()
    assert {(r.country, r.day) for r in got} == set(sample)
    for r in got:
        values = sorted(sample[(r.country, r.day)])
        n = len(values)
        assert r.n == n
        for p, v in ((50, r.p50), (95, r.p95)):
            assert v in values
            exact = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n, (r.country, r.day, p)


def _pct(a: int, b: int) -> float:
    """Half-up percent to one place, in integers."""
    return ((2 * 1000 * a + b) // (2 * b)) / 10


def test_stocktake_adherence_matches_a_direct_count(spark):
    day = dt.date(2026, 4, 2)
    rows = []
    # Made-up stock-take lines. Store A: six jobs, four completed; lines of mixed status.
    for job in range(6):
        status = "completed" if job < 4 else "pending_approval"
        for line, line_status in enumerate(["present", "missing", "not_counted", None]):
            rows.append(("DSAE000001", "p1", day, " AE ", 1, 100 + job, status, line_status, 0))
    # Odd rows: an exact repeat, a job whose status is NULL, a cancelled job with one line.
    rows.append(rows[0])
    rows.append(("DSAE000001", "p2", day, "ae", None, 200, None, "excess", 3))
    rows.append(("DSAE000001", "p3", day, "ARE", 2, 201, "cancelled", None, 0))
    # Store B: four jobs only, below the five-job minimum.
    for job in range(4):
        rows.append(("DSSA000002", "p1", day, "SA", 1, 300 + job, "completed", "present", 0))
    df = spark.createDataFrame(
        rows,
        "partner_warehouse_code string, psku_code string, created_date date, country_code string, id_user long, "
        "id_stock_take_job_queue long, status_desc string, job_line_status string, variance_ long",
    )
    got = {r.ds_code: r for r in stocktake_adherence(df).collect()}
    assert set(got) == {"DSAE000001"}
    a = got["DSAE000001"]
    # Direct count: 8 jobs (6 + two odd ones), 4 completed; 26 lines (24 + repeat + 2), counted ones below.
    lines = [r for r in rows if r[0] == "DSAE000001"]
    jobs = {r[5] for r in lines}
    done = {r[5] for r in lines if r[6] == "completed"}
    counted = [r for r in lines if r[7] in ("present", "excess", "missing")]
    assert (a.country, a.day) == ("ae", day)
    assert (a.jobs_created, a.jobs_completed) == (len(jobs), len(done))
    assert (a.lines_total, a.lines_completed) == (len(lines), len(counted))
    assert a.job_completion_pct == _pct(len(done), len(jobs))
    assert a.line_completion_pct == _pct(len(counted), len(lines))
    assert a.adherence_gap_pct == round(100 - _pct(len(done), len(jobs)), 1)
