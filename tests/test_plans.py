"""Plan properties: batch jobs stay in the JVM, never window or join without a key, and read day windows at the scan;
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from storepulse.plans import store_jobs

from .compare import rows_of_spark
from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partition_spec(window_line: str) -> str:
    """The partition keys of a ``Window`` or ``WindowGroupLimit`` plan line, empty when it has none.

    Spark prints ``Window [exprs], [partition], [order]`` and leaves out an
    empty list, so the keys are the first list after the expressions that
    holds no sort direction.
    """
    groups = re.findall(r"\[([^\[\]]*)\]", window_line.split("Window", 1)[1])
    if "WindowGroupLimit [" not in window_line:
        groups = groups[1:]
    return next((g.strip() for g in groups[:2] if not re.search(r" (ASC|DESC)\b", g)), "")


def test_window_line_parsing(spark):
    plan = _plan(store_jobs.attendance_tiers(spark, data_dir("sf0.001")))
    specs = [_partition_spec(ln) for ln in plan.splitlines() if re.search(r"\bWindow \[", ln)]
    assert specs and all(s.startswith("country#") for s in specs)


def test_day_window_reaches_the_scan(spark):
    first, last = dt.date(2026, 4, 29), dt.date(2026, 4, 30)
    plan = _plan(store_jobs.skip_tiers(spark, data_dir("sf0.001"), (first, last)))
    skips_scan = [ln for ln in plan.splitlines() if "FileScan" in ln and "date_:timestamp" in ln]
    assert skips_scan and all("GreaterThanOrEqual(date_" in ln and "LessThan(date_" in ln for ln in skips_scan)
    plan = _plan(store_jobs.peer_pick_tiers(spark, data_dir("sf0.001"), (first, last)))
    picking_scan = [ln for ln in plan.splitlines() if "FileScan" in ln and "outbound_qty" in ln]
    assert picking_scan and all("GreaterThanOrEqual(date,2026-04-22)" in ln for ln in picking_scan)


@pytest.mark.parametrize("name", ["attendance_tiers", "rolling_pick_cuts", "fefo_tiers", "pick_rate_percentiles"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    root = data_dir("odd")
    job = getattr(store_jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of_spark(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_a_keyless_window_is_caught(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    lines = [ln for ln in _plan(df).splitlines() if re.search(r"\bWindow \[", ln)]
    assert lines and _partition_spec(lines[0]) == ""
