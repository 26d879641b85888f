"""Reading a day window gives the same rows as computing every day and keeping the window's days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import store_jobs as J

from .compare import rows_of_spark
from .conftest import data_dir

WINDOWED_JOBS = (
    "attendance_store",
    "attendance_tiers",
    "pick_rate_store",
    "peer_pick_tiers",
    "skip_rate_store",
    "skips_by_picker",
    "skip_tiers",
    "picker_skip_tiers",
    "defect_tiers",
    "fefo_tiers",
    "missing_inventory_tiers",
    "putaway_breach_tiers",
    "stocktake_adherence",
    "dist_attendance",
    "dist_pick_rate",
    "dist_skip_rate",
    "dist_defect_rate",
    "dist_fefo_rate",
    "dist_missing_inventory",
    "dist_stocktake_gap",
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WINDOWED_JOBS)
def test_window_equals_filtered_history(spark, scale, name):
    root = data_dir(scale)
    first, last = dt.date(2026, 4, 12), dt.date(2026, 4, 13)
    job = getattr(J, name)
    whole = job(spark, root).where(F.col("day").between(F.lit(first), F.lit(last)))
    windowed = job(spark, root, (first, last))
    assert windowed.columns == whole.columns
    assert rows_of_spark(windowed) == rows_of_spark(whole)


def test_window_on_timestamps_uses_utc_days(spark):
    from storepulse.sources.tables import day_window_filter

    # Made-up skip times around midnight UTC.
    df = spark.createDataFrame(
        [(dt.datetime(2026, 4, 12, 23, 59, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 4, 13, 0, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 4, 14, 0, 0, tzinfo=dt.timezone.utc),)],
        "date_ timestamp",
    )
    kept = day_window_filter(df, "date_", dt.date(2026, 4, 13), dt.date(2026, 4, 13)).collect()
    assert [r.date_.astimezone(dt.timezone.utc).day for r in kept] == [13]
