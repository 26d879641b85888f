"""Hand-made boundary cases for percentiles, routing, escaping, the sweep and the KPI snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse import config
from storepulse.operators import notify
from storepulse.operators.tiering import exact_percentiles

from .conftest import data_dir


def test_nearest_rank_percentiles(spark):
    a = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    b = spark.createDataFrame([("b", float(v)) for v in (1, 2, 3, 4, 5, 6)], "g string, v double")
    got = {r.g: r for r in exact_percentiles(a.unionByName(b), ["g"], "v", [10, 20, 50]).collect()}
    assert got["a"].p50 == 3.0
    assert (got["b"].p10, got["b"].p20, got["b"].p50) == (1.0, 2.0, 3.0)


def test_unknown_store_routes_to_owner_with_all_tier3_copies(spark):
    # Made-up alert at a store that is not in the directory.
    alerts = spark.createDataFrame(
        [(1, "defects", None, "DSAE999999", None, "defects|main|DSAE999999", 3, "defect_rate_pct", 1.2,
          '{"ds_code": "DSAE999999", "country": "ae"}', None, "breach")],
        "id long, agent string, sub_tab string, ds_code string, vendor_shortcode string, row_key string, tier int, "
        "metric_name string, metric_value double, payload_json string, draft_id string, status string",
    ).withColumn("drafted_at", F.current_timestamp())
    directory = spark.createDataFrame([], "ds_code string, country string, am_name string, am_email string, ds_name string")
    row = notify.route_alerts(alerts, directory).first()
    assert row.recipients == [config.ROUTING_OWNER]
    assert row.copies == [
        config.ROUTING_COUNTRY_LEADS["ae"], config.ROUTING_SENIOR_ESCALATION, config.ROUTING_COMMERCIAL, config.ROUTING_OWNER
    ]


def test_html_escape(spark):
    df = spark.createDataFrame([("<b>&\"'",)], "s string")
    assert df.select(notify.html_escape(F.col("s"))).first()[0] == "&lt;b&gt;&amp;&quot;&#39;"


def test_top_drivers_with_an_all_zero_day(spark):
    from storepulse.operators.alerts import top_driver_tiers

    t = dt.datetime(2026, 4, 2, 8, tzinfo=dt.timezone.utc)
    # Made-up ledger rows: one day where every logged value is 0, one day with a clear top store.
    ledger = spark.createDataFrame(
        [(1, "skips", "DSAE000001", 0.0, t), (2, "skips", "DSAE000002", 0.0, t),
         (3, "skips", "DSAE000001", 90.0, t + dt.timedelta(days=1)), (4, "skips", "DSAE000002", 10.0, t + dt.timedelta(days=1))],
        "id long, agent string, ds_code string, metric_value double, drafted_at timestamp",
    )
    got = {(r.day, r.ds_code): r for r in top_driver_tiers(ledger).collect()}
    zero = [r for (d, _), r in got.items() if d == dt.date(2026, 4, 2)]
    assert len(zero) == 2 and all(r.share_pct is None for r in zero)
    top = got[(dt.date(2026, 4, 3), "DSAE000001")]
    assert (top.share_pct, top.share_rank) == (90.0, 1)


def test_outbox_keeps_earlier_notifications(spark, scratch_dir):
    from storepulse.plans import alert_jobs

    path, root = f"{scratch_dir}/outbox", data_dir("sf0.001")
    drafts = alert_jobs.alert_notification_outbox(spark, root, path)
    ids = sorted(r.alert_id for r in drafts.collect())
    alert_jobs.alert_notification_outbox(spark, root, path)
    assert sorted(r.alert_id for r in spark.read.parquet(path).collect()) == ids


def test_vendor_alerts_name_their_vendor(spark):
    # Made-up alert of a vendor, and a store's whose payload holds a value of the wrong kind and a missing one.
    rows = [
        (1, "attendance", "vendor_today", None, "QRS01", "k1", 3, "absent_pct", 50.0, '{"vendor_name": "Quick & Ready", "rostered": 4}', None, "breach"),
        (2, "audit", None, "DSAE000001", None, "k2", 2, "score1", 0.86, '{"score1": 0.86, "score3": "n/a", "tier": "n/a", "country": "ae"}', None, "breach"),
    ]
    alerts = spark.createDataFrame(
        rows, "id long, agent string, sub_tab string, ds_code string, vendor_shortcode string, row_key string, tier int, "
        "metric_name string, metric_value double, payload_json string, draft_id string, status string",
    ).withColumn("drafted_at", F.current_timestamp())
    directory = spark.createDataFrame([], "ds_code string, country string, am_name string, am_email string, ds_name string")
    drafts = {r.alert_id: r for r in notify.notification_outbox(notify.route_alerts(alerts, directory)).collect()}
    assert drafts[1].subject == "[ATTENDANCE][--][Tier 3] vendor_today: QRS01 Quick & Ready"
    assert "QRS01 Quick &amp; Ready, absent_pct = 50.000" in drafts[1].body_html and "null" not in drafts[1].body_html
    assert "<th>Rostered</th><td>4</td>" in drafts[1].body_html
    # Scores that a store lacks are left out.
    assert "Score</th>" in drafts[2].body_html and "Week before" not in drafts[2].body_html
    row = notify.alert_detail(alerts, directory, "audit", None).first()
    assert (row.score1, row.score2, row.score3, row.payload_tier, row.payload_country) == (0.86, None, None, None, "ae")


def test_audits_by_day_equal_those_as_of_each_day(spark):
    from storepulse.operators.store_metrics import audit_scores, audit_scores_by_day
    from storepulse.sources.tables import Tables

    audits = Tables(spark, data_dir("odd")).audits
    first, last = dt.date(2026, 3, 20), dt.date(2026, 4, 12)
    by_day = audit_scores_by_day(audits, first, last)
    for day in (first, dt.date(2026, 4, 1), last):
        want = audit_scores(audits, as_of=day)
        got = by_day.where(F.col("day") == F.lit(day)).select(*want.columns)
        assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
