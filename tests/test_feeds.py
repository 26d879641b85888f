"""Jobs over feeds outside the core tables, on small made-up inputs checked by direct computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from storepulse.operators.alerts import alert_status
from storepulse.operators.attendance import vendor_match_rate
from storepulse.operators.inventory import adjustment_rate, inventory_valuation
from storepulse.operators.picking import putaway_rate_store, putaway_sessions

UTC = dt.timezone.utc


def _stores(spark):
    # Made-up directory: one store repeated as an exact copy, a three-letter country spelling.
    return spark.createDataFrame(
        [("DSAE000001", "WAE000001", 1, "Store 1", "Area 1", "Dubai", " ARE ", "Live", "am", "am@example.com"),
         ("DSAE000001", "WAE000001", 1, "Store 1", "Area 1", "Dubai", " ARE ", "Live", "am", "am@example.com"),
         ("DSSA000002", "WSA000002", 2, "Store 2", "Area 2", "Riyadh", "sa", "Live", "am", "am@example.com")],
        "partner_wh_code string, wh_code string, id_warehouse long, ds_name string, area_name_en string, city string, "
        "country_code string, ds_status string, am_name string, am_email string",
    )


def test_putaway_rate_store_matches_direct_sums(spark):
    # Made-up sessions: two users at store 1, a late-evening UTC one, a zero-second day, an unknown store, and a
    # shared feed whose rows count for the countries without a feed of their own only.
    rows = [
        ("DSAE000001", "own", dt.datetime(2026, 4, 2, 6, 0, tzinfo=UTC), 11, 120, 3600, None),
        ("DSAE000001", "own", dt.datetime(2026, 4, 2, 23, 59, tzinfo=UTC), 12, 30, 600, None),
        ("DSAE000001", "own", dt.datetime(2026, 4, 2, 8, 0, tzinfo=UTC), 11, 10, 0, None),
        ("DSAE000001", "own", dt.datetime(2026, 4, 3, 0, 0, tzinfo=UTC), None, 50, 900, None),
        ("DSSA000002", "own", dt.datetime(2026, 4, 2, 9, 0, tzinfo=UTC), 21, 40, 0, None),
        ("DSXX999999", "own", dt.datetime(2026, 4, 2, 9, 0, tzinfo=UTC), 31, 40, 100, None),
        ("DSAE000001", "shared", dt.datetime(2026, 4, 2, 9, 0, tzinfo=UTC), 11, 99, 99, 1),
        ("DSEG000003", "shared", dt.datetime(2026, 4, 2, 9, 0, tzinfo=UTC), 41, None, 60, 3),
    ]
    putaway = spark.createDataFrame(
        rows, "dist_partner_code string, feed string, date timestamp, id_user long, completed_count long, total_sec long, country_code long"
    )
    got = {(r.ds_code, r.day): r for r in putaway_rate_store(putaway_sessions(putaway, _stores(spark))).collect()}
    want = defaultdict(lambda: [0, 0, set()])
    for code, feed, ts, user, qty, sec, country in rows:
        if code == "DSXX999999" or (feed == "shared" and country != 3):
            continue
        w = want[(code, ts.astimezone(UTC).date())]
        w[0] += qty or 0
        w[1] += sec
        if user is not None:
            w[2].add(user)
    want = {k: v for k, v in want.items() if v[1] > 0}
    assert set(got) == set(want)
    for key, (qty, sec, users) in want.items():
        r = got[key]
        assert r.country == ("eg" if key[0] == "DSEG000003" else "ae")
        assert (r.inbound_qty, r.inbound_time, r.jobs) == (qty, sec, len(users))
        assert abs(r.iph - 3600 * qty / sec) < 1e-9


def test_alert_status_takes_the_newest_valid_action(spark):
    t0 = dt.datetime(2026, 4, 20, 8, 0, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    # Made-up ledger rows and user actions on them.
    ledger = spark.createDataFrame(
        [(i, "skips", "store", f"DSAE00000{i}", f"skips|store|DSAE00000{i}", 3, t0, None, "breach") for i in (1, 2, 3, 4)],
        "id long, agent string, sub_tab string, ds_code string, row_key string, tier int, drafted_at timestamp, "
        "draft_id string, status string",
    )
    actions = spark.createDataFrame(
        [
            (10, "draft", "skips", "k1", 1, "d-1", t0 + hour),
            (11, "sent", "skips", "k1", 1, "d-1", t0 + 2 * hour),
            (20, "draft", "skips", "k2", 2, "d-2", t0 + hour),
            (21, "draft", "skips", "k2", 2, "d-2b", t0 + 3 * hour),  # a refused second draft
            (30, "draft", "skips", "k3", 3, "d-3", t0 + hour),
            (31, "dismissed", "skips", "k3", 3, "d-3", t0 + 2 * hour),
            (32, "sent", "skips", "k3", 3, "d-3", t0 + 4 * hour),
            (40, "sent", "skips", "k4", None, None, t0 + hour),  # no alert id: ignored
        ],
        "id long, action_type string, agent string, row_key string, alert_id long, draft_id string, created_at timestamp",
    )
    got = {r.id: (r.status, r.draft_id) for r in alert_status(ledger, actions).collect()}
    assert got == {1: ("sent", "d-1"), 2: ("draft", "d-2"), 3: ("sent", "d-3"), 4: ("breach", None)}


def test_vendor_match_rate_counts_each_person_once_by_best_method(spark):
    day = dt.date(2026, 4, 2)
    # Made-up temp staff: matched by name, by id prefix only, unmatched, a name match on one punch only,
    # a core worker (not temp) and a temp row without an employee id.
    punches = [
        ("DSAE000001", "ABC0001", "Ana Lima", "Picker Temp", "Punched Properly", day),
        ("DSAE000001", "ABC0001", " ana  lima", "Picker Temp", "No Punch", day + dt.timedelta(days=1)),
        ("DSAE000001", "ABC0002", "Bo Chen", "picker TEMP", "Punched Properly", day),
        ("DSAE000001", "XYZ0003", "Cy Diaz", "Temp Loader", "No Punch", day),
        ("DSAE000001", "XYZ0004", "Di Eve", "Temp Loader", "Punched Properly", day),
        ("DSAE000001", "XYZ0004", "DI EVE", "Temp Loader", "Punched Properly", day + dt.timedelta(days=1)),
        ("DSAE000001", "E0005", "Ed Fox", "Picker", "Punched Properly", day),
        ("DSAE000001", None, "Fa Gu", "Picker Temp", "Punched Properly", day),
        ("DSSA000002", "ABC0006", "Gil Ho", "Temp Picker", "Week Off", day),
    ]
    attendance = spark.createDataFrame(
        [(w, e, n, d, s, None, c) for w, e, n, d, s, c in punches],
        "wh_code string, employee_id string, name string, HR_Desig string, punch_status string, "
        "valid_in_time timestamp, created_date date",
    )
    # Made-up export: workers' accounts, and vendors of which one is inactive.
    staffing = spark.createDataFrame(
        [(1, "worker", "1001", "Ana", "Lima", True, None, None, None, None), (2, "worker", "1002", "Di", "Eve", True, None, None, None, None),
         (3, "worker", "1002", "Gil", "Ho", False, None, None, None, None), (4, "vendor", "1001", "A", "B", True, "ABC01", "ABC Staffing", "abc@example.com", "external"),
         (5, "vendor", "1002", "C", "D", True, "QRS01", "QRS Staffing", "qrs@example.com", "external"),
         (6, "vendor", "1003", "E", "F", False, "XYZ01", "XYZ Staffing", "xyz@example.com", "external")],
        "id_record long, record string, id_vendor string, first_name string, last_name string, is_active boolean, "
        "shortcode string, vendor_name string, vendor_email string, vendor_type string",
    )
    got = {r.country: r for r in vendor_match_rate(attendance, _stores(spark), staffing).collect()}
    ae, sa = got["ae"], got["sa"]
    # ae: ABC0001 by name (its first row), ABC0002 by prefix, XYZ0003 unknown (its vendor is inactive), XYZ0004 by name.
    assert (ae.temp_staff, ae.by_name, ae.by_id_prefix, ae.unknown) == (4, 2, 1, 1)
    assert (ae.name_pct, ae.id_prefix_pct, ae.unknown_pct) == (50.0, 25.0, 25.0)
    # sa: the only name match is an inactive account, so the id prefix decides.
    assert (sa.temp_staff, sa.by_name, sa.by_id_prefix, sa.unknown) == (1, 0, 1, 0)


def test_inventory_valuation_uses_the_newest_positive_cost(spark):
    from decimal import Decimal

    # Made-up stock lines: one SKU over two sites of a store, a SKU without a cost, another country's cost.
    inventory = spark.createDataFrame(
        [("DSAE000001", "sku1", "stock", 10, "AE"), ("DSAE000001", "sku1", "stock", 5, " ae"),
         ("DSAE000001", "sku2", "stock", 4, "AE"), ("DSAE000001", "sku3", "stock", 1, "ARE"),
         ("DSSA000002", "sku1", "stock", 2, "SA"), ("DSSA000002", "sku1", "adjustment", 9, "SA")],
        "warehouse string, sku string, record string, qty long, country_code string",
    )
    # Made-up costs: a newer month wins; zero, negative and NULL costs never count; sa has no cost for sku1.
    costs = spark.createDataFrame(
        [("sku1", "AE", 202601, Decimal("2.0000")), ("sku1", "AE", 202603, Decimal("3.5000")),
         ("sku1", "AE", 202604, Decimal("0.0000")), ("sku2", "AE", 202602, Decimal("-1.0000")),
         ("sku2", "AE", 202601, None), ("sku3", "AE", 202602, Decimal("1.2500")),
         ("sku1", "EG", 202604, Decimal("9.0000"))],
        "sku string, country_code string, year_month int, cost_price decimal(18,4)",
    )
    got = {r.ds_code: r for r in inventory_valuation(inventory, costs).collect()}
    ae, sa = got["DSAE000001"], got["DSSA000002"]
    # ae: sku1 15 units at 3.5, sku2 4 units uncosted, sku3 1 unit at 1.25.
    assert (ae.country, ae.live_inv_units) == ("ae", 20)
    assert ae.live_inv_value == 15 * 3.5 + 1.25
    assert ae.cost_coverage_pct == 80.0
    assert (sa.country, sa.live_inv_units, sa.live_inv_value, sa.cost_coverage_pct) == ("sa", 2, 0.0, 0.0)


def test_adjustment_rate_over_stock_value(spark):
    from decimal import Decimal

    # Made-up valuation, store countries and adjustment lines.
    valuation = spark.createDataFrame(
        [("ae", "DSAE000001", 200.0)], "country string, ds_code string, live_inv_value double"
    )
    countries = spark.createDataFrame([("DSAE000001", "ae"), ("DSAE000003", "ae")], "ds_code string, country string")
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    adjustments = spark.createDataFrame(
        [("DSAE000001", "adjustment", d1, "a", 3, 0, Decimal("1.5000"), Decimal("0.0000")),
         ("DSAE000001", "adjustment", d1, "b", 0, 2, Decimal("0.0000"), Decimal("2.0050")),
         ("DSAE000001", "adjustment", d2, "a", 0, 0, Decimal("0.0000"), Decimal("0.0000")),  # nothing moved: no row
         ("DSAE000003", "adjustment", d1, "a", 1, 0, Decimal("4.0000"), None),  # no valued stock: percent is NULL
         ("DSXX000009", "adjustment", d1, "a", 1, 0, Decimal("4.0000"), None)],  # unknown store: dropped
        "warehouse string, record string, put_date date, sku string, positive_variance_units long, "
        "negative_variance_units long, positive_variance_value decimal(18,4), negative_variance_value decimal(18,4)",
    )
    got = {(r.ds_code, r.day): r for r in adjustment_rate(adjustments, valuation, countries).collect()}
    assert set(got) == {("DSAE000001", d1), ("DSAE000003", d1)}
    a = got[("DSAE000001", d1)]
    assert (a.adj_up_units, a.adj_down_units, a.adj_up_value, a.adj_down_value) == (3, 2, 1.5, 2.01)
    assert a.adj_value == 3.51 and a.live_inv_value == 200.0
    assert a.adj_pct == 1.755  # 100 * 3.51 / 200, three places
    b = got[("DSAE000003", d1)]
    assert b.adj_value == 4.0 and b.live_inv_value is None and b.adj_pct is None
