"""Who is told of an alert, and which vendors' staff are counted, on made-up stores, vendors and people."""

from __future__ import annotations

import datetime as dt

from storepulse import config
from storepulse.operators.attendance import attendance_vendor
from storepulse.operators.notify import route_alerts

ALERT = (
    "id long, agent string, sub_tab string, ds_code string, vendor_shortcode string, row_key string, tier int, "
    "metric_name string, metric_value double, payload_json string, drafted_at timestamp, status string, draft_id string"
)


def _alert(ident, agent, view, store, vendor, tier, payload):
    return (ident, agent, view, store, vendor, f"k{ident}", tier, "m", 1.0, payload, dt.datetime(2026, 4, 1), "breach", None)


def test_recipients_fall_back_in_order(spark):
    stores = spark.createDataFrame(
        [("S1", "ae", "Ann", "ann@example.com"), ("S2", "ae", None, None)], "ds_code string, country string, am_name string, am_email string"
    )
    vendors = spark.createDataFrame([("ABC01", "abc@example.com")], "shortcode string, vendor_email string")
    rows = [_alert(t, "attendance", "vendor_today", "S1", "ABC01", t, "{}") for t in (1, 2, 3)]
    rows += [
        _alert(4, "attendance", "vendor_today", "S1", "ABC01", 1, '{"vendor_email": "own@example.com"}'),
        _alert(5, "attendance", "vendor_today", "S1", "XYZ01", 1, "{}"),
        _alert(6, "audit", None, "S2", None, 1, '{"lead_email": "lead@example.com"}'),
    ]
    got = {r.id: r for r in route_alerts(spark.createDataFrame(rows, ALERT), stores, vendors).collect()}
    owner = config.ROUTING_OWNER.lower()
    assert [got[t].recipients for t in (1, 2, 3)] == [["abc@example.com"]] * 3
    assert [len(got[t].copies) for t in (1, 2, 3)] == [1, 2, 3]
    assert got[4].recipients == ["own@example.com"]
    assert [x.lower() for x in got[5].recipients] == [owner]
    assert got[6].recipients == [owner, "lead@example.com"]


def test_vendors_out_of_scope_are_left_out_even_when_matched_by_name(spark):
    day = dt.date(2026, 4, 2)
    attendance = spark.createDataFrame(
        [("S1", "ABC0001", "Ana Lima", "Temp", "Punched Properly", None, day), ("S1", "XYZ0002", "Bo Chen", "Temp", "No Punch", None, day),
         ("S1", "INA0003", "Cy Diaz", "Temp", "No Punch", None, day)],
        "wh_code string, employee_id string, name string, HR_Desig string, punch_status string, valid_in_time timestamp, created_date date",
    )
    stores = spark.createDataFrame(
        [("S1", "W1", "Store", "Area", "AE")],
        "partner_wh_code string, wh_code string, ds_name string, area_name_en string, country_code string",
    )
    # Made-up export; the third vendor's capitals fit, but it is inactive.
    staffing = spark.createDataFrame(
        [(1, "worker", "1", "Ana", "Lima", True, None, None, None, None), (2, "worker", "2", "Bo", "Chen", True, None, None, None, None),
         (3, "vendor", "1", "A", "A", True, "ABC01", "A", "a@example.com", "external"), (4, "vendor", "2", "X", "X", True, "XYZ01", "X", "x@example.com", "external"),
         (5, "vendor", "3", "I", "I", False, "INA01", "I", "i@example.com", "external")],
        "id_record long, record string, id_vendor string, first_name string, last_name string, is_active boolean, "
        "shortcode string, vendor_name string, vendor_email string, vendor_type string",
    )
    got = attendance_vendor(attendance, stores, staffing, excluded_ids=(2,)).collect()
    assert [(r.id_vendor, r.rostered, r.present) for r in got] == [(1, 1, 1)]
