"""Declared schemas of every input feed and state table.

Reading with a declared schema means a renamed or missing column fails when
the plan is analysed, not silently as a NULL metric.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS, DBL, I, B = StringType(), LongType(), DateType(), TimestampType(), DoubleType(), IntegerType(), BooleanType()

STORES = _schema(
    ("partner_wh_code", S), ("wh_code", S), ("id_warehouse", L), ("ds_name", S), ("area_name_en", S),
    ("city", S), ("country_code", S), ("ds_status", S), ("am_name", S), ("am_email", S),
)
ATTENDANCE = _schema(
    ("wh_code", S), ("employee_id", S), ("name", S), ("HR_Desig", S), ("punch_status", S),
    ("valid_in_time", TS), ("created_date", D),
)
PICKING = _schema(
    ("store", S), ("date", D), ("Employee_ID", S), ("user_name", S), ("designation", S),
    ("total_orders", L), ("outbound_qty", L), ("outbound_time_picking", L), ("loaded_at", TS),
)
SKIPS = _schema(("partner_wh_code", S), ("date_", TS), ("skipped_by", S), ("reason_", S), ("items", L))
COMPLAINTS = _schema(
    ("partner_wh_code", S), ("order_nr", S), ("complain_date", D), ("country_code", S),
    ("complain_category", S), ("complain_reason", S), ("minutes_category_new", S),
)
EXPIRY_LOG = _schema(
    ("wh_code", S), ("sku", S), ("date_", D), ("updated_at", TS), ("country_code", S), ("ds_code", S),
    ("ds_name", S), ("category", S), ("sub_category", S), ("fefo_breach", B), ("exp_nl_units", L),
    ("ex_nl_value", MONEY),
)
SITE_SALES = _schema(("wh_code", S), ("created_date_uae", D), ("order_nr_cnt", L), ("gmv", MONEY))
UNIT_COSTS = _schema(("sku", S), ("country_code", S), ("year_month", I), ("cost_price", MONEY))
BACKLOG = _schema(
    ("ds_code", S), ("ds_name", S), ("src_wh_code", S), ("date", D), ("country_code", S),
    ("ageing_in_mins", L), ("items_pending", L),
)
STOCK_COUNTS = _schema(
    ("partner_warehouse_code", S), ("psku_code", S), ("created_date", D), ("country_code", S),
    ("id_user", L), ("id_stock_take_job_queue", L), ("status_desc", S), ("job_line_status", S),
    ("variance_", L),
)
AUDITS = _schema(
    ("partner_wh_code", S), ("DS_name", S), ("area_name_en", S), ("Fulfilment_AM", S), ("lead_name", S),
    ("logistic_head_name", S), ("score1", DBL), ("score2", DBL), ("score3", DBL), ("score4", DBL),
    ("fail_status", S), ("audit_date", D), ("country_code", S),
)
ALERT_LEDGER = _schema(
    ("id", L), ("agent", S), ("sub_tab", S), ("ds_code", S), ("vendor_shortcode", S), ("row_key", S),
    ("tier", I), ("metric_name", S), ("metric_value", DBL), ("contribution_pct", DBL), ("payload_json", S),
    ("drafted_at", TS), ("draft_id", S), ("status", S),
)

PUTAWAY = _schema(
    ("dist_partner_code", S), ("feed", S), ("date", TS), ("id_user", L), ("completed_count", L), ("total_sec", L),
    ("country_code", L),
)
STOCK_BOOK = _schema(
    ("warehouse", S), ("sku", S), ("record", S), ("put_date", D), ("country_code", S), ("location", S), ("qty", L),
    ("positive_variance_units", L), ("negative_variance_units", L), ("positive_variance_value", MONEY),
    ("negative_variance_value", MONEY),
)
STAFFING_EXPORT = _schema(
    ("id_record", L), ("record", S), ("id_vendor", S), ("first_name", S), ("last_name", S), ("is_active", B),
    ("shortcode", S), ("vendor_name", S), ("vendor_email", S), ("vendor_type", S),
)
ORDER_TIMELINE = _schema(
    ("id_order", L), ("ds_code", S), ("date_", D), ("country_code", S), ("fulfilling_at", TS), ("fulfilled_at", TS),
    ("delivered_at", TS),
)

# Tables that some deployments have and others do not.
ACTIONS = _schema(
    ("id", L), ("action_type", S), ("agent", S), ("row_key", S), ("alert_id", L), ("draft_id", S),
    ("created_at", TS),
)
RUN_EVENTS = _schema(
    ("run_id", S), ("agent", S), ("report_day", D), ("event", S), ("at", TS), ("rows_scanned", L), ("t1_count", L),
    ("t2_count", L), ("t3_count", L), ("error_message", S),
)
PICK_CUTS = _schema(
    ("country", S), ("day", D), ("bucket", S), ("valid_from", TS), ("n", L), ("p10", DBL), ("p20", DBL), ("p50", DBL),
)

TABLES: dict[str, StructType] = {
    "stores": STORES,
    "attendance": ATTENDANCE,
    "picking": PICKING,
    "skips": SKIPS,
    "complaints": COMPLAINTS,
    "expiry_log": EXPIRY_LOG,
    "site_sales": SITE_SALES,
    "unit_costs": UNIT_COSTS,
    "backlog": BACKLOG,
    "stock_counts": STOCK_COUNTS,
    "audits": AUDITS,
    "alert_ledger": ALERT_LEDGER,
    "putaway": PUTAWAY,
    "stock_book": STOCK_BOOK,
    "staffing_export": STAFFING_EXPORT,
    "order_timeline": ORDER_TIMELINE,
    "actions": ACTIONS,
}
