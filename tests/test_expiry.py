"""The newest rows of the expiry log, and the breaches counted from them."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from storepulse.operators import store_metrics as sm
from storepulse.sources.schemas import TABLES

DAY = dt.date(2026, 4, 30)


def log_row(sku, hour, name, units, value, breach=True):
    row = {
        "wh_code": "W1", "sku": sku, "date_": DAY, "updated_at": dt.datetime(2026, 4, 30, hour), "country_code": "ARE", "ds_code": "D1",
        "ds_name": name, "fefo_breach": breach, "exp_nl_units": units, "ex_nl_value": value and Decimal(value),
    }
    return tuple(row.get(c) for c in TABLES["expiry_log"].fieldNames())


def test_a_store_with_two_names_has_one_row_of_its_newest_breaches(spark):
    log = spark.createDataFrame(
        [log_row("a", 1, "Old", 50, "9"), log_row("a", 2, "Quay", 2, "1.5"), log_row("a", 2, "Quay", 2, "1.5"), log_row("b", 1, "Pier", 3, None), log_row("c", 1, "Pier", 4, "2", False)],
        TABLES["expiry_log"],
    )
    sales = spark.createDataFrame([("D1", DAY, 200)], "ds_code string, day date, orders long")
    found = sm.fefo_rate(sm.latest_expiry_snapshot(log), sales).collect()
    assert [tuple(x) for x in found] == [("ae", DAY, "D1", "Pier", 3, 2, 9, 3.5, 200, 1.0)]


def test_the_log_is_sorted_by_a_number_before_its_texts(spark):
    log = spark.createDataFrame([log_row("a", 1, "Quay", 1, "1")], TABLES["expiry_log"])
    plan = sm.latest_expiry_snapshot(log)._jdf.queryExecution().executedPlan().toString()
    first_keys = re.findall(r"Sort \[(\w+)#", plan)
    assert first_keys and "wh_code" not in first_keys
