"""The daily store scorecard: one row per store and day, five measures side by side.

Every fact is reduced to (store, day) on its own before the joins, so each
join is between aggregates whose size is the number of store-days, and the
attendance side (one row per store-day with anybody on the roster) drives
the result.  Missing counts become 0; ratios without a denominator stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import pct, ratio_half_up
from storepulse.operators.attendance import roster_counts, status_flags
from storepulse.sources.tables import bounded_broadcast, store_dim

SCORECARD_CATEGORIES = {**config.COMPLAINT_CATEGORIES, "malfunction": config.COMPLAINT_MALFUNCTION}


def daily_store_scorecard(
    attendance: DataFrame,
    stores: DataFrame,
    picking: DataFrame,
    stock_counts: DataFrame,
    complaints: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    keys = ["ds_code", "day"]
    # Staffing: only a proper punch counts as present here.
    flags = status_flags(present_statuses=(config.PROPER_PUNCH,))
    rows = attendance.select(
        F.col("wh_code").alias("ds_code"), F.col("created_date").alias("day"), "employee_id",
        *[c.alias(n) for n, c in flags.items()],
        F.col("valid_in_time").isNotNull().cast("int").alias("logged"),
    )
    staff = roster_counts(rows, keys)
    logged = (
        rows.where((F.col("logged") == 1) & F.col("employee_id").isNotNull())
        .select(*keys, "employee_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("logged_in"))
    )
    pickers = (
        picking.where(F.col("Employee_ID").isNotNull())
        .select(F.col("store").alias("ds_code"), F.col("date").alias("day"), "Employee_ID").distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("pickers"))
    )
    pick = picking.groupBy(F.col("store").alias("ds_code"), F.col("date").alias("day")).agg(
        F.sum("total_orders").alias("orders"),
        F.sum("outbound_qty").alias("items_picked"),
        F.sum(F.coalesce("outbound_time_picking", F.lit(0))).alias("pick_seconds"),
    )
    # A line counts once its job is done or awaits approval, and the item was there.
    counted = F.col("status_desc").isin(*config.STOCK_JOB_COUNTED) & F.col("job_line_status").isin(*config.STOCK_LINE_COUNTED)
    counts = stock_counts.groupBy(F.col("partner_warehouse_code").alias("ds_code"), F.col("created_date").alias("day")).agg(
        F.count_if(counted).alias("lines_counted"),
        F.sum("variance_").alias("net_variance"),
        F.sum(F.when(F.col("variance_") > 0, F.col("variance_")).otherwise(0)).alias("positive_variance"),
        F.sum(F.when(F.col("variance_") < 0, F.col("variance_")).otherwise(0)).alias("negative_variance"),
    )
    cat = F.col("complain_category")
    defects = complaints.groupBy(F.col("partner_wh_code").alias("ds_code"), F.col("complain_date").alias("day")).agg(
        *[F.count_if(cat == label).alias(f"def_{name}") for name, label in SCORECARD_CATEGORIES.items()],
    )
    def_orders = (
        complaints.select(F.col("partner_wh_code").alias("ds_code"), F.col("complain_date").alias("day"), "order_nr")
        .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("defective_orders"))
    )
    inbound = sessions.groupBy(*keys).agg(F.sum("completed_count").alias("inbound_units"), F.countDistinct("id_user").alias("inbound_users"))

    card = staff.where(F.col("active") > 0)
    for part in (logged, pick, pickers, counts, defects, def_orders, inbound):
        card = card.join(part, keys, "left")
    dim = bounded_broadcast(store_dim(stores).select("ds_code", "country", "ds_name"))
    card = card.join(dim, "ds_code", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = card.select(
        "country", "day", "ds_code", "ds_name",
        z("rostered").alias("rostered"), z("present").alias("present"),
        pct(F.greatest(F.col("present"), F.lit(0)), "rostered", 2).alias("present_pct"),
        z("logged_in").alias("logged_in"),
        z("orders").alias("orders"), z("items_picked").alias("items_picked"), z("pickers").alias("pickers"),
        ratio_half_up(z("items_picked"), z("orders"), 2, mult=1).alias("items_per_order"),
        ratio_half_up(z("items_picked"), z("present"), 0, mult=1).alias("items_per_present"),
        ratio_half_up(z("items_picked"), z("pick_seconds"), 0, mult=3600).alias("iph"),
        z("inbound_units").alias("inbound_units"),
        z("inbound_users").alias("inbound_users"),
        z("lines_counted").alias("lines_counted"), z("net_variance").alias("net_variance"),
        z("positive_variance").alias("positive_variance"), z("negative_variance").alias("negative_variance"),
        pct(F.abs(z("net_variance")), z("lines_counted"), 2).alias("variance_pct"),
        *[z(f"def_{n}").alias(f"def_{n}") for n in SCORECARD_CATEGORIES],
        z("defective_orders").alias("defective_orders"),
        pct(z("defective_orders"), z("orders"), 2).alias("defect_rate_pct"),
    )
    # No global sort: a table has no row order, and a report sorts what it reads.
    return out
