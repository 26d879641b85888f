"""Stock on hand, stock adjustments and stock-count adherence per store.

Unit costs are keyed by (country, SKU) and can be as large as the catalogue,
so they are joined by shuffle, never broadcast; facts are aggregated to
(store, SKU) or (store, day) before they meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import normalize_country, pct, ratio_half_up
from storepulse.operators.store_metrics import latest_unit_cost


def _zero_money():
    return F.lit(0).cast("decimal(18,4)")


def inventory_valuation(stock_book: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Per country and store: units on hand, their value at the newest unit cost, and the costed share of units.

    Stock is summed per store and SKU first, so the cost join sees one row per
    pair.  An unknown cost values at 0; ``cost_coverage_pct`` is the percent of
    units that have a cost, to one place, and NULL without units.
    """
    stock = stock_book.where(F.col("record") == "stock")
    per_sku = stock.groupBy(normalize_country("country_code").alias("country"), F.col("warehouse").alias("ds_code"), "sku").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty")
    )
    costs = latest_unit_cost(unit_costs).select("country", "sku", "cost_price")
    agg = per_sku.join(costs, ["country", "sku"], "left").groupBy("country", "ds_code").agg(
        F.sum("qty").alias("live_inv_units"),
        F.round(F.sum(F.col("qty") * F.coalesce("cost_price", _zero_money())), 2).alias("value"),
        F.sum(F.when(F.col("cost_price").isNotNull(), F.col("qty")).otherwise(0)).alias("costed"),
    )
    return agg.select(
        "country", "ds_code", "live_inv_units", F.col("value").cast("double").alias("live_inv_value"),
        pct("costed", "live_inv_units", 1).alias("cost_coverage_pct"),
    )


def _adjustment_days(stock_book: DataFrame, stores_country: DataFrame) -> DataFrame:
    rows = stock_book.where(F.col("record") == "adjustment").withColumnRenamed("warehouse", "ds_code").join(stores_country, "ds_code")

    def total(column: str, empty: Column) -> Column:
        return F.coalesce(F.sum(column), empty)

    agg = rows.groupBy("country", F.col("put_date").alias("day"), "ds_code").agg(
        total("positive_variance_units", F.lit(0)).alias("adj_up_units"),
        total("negative_variance_units", F.lit(0)).alias("adj_down_units"),
        total("positive_variance_value", _zero_money()).alias("up"),
        total("negative_variance_value", _zero_money()).alias("down"),
    )
    return agg.withColumn("adjusted", F.round(F.col("up") + F.col("down"), 2)).where(F.col("adjusted") > 0)


def _stock_share(places: int) -> Column:
    stock = F.col("live_inv_value").cast("decimal(28,2)")
    return ratio_half_up("adjusted", stock, places, num_scale=2, den_scale=2)


def adjustment_rate(stock_book: DataFrame, valuation: DataFrame, stores_country: DataFrame) -> DataFrame:
    """Per country, day and store: upward and downward adjustments and their value over stock value.

    Downward values are added as stored (the feed carries magnitudes).  Only
    days with a positive ``adj_value``; ``adj_pct`` to three places, NULL for a
    store without valued stock, which stays in the result.
    """
    stock = valuation.select("country", "ds_code", "live_inv_value")
    return _adjustment_days(stock_book, stores_country).join(stock, ["country", "ds_code"], "left").select(
        "country", "day", "ds_code", "adj_up_units", "adj_down_units",
        F.round("up", 2).cast("double").alias("adj_up_value"),
        F.round("down", 2).cast("double").alias("adj_down_value"),
        F.col("adjusted").cast("double").alias("adj_value"),
        "live_inv_value",
        _stock_share(3).alias("adj_pct"),
    )


def adjustment_sample(stock_book: DataFrame, valuation: DataFrame, stores_country: DataFrame) -> DataFrame:
    """Calibration sample: each day's adjustment value over current stock value, four places; both positive."""
    stock = valuation.where(F.col("live_inv_value") > 0).select("country", "ds_code", "live_inv_value")
    rows = _adjustment_days(stock_book, stores_country).join(stock, ["country", "ds_code"])
    return rows.select("country", "day", "ds_code", _stock_share(4).alias("value"))


def stocktake_adherence(stock_counts: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Per country, day and store: percent of stock-count jobs and of their lines completed, and the gap.

    A job is a stock-take queue id; it is completed when its status is
    ``completed``, and a line is completed when it was counted (present,
    excess or missing).  Jobs are reduced to one row each before the store
    aggregate, so no distinct count is needed.  Only store-days with
    ``min_jobs`` jobs or more; ``adherence_gap_pct`` = 100 - job percent.
    """
    counted = F.col("job_line_status").isin("present", "excess", "missing")
    jobs = stock_counts.groupBy(
        normalize_country("country_code").alias("country"),
        F.col("created_date").alias("day"),
        F.col("partner_warehouse_code").alias("ds_code"),
        "id_stock_take_job_queue",
    ).agg(
        F.max(F.coalesce(F.col("status_desc") == config.STOCK_JOB_COMPLETED, F.lit(False))).alias("done"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(counted, F.lit(False))).alias("lines_done"),
    )
    agg = jobs.groupBy("country", "day", "ds_code").agg(
        F.count(F.lit(1)).alias("jobs_created"),
        F.count_if("done").alias("jobs_completed"),
        F.sum("lines").cast("long").alias("lines_total"),
        F.sum("lines_done").cast("long").alias("lines_completed"),
    )
    job_pct = pct("jobs_completed", "jobs_created", 1)
    return (
        agg.where(F.col("jobs_created") >= min_jobs)
        .withColumn("job_completion_pct", job_pct)
        .withColumn("line_completion_pct", pct("lines_completed", "lines_total", 1))
        .withColumn("adherence_gap_pct", F.round(F.lit(100.0) - F.col("job_completion_pct"), 1))
    )
