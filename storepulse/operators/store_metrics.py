"""Store-day metrics of the inventory-health and hygiene monitors.

Every metric aggregates its facts to the store-day (or store-SKU-day) grain
first and only then joins other aggregates or directories, so joins see one
row per key and a busy store is split across tasks by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import normalize_country, pct, ratio_half_up, round_money, utc_day
from storepulse.sources.tables import bounded_broadcast, site_to_store, store_countries


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _contains_any(col: Column, fragments) -> Column:
    out = None
    for frag in fragments:
        out = col.contains(frag) if out is None else (out | col.contains(frag))
    return out


# ---------------------------------------------------------------- skips


def _skip_sums(skips: DataFrame, keys: list[Column]) -> DataFrame:
    reason = F.lower(F.col("reason_"))
    parts = {
        "missing": _contains_any(reason, config.SKIP_MISSING_FRAGMENTS),
        "damaged": _contains_any(reason, config.SKIP_DAMAGED_FRAGMENTS),
        "expired": _contains_any(reason, config.SKIP_EXPIRED_FRAGMENTS),
    }
    return skips.groupBy(*keys).agg(
        F.sum("items").alias("skips"),
        *[F.coalesce(F.sum(F.when(c, F.col("items"))), F.lit(0)).alias(n) for n, c in parts.items()],
    )


def skip_rate_store(skips: DataFrame, picking: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country, day and store: skipped items (and the missing, damaged and expired splits) over picked items.

    A skip's day is the UTC date of its timestamp.  ``skip_pct`` = 100 *
    skips / picked to two places; only store-days with both positive.
    """
    skipped = _skip_sums(skips, [F.col("partner_wh_code").alias("ds_code"), utc_day("date_").alias("day")])
    picked = picking.groupBy(F.col("store").alias("ds_code"), F.col("date").alias("day")).agg(
        F.sum("outbound_qty").alias("picked")
    )
    return (
        skipped.where(F.col("skips") > 0)
        .join(picked.where(F.col("picked") > 0), ["ds_code", "day"])
        .join(store_countries(stores), "ds_code")
        .select(
            "country", "day", "ds_code", "picked", "skips", "missing", "damaged", "expired",
            pct("skips", "picked", 2).alias("skip_pct"),
        )
    )


def skips_by_picker(skips: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country, day, store and picker (a NULL picker is its own group): skipped items by reason."""
    per_picker = _skip_sums(
        skips,
        [F.col("partner_wh_code").alias("ds_code"), utc_day("date_").alias("day"), F.col("skipped_by").alias("picker")],
    )
    return (
        per_picker.where(F.col("skips") > 0)
        .join(store_countries(stores), "ds_code")
        .select("country", "day", "ds_code", "picker", "skips", "missing", "damaged", "expired")
    )


# ---------------------------------------------------------------- complaints


def picked_orders(picking: DataFrame) -> DataFrame:
    """Orders per store and day from the picking feed."""
    return picking.groupBy(F.col("store").alias("ds_code"), F.col("date").alias("day")).agg(
        F.sum("total_orders").alias("orders")
    )


def defect_rate(complaints: DataFrame, picking: DataFrame) -> DataFrame:
    """Per country, day and store: complained-of orders and items, nine breakdowns, and the rate over orders.

    The country is the complaint's own.  ``defect_rate_pct`` = 100 *
    distinct complained orders / orders to three places; only store-days with
    complaints and orders.
    """
    cat = F.col("complain_category")
    reason = F.col("complain_reason")
    dairy = F.lower(F.col("minutes_category_new")).isin(*config.DAIRY_CATEGORIES)
    agg = complaints.groupBy(
        normalize_country("country_code").alias("country"),
        F.col("complain_date").alias("day"),
        F.col("partner_wh_code").alias("ds_code"),
    ).agg(
        F.countDistinct("order_nr").alias("def_orders"),
        F.count(F.lit(1)).alias("def_items"),
        *[_count_if(cat == label).alias(name) for name, label in config.COMPLAINT_CATEGORIES.items()],
        _count_if(reason == config.EXPIRED_REASON).alias("expired"),
        _count_if(reason.isin(*config.NEAR_EXPIRY_REASONS)).alias("near_expiry"),
        _count_if(reason.isin(*config.QUALITY_REASONS) & dairy).alias("dairy_quality"),
    )
    return (
        agg.join(picked_orders(picking).where(F.col("orders") > 0), ["ds_code", "day"])
        .select(
            "country", "day", "ds_code",
            F.col("def_orders").cast("long").alias("def_orders"),
            "def_items", *config.COMPLAINT_CATEGORIES.keys(), "expired", "near_expiry", "dairy_quality",
            "orders",
            pct("def_orders", "orders", 3).alias("defect_rate_pct"),
        )
    )


# ---------------------------------------------------------------- sales and expiry


def store_sales(site_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and GMV per country, day and store, after mapping site codes to store codes.

    Site-days are summed as they occur before the (broadcast) site map is
    joined; sites without a store are dropped.
    """
    per_site = site_sales.groupBy(F.col("wh_code").alias("site_code"), F.col("created_date_uae").alias("day")).agg(
        F.sum("order_nr_cnt").alias("orders"), F.sum("gmv").alias("gmv")
    )
    return (
        per_site.join(site_to_store(stores), "site_code")
        .groupBy("country", "day", "ds_code")
        .agg(F.sum("orders").cast("long").alias("orders"), F.sum("gmv").cast("decimal(28,4)").alias("gmv"))
    )


def latest_expiry_snapshot(expiry_log: DataFrame) -> DataFrame:
    """Rows at the newest ``updated_at`` of each site, SKU and day.

    Exact copies collapse, but distinct rows tied on the newest time all stay.
    The window and the de-duplication share one shuffle on (site, SKU, day).
    A hash leads the window's keys, so that sorting compares numbers and seldom texts.
    """
    keys = ("wh_code", "sku", "date_")
    w = Window.partitionBy("_hash", *keys)
    return (
        expiry_log.withColumn("_hash", F.xxhash64(*keys))
        .withColumn("_newest", F.max("updated_at").over(w))
        .where(F.col("updated_at") == F.col("_newest"))
        .drop("_newest")
        .distinct()
        .drop("_hash")
        .withColumn("country_code", normalize_country("country_code"))
    )


def fefo_rate(
    snapshot: DataFrame,
    sales: DataFrame,
    *,
    exclude_categories: bool = True,
) -> DataFrame:
    """Per country, day and store: expiry-order breaches among the newest log rows, over orders.

    ``snapshot`` is :func:`latest_expiry_snapshot`; ``sales`` is
    :func:`store_sales`.  Beverages and fresh juices are left out unless
    ``exclude_categories`` is false (NULL categories stay).  Units and value sum
    over all rows.  ``fefo_pct_orders`` = 100 * breached / orders to three
    places; only store-days with both positive.
    """
    rows = snapshot
    if exclude_categories:
        rows = rows.where(
            ~F.coalesce(F.lower("category").isin(*config.FEFO_EXCLUDED_CATEGORIES), F.lit(False))
            & ~F.coalesce(F.lower("sub_category").isin(*config.FEFO_EXCLUDED_SUB_CATEGORIES), F.lit(False))
        )
    # Summed by name first: the smallest text of a group needs sorted rows, and a store has few names.
    named = rows.groupBy(F.col("country_code").alias("country"), F.col("date_").alias("day"), "ds_code", "ds_name").agg(
        F.count(F.lit(1)).alias("skus_total"),
        _count_if(F.col("fefo_breach")).alias("skus_breached"),
        F.sum("exp_nl_units").alias("breach_units"),
        F.sum(F.coalesce("ex_nl_value", F.lit(0))).alias("_value"),
    )
    sums = ("skus_total", "skus_breached", "breach_units", "_value")
    agg = named.groupBy("country", "day", "ds_code").agg(F.min("ds_name").alias("ds_name"), *[F.sum(c).alias(c) for c in sums])
    orders = sales.select("ds_code", "day", "orders").where(F.col("orders") > 0)
    return (
        agg.where(F.col("skus_breached") > 0)
        .join(orders, ["ds_code", "day"])
        .select(
            "country", "day", "ds_code", "ds_name", "skus_total", "skus_breached", "breach_units",
            round_money("_value", 2).alias("ex_nl_value"),
            "orders",
            pct("skus_breached", "orders", 3).alias("fefo_pct_orders"),
        )
    )


# ---------------------------------------------------------------- costs and stock counts


def latest_unit_cost(unit_costs: DataFrame) -> DataFrame:
    """Newest positive unit cost per country and SKU; the largest wins within the newest month.

    A single aggregate with ``max(struct(month, cost))`` instead of a ranked
    window: partial aggregation, no sort.
    """
    return (
        unit_costs.where(F.col("cost_price") > 0)
        .groupBy(normalize_country("country_code").alias("country"), "sku")
        .agg(F.max(F.struct("year_month", "cost_price")).alias("m"))
        .select("country", "sku", F.col("m.year_month").alias("year_month"), F.col("m.cost_price").alias("cost_price"))
    )


def stock_variance_value(stock_counts: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Per country, day and store: stock-count variance netted per SKU first, in units and at cost.

    ``missing_qty`` sums the absolute net per SKU (a surplus counts too);
    ``missing_value`` is that times the SKU's latest unit cost (unknown cost is
    0), to two places.  ``missing_value_exact`` keeps the unrounded decimal.
    """
    counted = F.col("status_desc").isin(*config.STOCK_JOB_COUNTED) & F.col("job_line_status").isin(
        *config.STOCK_LINE_COUNTED
    )
    per_sku = stock_counts.groupBy(
        normalize_country("country_code").alias("country"),
        F.col("created_date").alias("day"),
        F.col("partner_warehouse_code").alias("ds_code"),
        F.col("psku_code").alias("sku"),
    ).agg(F.sum("variance_").alias("net"), _count_if(counted).alias("expected"))
    costs = latest_unit_cost(unit_costs).select("country", "sku", "cost_price")
    valued = per_sku.join(costs, ["country", "sku"], "left")
    agg = valued.groupBy("country", "day", "ds_code").agg(
        F.sum("expected").cast("long").alias("expected_qty"),
        F.sum("net").cast("long").alias("net_variance_qty"),
        F.sum(F.abs("net")).cast("long").alias("missing_qty"),
        F.sum(F.abs("net") * F.coalesce("cost_price", F.lit(0).cast("decimal(18,4)"))).alias("missing_value_exact"),
    )
    return agg.withColumn("missing_value_dec", F.round("missing_value_exact", 2)).withColumn(
        "missing_value", F.col("missing_value_dec").cast("double")
    )


def missing_inventory(variance: DataFrame, sales: DataFrame) -> DataFrame:
    """Per country, day and store: missing stock value as a percent of GMV, to three places.

    ``variance`` is :func:`stock_variance_value`; only rows with missing units and GMV.
    """
    return (
        variance.where(F.col("missing_qty") > 0)
        .join(sales.where(F.col("gmv") > 0), ["country", "day", "ds_code"])
        .select(
            "country", "day", "ds_code", "expected_qty", "missing_qty", "missing_value",
            F.col("gmv").cast("double").alias("gmv"),
            ratio_half_up("missing_value_dec", "gmv", 3, num_scale=2, den_scale=4).alias("missing_value_pct"),
        )
    )


# ---------------------------------------------------------------- putaway backlog


def storage_class(src: Column | str = "src_wh_code") -> Column:
    """Storage class from the origin facility code (trimmed, upper-cased prefix); anything else is ``others``."""
    s = F.upper(F.trim(F.col(src) if isinstance(src, str) else src))
    out = None
    for prefix, cls in config.STORAGE_CLASS_PREFIXES.items():
        cond = s.startswith(prefix)
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    return F.coalesce(out, F.lit(config.OTHER_CLASS))


def sla_minutes(cls: Column, limits: dict[str, int], default: int | None = None) -> Column:
    out = None
    for name, minutes in limits.items():
        out = F.when(cls == name, F.lit(minutes)) if out is None else out.when(cls == name, F.lit(minutes))
    return out.otherwise(F.lit(default)) if default is not None else out


def putaway_sla_breach(backlog: DataFrame) -> DataFrame:
    """Per country, day, store and storage class (``others`` left out): pending items and items past the time limit.

    ``breach_qty`` counts lots strictly older than the class limit (NULL age
    never breaches); ``breach_pct`` to one place; only positive pending.
    """
    rows = backlog.withColumn("storage_class", storage_class()).where(F.col("storage_class") != config.OTHER_CLASS)
    limit = sla_minutes(F.col("storage_class"), config.MONITOR_SLA_MINUTES)
    agg = rows.groupBy(
        normalize_country("country_code").alias("country"), F.col("date").alias("day"), "ds_code", "storage_class"
    ).agg(
        F.sum("items_pending").alias("total_pending"),
        F.coalesce(F.sum(F.when(F.col("ageing_in_mins") > limit, F.col("items_pending"))), F.lit(0)).alias("breach_qty"),
    )
    return agg.where(F.col("total_pending") > 0).select(
        "country", "day", "ds_code", "storage_class", "total_pending", "breach_qty",
        pct("breach_qty", "total_pending", 1).alias("breach_pct"),
    )


def backlog_age_buckets(backlog: DataFrame) -> DataFrame:
    """Per country, day and store: pending items aged 0-3 h, 3-6 h and over 6 h, and in total."""
    age = F.col("ageing_in_mins")
    items = F.col("items_pending")

    def band(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, items)), F.lit(0)).cast("long")

    return backlog.groupBy(
        normalize_country("country_code").alias("country"), F.col("date").alias("day"), "ds_code"
    ).agg(
        band((age >= 0) & (age <= 180)).alias("age_0_3h"),
        band((age > 180) & (age <= 360)).alias("age_3_6h"),
        band(age > 360).alias("age_over_6h"),
        F.coalesce(F.sum(items), F.lit(0)).cast("long").alias("total_pending"),
    )


# ---------------------------------------------------------------- audits


AUDIT_FIELDS = (
    "score1", "DS_name", "area_name_en", "Fulfilment_AM", "lead_name", "logistic_head_name",
    "score2", "score3", "score4", "audit_date", "country_code",
)


def _audit_columns(a: str) -> list[Column]:
    scores = F.array(*[f"{a}.score{k}" for k in (1, 2, 3, 4)])
    return [
        F.col(f"{a}.audit_date").alias("audit_date"),
        F.col(f"{a}.DS_name").alias("ds_name"),
        F.col(f"{a}.area_name_en").alias("area_name_en"),
        F.col(f"{a}.Fulfilment_AM").alias("fulfilment_am"),
        F.col(f"{a}.lead_name").alias("lead_name"),
        F.col(f"{a}.logistic_head_name").alias("logistic_head_name"),
        *[F.col(f"{a}.score{k}").alias(f"score{k}") for k in (1, 2, 3, 4)],
        F.size(F.filter(scores, lambda s: s < config.AUDIT_FAIL_CUT)).cast("int").alias("fails_in_4w"),
    ]


def audit_scores(audits: DataFrame, as_of=None) -> DataFrame:
    """Per store: its newest audit with a score (optionally on or before ``as_of``) and failing weekly scores.

    Ties on the newest date go to the lower score, then to the smaller values
    of the remaining columns, through one ``min(struct)`` aggregate.
    ``fails_in_4w`` counts non-null scores below the fail cut among the four.
    """
    scored = audits.where(F.col("score1").isNotNull())
    if as_of is not None:
        scored = scored.where(F.col("audit_date") <= F.lit(as_of))
    newest_first = F.datediff(F.lit("9999-12-31").cast("date"), F.col("audit_date"))
    picked = scored.groupBy("partner_wh_code").agg(F.min(F.struct(newest_first.alias("k"), *AUDIT_FIELDS)).alias("a"))
    return picked.select(normalize_country("a.country_code").alias("country"), F.col("partner_wh_code").alias("ds_code"), *_audit_columns("a"))


def audit_scores_by_day(audits: DataFrame, first, last) -> DataFrame:
    """:func:`audit_scores` as of every ``day`` from ``first`` to ``last``, in one pass.

    Of each store's audits on one date the same one counts as there; it holds
    until the day before the store's next audit, so no days and audits need to
    be compared with each other.
    """
    scored = audits.where(F.col("score1").isNotNull() & (F.col("audit_date") <= F.lit(last)))
    dated = scored.groupBy("partner_wh_code", F.col("audit_date").alias("since")).agg(F.min(F.struct(*AUDIT_FIELDS)).alias("a"))
    until = F.date_sub(F.lead("since").over(Window.partitionBy("partner_wh_code").orderBy("since")), 1)
    held = dated.withColumn("until", F.coalesce(until, F.lit(last))).where(F.col("until") >= F.lit(first))
    days = F.explode(F.sequence(F.greatest("since", F.lit(first)), "until"))
    return held.select(normalize_country("a.country_code").alias("country"), days.alias("day"), F.col("partner_wh_code").alias("ds_code"), *_audit_columns("a"))


def newest_audit_day_scores(audits: DataFrame) -> DataFrame:
    """Scores of every audit on its country's single newest audit date (repeats kept as they occur).

    The newest date per country is a one-row-per-country aggregate, broadcast
    back onto the audits.
    """
    scored = audits.where(F.col("score1").isNotNull()).withColumn("country", normalize_country("country_code"))
    newest = scored.groupBy("country").agg(F.max("audit_date").alias("audit_date"))
    return scored.join(bounded_broadcast(newest), ["country", "audit_date"]).select(
        "country", F.col("partner_wh_code").alias("ds_code"), F.col("score1").alias("value")
    )
