"""From a logged alert to a notification: recipients, subject and body, and the detail view.

Directories are small and broadcast only behind a proven row bound; the
ledger side never shuffles for them.  Lists keep their order and lose blanks
and repeats with ``filter`` and ``array_distinct``; text from payloads is
HTML-escaped before it enters a body.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import config
from storepulse.sources.tables import bounded_broadcast

PAYLOAD_MAP = "map<string,string>"


def payload_map(col: str = "payload_json") -> Column:
    """The payload as a string map; NULL when the text is not valid JSON."""
    return F.from_json(F.col(col), PAYLOAD_MAP, {"mode": "PERMISSIVE"})


def _clean_list(*items: Column) -> Column:
    """Ordered list without NULLs, blanks or repeats."""
    arr = F.array(*[i.cast("string") for i in items])
    kept = F.filter(arr, lambda x: x.isNotNull() & (F.trim(x) != F.lit("")))
    return F.array_distinct(F.transform(kept, lambda x: F.lower(F.trim(x))))


def _filled(text: Column) -> Column:
    """``text``, or NULL when it is blank."""
    return F.when(F.trim(text) != "", text)


def _country_lead(country: Column) -> Column:
    pairs = []
    for code, address in config.ROUTING_COUNTRY_LEADS.items():
        pairs += [F.lit(code), F.lit(address)]
    return F.element_at(F.create_map(*pairs), country)


def routing_role(agent: Column, view: Column) -> Column:
    """Which routing policy an alert follows: vendor, attendance, audit, commercial or default."""
    v = F.lower(F.coalesce(view, F.lit("")))
    return (
        F.when((agent == "attendance") & v.startswith("vendor"), F.lit("vendor"))
        .when((agent == "attendance") & (v.startswith("core") | v.startswith("temp")), F.lit("attendance"))
        .when(agent == "audit", F.lit("audit"))
        .when(agent.isin(*config.COMMERCIAL_MONITORS), F.lit("commercial"))
        .otherwise(F.lit("default"))
    )


def route_alerts(alerts: DataFrame, store_dir: DataFrame, vendor_dir: DataFrame | None = None) -> DataFrame:
    """Per alert: ordered recipient and copy lists by the monitor's role policy.

    ``store_dir`` is a cleaned store directory (ds_code, country, am_email and
    optional lead and logistics addresses); ``vendor_dir`` maps a vendor short
    code to its address, which serves where the alert itself names none.  A
    missing first recipient falls back to the owner, who is also always the
    last copy; for an audit alert the owner stands in for the area manager.
    """
    keep = ["ds_code", "country", "am_name", "am_email"]
    optional = [c for c in ("lead_email", "logistics_email") if c in store_dir.columns]
    dim = bounded_broadcast(store_dir.select(*keep, *optional).withColumnRenamed("country", "dir_country"))
    rows = alerts.join(dim, "ds_code", "left").withColumn("_p", payload_map())
    if vendor_dir is not None:
        vend = bounded_broadcast(
            vendor_dir.select(
                F.col("shortcode").alias("vendor_shortcode"), F.col("vendor_email").alias("dir_vendor_email"),
                (F.col("vendor_name") if "vendor_name" in vendor_dir.columns else F.lit(None).cast("string")).alias("vendor_name"),
            )
        )
        rows = rows.join(vend, "vendor_shortcode", "left")
    else:
        rows = rows.withColumn("dir_vendor_email", F.lit(None).cast("string")).withColumn("vendor_name", F.lit(None).cast("string"))

    role = routing_role(F.col("agent"), F.col("sub_tab"))
    country = F.coalesce(F.col("dir_country"), F.lower(F.col("_p")["country"]))
    tier = F.col("tier")
    owner = F.lit(config.ROUTING_OWNER)
    lead = _country_lead(country)
    senior = F.lit(config.ROUTING_SENIOR_ESCALATION)
    att_esc = F.lit(config.ROUTING_ATTENDANCE_ESCALATION)
    commercial = F.lit(config.ROUTING_COMMERCIAL)
    lead_mail = F.col("lead_email") if "lead_email" in optional else F.col("_p")["lead_email"]
    logistics_mail = F.col("logistics_email") if "logistics_email" in optional else F.col("_p")["logistics_email"]

    to = (
        F.when(role == "vendor", _clean_list(F.coalesce(_filled(F.col("_p")["vendor_email"]), F.col("dir_vendor_email"))))
        .when(role == "audit", _clean_list(F.coalesce(_filled(F.col("am_email")), owner), lead_mail, logistics_mail))
        .otherwise(_clean_list(F.col("am_email")))
    )
    to = F.when(F.size(to) > 0, to).otherwise(F.array(owner))

    def at(k: int, value: Column) -> Column:
        return F.when(tier >= k, value)

    cc = (
        F.when(role == "vendor", _clean_list(at(2, lead), at(3, att_esc), owner))
        .when(role == "attendance", _clean_list(at(2, lead), at(3, att_esc), at(3, senior), owner))
        .when(role == "audit", _clean_list(at(1, lead), at(3, senior), owner))
        .when(role == "commercial", _clean_list(at(2, lead), at(3, senior), at(3, commercial), owner))
        .otherwise(_clean_list(at(2, lead), at(3, senior), owner))
    )
    return rows.select(
        "id", "agent", "sub_tab", "ds_code", "row_key", "tier", "metric_name", "metric_value", "drafted_at",
        "draft_id", "status", "payload_json", country.alias("country"), role.alias("routing_role"),
        to.alias("recipients"), cc.alias("copies"), "vendor_shortcode", F.coalesce(F.col("_p")["vendor_name"], "vendor_name").alias("vendor_name"),
    )


def html_escape(col: Column) -> Column:
    """Escape the five HTML-special characters, ampersand first."""
    out = F.regexp_replace(col, "&", "&amp;")
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.regexp_replace(out, ch, ent)
    return out


@dataclass(frozen=True)
class Layout:
    """What a monitor's message says: a headline, and payload fields with their labels, in order."""

    headline: str
    fields: tuple[tuple[str, str], ...]


_ABSENCE = (("Rostered", "rostered"), ("Present", "present"), ("Absent", "absent_count"), ("Absent, %", "absent_pct"))
_SPEED = (("Items per hour", "iph"), ("Peers: slowest tenth below", "p10"), ("Peers: slowest fifth below", "p20"), ("Peers: median", "p50"), ("Worker", "worker"))
_SKIPS = (("Skipped items", "skips"), ("Not found", "missing"), ("Damaged", "damaged"), ("Expired", "expired"))

#: One layout per monitor, or per view of a monitor where its message differs.
LAYOUTS = {
    "attendance": Layout("Staff absence above threshold", _ABSENCE),
    "attendance/vendor": Layout("Absence of a vendor's temp staff above threshold", (*_ABSENCE, ("Stores affected", "stores_affected"))),
    "pick_rate": Layout("Picking speed below peer stores", (("Volume", "bucket"), *_SPEED)),
    "putaway_rate": Layout("Putaway speed below peer stores", _SPEED),
    "skips": Layout("Skipped picks above threshold", (*_SKIPS, ("Picked items", "picked"), ("Skipped, %", "skip_pct"))),
    "skips/picker": Layout("A picker skipped many items", (("Picker", "picker"), *_SKIPS)),
    "defects": Layout(
        "Customer defect rate above threshold",
        (("Orders", "orders"), ("Orders with complaints", "def_orders"), ("Complained-of items", "def_items"), ("Defect rate, %", "defect_rate_pct")),
    ),
    "fefo": Layout(
        "Expiry-order (FEFO) breaches above threshold",
        (("Items checked", "skus_total"), ("Items in breach", "skus_breached"), ("Orders", "orders"), ("Breaches per 100 orders", "fefo_pct_orders")),
    ),
    "adjustments": Layout(
        "Stock adjustments above threshold",
        (("Adjusted up", "adj_up_value"), ("Adjusted down", "adj_down_value"), ("Stock value", "live_inv_value"), ("Adjusted, % of stock", "adj_pct")),
    ),
    "putaway_delay": Layout(
        "Putaway backlog past its time limit",
        (("Storage class", "storage_class"), ("Items pending", "total_pending"), ("Items past the limit", "breach_qty"), ("Past the limit, %", "breach_pct")),
    ),
    "missing_inventory": Layout(
        "Missing stock value above threshold", (("Units missing", "missing_qty"), ("Value missing", "missing_value"), ("Sales value", "gmv"), ("Missing, % of sales", "missing_value_pct"))
    ),
    "stocktake": Layout(
        "Stock-count jobs left unfinished",
        (("Jobs", "jobs_created"), ("Jobs completed", "jobs_completed"), ("Completed, %", "job_completion_pct"), ("Unfinished, %", "adherence_gap_pct")),
    ),
    "audit": Layout(
        "Store audit score below standard",
        (("Audited on", "audit_date"), ("Score", "score1"), ("Week before", "score2"), ("Two weeks before", "score3"), ("Three weeks before", "score4"), ("Failed weeks", "fails_in_4w")),
    ),
}


def _by_layout(value: Callable[[Layout], Column], other: Column) -> Column:
    """``value`` of the layout that an alert's monitor and view have."""
    kind = F.concat_ws("/", "agent", F.regexp_replace("sub_tab", "_(today|yesterday)$", ""))
    out = other
    for name, layout in LAYOUTS.items():
        out = F.when((kind if "/" in name else F.col("agent")) == name, value(layout)).otherwise(out)
    return out


def _row(label: Column, value: Column) -> Column:
    return F.concat(F.lit("<tr><th>"), html_escape(label), F.lit("</th><td>"), html_escape(value), F.lit("</td></tr>"))


def notification_outbox(routed: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """One drafted notification per alert without a draft: recipients, copies, tagged subject and HTML body.

    The subject carries monitor, country, tier, view and the store, or the
    vendor where there is no store.  The body shows the monitor's fields of the
    payload, by its layout; those that are null or absent, such as an audit
    score that a store lacks, are left out.  All text is escaped.
    ``overrides`` (id, recipients, copies, subject) replaces any non-empty value.
    """
    pending = routed.where(F.col("draft_id").isNull())
    p = payload_map()
    of_store = F.concat_ws(" ", "ds_code", p["ds_name"])
    vendor = F.concat_ws(" ", "vendor_shortcode", "vendor_name") if "vendor_shortcode" in routed.columns else F.lit("")
    entity = F.when(F.col("ds_code").isNotNull(), of_store).otherwise(vendor)
    subject = F.format_string(
        "[%s][%s][Tier %d] %s: %s",
        F.upper(F.col("agent")),
        F.upper(F.coalesce(F.col("country"), F.lit("--"))),
        F.col("tier"),
        F.coalesce(F.col("sub_tab"), F.lit("main")),
        entity,
    )

    def rows(layout: Layout) -> Column:
        # Joining leaves out the rows of fields without a value.
        return F.concat_ws("", *[_row(F.lit(label), p[field]) for label, field in layout.fields])

    every_field = F.array_join(F.transform(F.map_entries(p), lambda e: _row(e["key"], F.coalesce(e["value"], F.lit("")))), "")
    table = F.when(p.isNotNull(), F.concat(F.lit("<table>"), _by_layout(rows, every_field), F.lit("</table>"))).otherwise(
        F.lit("<p>The alert's details could not be read.</p>")
    )
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("drafted_at").cast("timestamp_ntz")))
    value = F.col("metric_value").cast("decimal(20,3)").cast("string")
    body = F.concat(
        F.lit("<h3>"), html_escape(_by_layout(lambda x: F.lit(x.headline), F.lit("Monitor alert"))), F.lit("</h3><p>"),
        html_escape(F.format_string("%s, %s = %s", entity, F.col("metric_name"), value)),
        F.lit("</p><p>Logged on "), F.date_format(day, "yyyy-MM-dd"), F.lit(".</p>"), table,
    )
    out = pending.select(
        F.col("id").alias("alert_id"), "agent", "sub_tab", "ds_code", "tier", "recipients", "copies",
        subject.alias("subject"), body.alias("body_html"), day.alias("day"),
    )
    if overrides is not None:
        o = overrides.select(
            F.col("id").alias("alert_id"), F.col("recipients").alias("o_to"), F.col("copies").alias("o_cc"),
            F.col("subject").alias("o_subject"),
        )
        out = out.join(o, "alert_id", "left").select(
            "alert_id", "agent", "sub_tab", "ds_code", "tier",
            F.when(F.size("o_to") > 0, F.col("o_to")).otherwise(F.col("recipients")).alias("recipients"),
            F.when(F.size("o_cc") > 0, F.col("o_cc")).otherwise(F.col("copies")).alias("copies"),
            F.when(F.length(F.trim("o_subject")) > 0, F.col("o_subject")).otherwise(F.col("subject")).alias("subject"),
            "body_html", "day",
        )
    return out


#: Payload fields that are text or dates; all others are numbers.
TEXT_FIELDS = ("bucket", "worker", "picker", "storage_class")
DATE_FIELDS = ("audit_date",)


def alert_detail(ledger: DataFrame, store_dir: DataFrame, monitor: str, view: str | None) -> DataFrame:
    """Alerts of one monitor and view with payload fields as columns and the store's managers.

    The fields are those of the monitor's layout.  A payload, or a value in it,
    that can't be read gives NULL.  The store name comes from the directory,
    else the payload.  Sorted by tier, then metric, both descending.
    """
    rows = ledger.where(F.col("agent") == monitor)
    rows = rows.where(F.col("sub_tab").isNull() if view is None else (F.col("sub_tab") == view))
    people = {"am_name": "manager", "asst_mgr": "assistant", "tl_name": "team_lead"}
    named = [(F.col(c) if c in store_dir.columns else F.lit(None).cast("string")).alias(name) for c, name in people.items()]
    dim = bounded_broadcast(store_dir.select("ds_code", F.col("ds_name").alias("dir_ds_name"), *named))
    segment = (view or "").removesuffix("_today").removesuffix("_yesterday")
    layout = LAYOUTS.get(f"{monitor}/{segment}", LAYOUTS.get(monitor, Layout("", ())))

    def field(name: str) -> Column:
        kind = "string" if name in TEXT_FIELDS else "date" if name in DATE_FIELDS else "double"
        return F.col("_p")[name].try_cast(kind)

    return rows.withColumn("_p", payload_map()).join(dim, "ds_code", "left").select(
        "id", "agent", "sub_tab", "ds_code",
        F.coalesce(F.col("dir_ds_name"), F.col("_p")["ds_name"]).alias("ds_name"),
        "tier", "metric_name", "metric_value",
        F.element_at(F.col("_p"), F.col("metric_name")).try_cast("double").alias("payload_metric"),
        F.col("_p")["tier"].try_cast("int").alias("payload_tier"),
        F.col("_p")["country"].alias("payload_country"),
        F.col("_p")["day"].try_cast("date").alias("payload_day"),
        *[field(name).alias(name) for _, name in layout.fields],
        "manager", "assistant", "team_lead", "drafted_at", "status",
    ).orderBy(F.col("tier").desc(), F.col("metric_value").desc_nulls_last(), F.col("id").asc())
