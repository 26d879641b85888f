"""Configuration values the jobs share.

Everything a deployment would change lives here as plain data: country
spellings, status words, storage classes and their time limits, report-day
defaults and size bounds for broadcast joins.
"""

from __future__ import annotations

import datetime as _dt

# Three-letter country spellings seen in source feeds and their two-letter codes.
COUNTRY_ALIASES = {"are": "ae", "sau": "sa", "egy": "eg", "bhr": "bh"}

# Countries the network operates in; a scan for any other country is an error.
KNOWN_COUNTRIES = ("ae", "sa", "eg", "bh")

# Numeric ids of the countries that report through the shared regional feed; the others have a feed of their own.
SHARED_FEED_COUNTRIES = {3: "eg", 4: "bh"}

# The staffing vendor that stands for the network's own staff.
OWN_STAFF_VENDOR = 143

# Attendance status words.
PRESENT_STATUSES = ("Punched Properly", "Single Punch")
PROPER_PUNCH = "Punched Properly"
WEEK_OFF = "Week Off"
ANNUAL_LEAVE = "Annual Leave"
LEAVE_SUFFIX = "leave"
TEMP_MARKER = "TEMP"

# Skip reason fragments, matched against the lower-cased reason code.
SKIP_MISSING_FRAGMENTS = ("not_found", "missing")
SKIP_DAMAGED_FRAGMENTS = ("damag",)
SKIP_EXPIRED_FRAGMENTS = ("expir",)

# Complaint categories counted per store, in output column order.
COMPLAINT_CATEGORIES = {
    "miss_wrong": "fulfilment: missing or wrong item",
    "damage": "delivery: damaged",
    "quality": "quality",
    "late_wrong": "delivery: late, wrong or missed",
    "content_mismatch": "content mismatch",
    "fulfil_other": "fulfilment: other",
}
COMPLAINT_MALFUNCTION = "malfunction"
EXPIRED_REASON = "expired"
NEAR_EXPIRY_REASONS = ("short_shelf_life", "near_expiry", "expiring_soon", "warranty_expiring")
QUALITY_REASONS = ("not_fresh", "mould", "bad_quality", "foreign_object", "pests", "insects")
DAIRY_CATEGORIES = ("milk", "dairy & eggs")

# Expiry-log rows left out of the store FEFO monitor (lower-cased).
FEFO_EXCLUDED_CATEGORIES = ("beverages",)
FEFO_EXCLUDED_SUB_CATEGORIES = ("fresh juices",)

# Origin facility prefixes (trimmed, upper-cased src_wh_code) and storage classes.
STORAGE_CLASS_PREFIXES = {
    "OG-AMB-": "ambient",
    "OG-CHL-": "chiller",
    "OG-FRZ-": "frozen",
    "OG-UFR-": "ultrafresh",
    "OG-FNV-": "fnv",
}
OTHER_CLASS = "others"
# Putaway time limits in minutes for the store monitor.
MONITOR_SLA_MINUTES = {"ambient": 360, "chiller": 60, "frozen": 30, "ultrafresh": 30, "fnv": 30}
# Putaway time limits in minutes for the network KPI; unlisted classes use the default.
KPI_SLA_MINUTES = {"ambient": 360}
KPI_SLA_DEFAULT_MINUTES = 30

# Stock-count statuses.
STOCK_JOB_COUNTED = ("completed", "pending_approval")
STOCK_LINE_COUNTED = ("present", "excess")
STOCK_JOB_COMPLETED = "completed"

# Audit pass mark and tier cuts.
AUDIT_PASS = 0.85
AUDIT_FAIL_CUT = 0.85

# Volume buckets for peer pick-rate cuts: upper bounds on orders per day.
BUCKET_SMALL_BELOW = 500
BUCKET_MEDIUM_BELOW = 1500
BUCKETS = ("small", "medium", "large")

# Default report window: the last day of the feeds and the first day with a full week before it.
DEFAULT_REPORT_DAY = _dt.date(2026, 4, 30)
DEFAULT_FIRST_REPORT_DAY = _dt.date(2026, 3, 8)
DEFAULT_NOW = _dt.datetime(2026, 5, 1, 0, 0, 0)

# Cooldown between two alerts with the same key.
COOLDOWN_HOURS = 48

# Directories (stores, vendors, countries) are broadcast only when their row
# count is proven below this bound; above it the join shuffles.
DIRECTORY_BROADCAST_MAX_ROWS = 200_000

# Alert routing.  Role addresses are deployment settings; these invented
# example.com addresses stand in for them.  The owner receives any alert whose
# first recipient is unknown and is always the last copy.
ROUTING_OWNER = "monitoring-owner@example.com"
ROUTING_COUNTRY_LEADS = {
    "ae": "lead-ae@example.com",
    "sa": "lead-sa@example.com",
    "eg": "lead-eg@example.com",
    "bh": "lead-bh@example.com",
}
ROUTING_SENIOR_ESCALATION = "senior-escalation@example.com"
ROUTING_COMMERCIAL = "commercial@example.com"
ROUTING_ATTENDANCE_ESCALATION = "attendance-escalation@example.com"
# Monitors whose tier-3 alerts also copy the commercial team.
COMMERCIAL_MONITORS = ("skips", "defects", "fefo", "missing_inventory")

# Primary view of each monitor on the status tiles; unlisted monitors use their unnamed view.
PRIMARY_VIEWS = {"attendance": "overall_today", "pick_rate": "store_today", "putaway_rate": "store_today", "skips": "store"}
# The monitors a sweep runs, as shown on the status tiles.
MONITOR_NAMES = (
    "attendance", "pick_rate", "putaway_rate", "skips", "defects", "fefo", "adjustments",
    "putaway_delay", "missing_inventory", "stocktake", "audit",
)
# Tier-3 metric cut per monitor, for ranking top drivers.
CRITICAL_CUTS = {
    "attendance": 8.0, "skips": 0.20, "defects": 0.80, "fefo": 1.00, "adjustments": 0.50,
    "putaway_delay": 50.0, "missing_inventory": 0.30, "stocktake": 50.0,
}
