"""storepulse: store metrics, severity tiers and alerting on Spark.

Feeds of a network of delivery-only grocery stores (attendance, picking,
skips, complaints, expiry checks, sales, stock counts, putaway backlog and
audits) become store, worker and vendor metrics, graded into tiers 1-3 against
fixed or rolling peer thresholds, de-duplicated with a cooldown and routed to
an outbox.  Network KPIs and threshold calibration sit beside the monitors.
"""
