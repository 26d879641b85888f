"""DataFrame-to-DataFrame operators: metrics, gates and tiers, alerts, KPIs and calibration."""
