"""DataFrame operators of the monitoring rule: versions, metrics, rolling windows,
alerts, cases and the case store."""
