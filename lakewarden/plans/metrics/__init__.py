"""Health gauges, their history and the dashboard."""
