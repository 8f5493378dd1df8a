"""Spark jobs for audited sales layers, data quality checks, healing and health metrics."""

__version__ = "0.1.0"
