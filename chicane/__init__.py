"""Motorsport analytics on Spark: a results warehouse, season tables, lap pace and telemetry."""

__version__ = "0.1.0"
