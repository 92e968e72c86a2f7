"""Payments analytics on Apache Spark: ingestion, sync, rollups, reports and table maintenance."""

__version__ = "0.1.0"
