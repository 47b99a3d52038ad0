"""Exactly-once event counting on Spark: ingestion, an event log, per-minute rollups and reporting."""

__version__ = "0.1.0"
