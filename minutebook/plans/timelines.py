"""Reports on traffic trends and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import lateness, trends
from minutebook.operators.dashboard import TOP_TYPES
from minutebook.sources.tables import read_table


def gap_filled_series(
    spark: SparkSession, data_dir: str, *, types: int = TOP_TYPES
) -> DataFrame:
    """Build a per-minute series and moving average for the top event types, zero-filling gaps to expose outages."""
    return trends.build_gap_filled_series(_read_deliveries(spark, data_dir), types)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative event counts and values over event time, per event type and overall."""
    return trends.compute_running_totals(_read_deliveries(spark, data_dir))


def hourly_top_types(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_TYPES
) -> DataFrame:
    """Return the top event types for each hour and their change from the previous hour."""
    return trends.get_hourly_top_types(_read_deliveries(spark, data_dir), limit)


def count_spikes(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Detect spikes and drops in each event type's ten-minute count against its trailing two-hour baseline."""
    return trends.detect_count_spikes(
        _read_deliveries(spark, data_dir), threshold=threshold
    )


def smoothed_type_rates(
    spark: SparkSession, data_dir: str, *, memory: float = 0.9
) -> DataFrame:
    """Compute each event type's exponentially smoothed per-minute rate, with `memory` as the decay factor."""
    return trends.compute_smoothed_rates(_read_deliveries(spark, data_dir), memory)


def late_bucket_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events revised minute buckets already shown on the dashboard."""
    return lateness.find_bucket_revisions(_read_deliveries(spark, data_dir))


def lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles per tenant and identify tenants whose clocks run ahead."""
    return lateness.compute_delay_percentiles(_read_deliveries(spark, data_dir))


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each candidate watermark delay would drop, to inform a late-data policy."""
    return lateness.simulate_watermark_drops(_read_deliveries(spark, data_dir))


def retention_window_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missed duplicates and retained claims for each deduplication retention window."""
    return lateness.evaluate_retention_windows(_read_deliveries(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_deliveries")
