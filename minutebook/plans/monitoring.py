"""Reports on the running service: consumer lag, counters, batch health and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import batches, capacity, metrics, offsets
from minutebook.plans.defaults import COUNTER_GROUP, LIVE_TOPIC
from minutebook.sources.tables import read_for_parsing, read_table, read_tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's current lag on every partition of the topics it consumes."""
    return offsets.compute_partition_lag(*_read_probes_and_commits(spark, data_dir))


def consumer_lag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic, labeled with the dashboard's lag state."""
    return offsets.compute_topic_lag(*_read_probes_and_commits(spark, data_dir))


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer group and partition at each poll, forward-filling across failed polls."""
    return offsets.compute_lag_history(*_read_probes_and_commits(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset rewinds, how many messages were reprocessed and when each consumer group recovered."""
    return offsets.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, size and age of each consumer group's unconsumed messages."""
    return offsets.compute_pending_backlog(
        *read_tables(spark, data_dir, "log_messages", "offset_commits")
    )


def metrics_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = COUNTER_GROUP,
    topic: str = LIVE_TOPIC,
) -> DataFrame:
    """Compute the service's counters and lag gauge."""
    requests = read_for_parsing(spark, data_dir, "ingest_requests")
    deliveries, attempts = read_tables(
        spark, data_dir, "event_deliveries", "batch_attempts"
    )
    lag = offsets.total_lag(*_read_probes_and_commits(spark, data_dir), group, topic)
    return metrics.counters(requests, deliveries, attempts, lag)


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative histograms of request and batch durations."""
    return metrics.duration_histograms(
        *read_tables(spark, data_dir, "ingest_requests", "batch_attempts")
    )


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the counters, lag gauge and histograms in Prometheus text format, for a textfile collector or a push."""
    return metrics.build_exposition(
        metrics_counters(spark, data_dir), duration_histograms(spark, data_dir)
    )


def batch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed batches with their retry count, write count and recovery status."""
    return batches.build_retry_report(
        *read_tables(spark, data_dir, "batch_attempts", "event_deliveries")
    )


def counting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from event arrival to store write, per hour."""
    return batches.compute_counting_latency(
        *read_tables(spark, data_dir, "event_deliveries", "batch_attempts")
    )


def required_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum constant processing rate that would have kept the backlog under each of three limits."""
    return capacity.find_required_rates(read_table(spark, data_dir, "event_deliveries"))


def _read_probes_and_commits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "offset_probes", "offset_commits")
