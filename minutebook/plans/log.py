"""Jobs that write, decode and audit the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import decode, log_audit
from minutebook.operators.batches import BATCH_SIZE
from minutebook.session import new_work_dir
from minutebook.sources.event_log import NumberedLog
from minutebook.sources.tables import read_for_parsing, read_table


def publish_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish deliveries to a three-partition log as keyed JSON messages, and return them decoded."""
    log = NumberedLog(spark, output or new_work_dir(spark, "log"))
    return log.publish(read_table(spark, data_dir, "event_deliveries")).drop("event_id")


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid log messages into typed events with their minute bucket."""
    return decode.decode_log_events(read_for_parsing(spark, data_dir, "log_messages"))


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate rows and partition skew, to check an export before replaying it."""
    return log_audit.summarize_partition_health(
        read_table(spark, data_dir, "log_messages")
    )


def log_key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that violate the log's keying rule, whose duplicates may therefore reach different consumers."""
    return log_audit.find_misrouted_ids(
        read_for_parsing(spark, data_dir, "log_messages")
    )


def log_poison_stall(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report where a poison message would stall a strict consumer on each partition, and the resulting backlog."""
    return log_audit.find_poison_stalls(
        read_for_parsing(spark, data_dir, "log_messages"), batch_size
    )


def log_poison_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data loss by poison message type: event ids that never arrive in a valid message and need a resend."""
    return log_audit.summarize_poison_losses(
        read_for_parsing(spark, data_dir, "log_messages")
    )
