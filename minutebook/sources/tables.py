"""Input tables and their explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.skew import ensure_min_parallelism
from minutebook.session import configure

SCHEMAS = {
    "ingest_requests": "request_id bigint, received_at timestamp, producer string, body string, duration_s double",
    "log_messages": (
        "topic string, partition_id bigint, log_offset bigint, appended_at timestamp, msg_key string, payload string"
    ),
    "event_deliveries": (
        "seq bigint, batch_id bigint, event_id string, tenant_id string, event_type string, value double, "
        "occurred_at timestamp, arrived_at timestamp"
    ),
    "batch_attempts": (
        "attempt_id bigint, batch_id bigint, started_at timestamp, duration_s double, outcome string, "
        "error_text string"
    ),
    "processed_events": "event_id string, shard_id bigint, claimed_at timestamp",
    "stored_rollups": "shard_id bigint, bucket string, event_type string, event_count bigint, total double",
    "offset_probes": "topic string, partition_id bigint, probed_at timestamp, end_offset bigint",
    "offset_commits": (
        "commit_id bigint, consumer_group string, topic string, partition_id bigint, committed_at timestamp, "
        "committed_offset bigint"
    ),
    "dead_letter_fixes": (
        "fix_id bigint, submitted_at timestamp, topic string, partition_id bigint, log_offset bigint, payload string"
    ),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table path `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its JSON on all cores, which helps even for one small file."""
    return ensure_min_parallelism(read_table(spark, data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
