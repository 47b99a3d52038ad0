"""Jobs that process raw ingest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import ingest, producers
from minutebook.session import new_work_dir
from minutebook.sources.tables import read_for_parsing, table_path
from minutebook.streaming.service import ingest_files


def ingest_to_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate requests, publish accepted events to a log keyed by event id, and return the published events.

    Rejected requests are written alongside the log with their validation errors. Publishing is idempotent on rerun.
    """
    return ingest_files(
        spark,
        table_path(data_dir, "ingest_requests"),
        output or new_work_dir(spark, "log"),
    ).events()


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each submitted event, including any invalid fields."""
    return ingest.explode_event_validations(_read_validated_requests(spark, data_dir))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and accepted event count. One invalid event rejects the whole request."""
    return ingest.build_responses(_read_validated_requests(spark, data_dir))


def rejections_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by producer client, including the number of valid events dropped with them."""
    return producers.summarize_rejections(_read_validated_requests(spark, data_dir))


def unknown_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unknown keys that producers send and ingestion silently drops."""
    return producers.find_unknown_keys(_read_validated_requests(spark, data_dir))


def idless_retry_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable retries whose events have no id and are therefore double-counted."""
    return producers.find_retries_without_ids(_read_validated_requests(spark, data_dir))


def retry_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests linked by resent event ids, to trace a retry storm to its origin."""
    return producers.find_retry_groups(_read_validated_requests(spark, data_dir))


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_requests(
        read_for_parsing(spark, data_dir, "ingest_requests")
    )
