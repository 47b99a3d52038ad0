"""Decode log messages into typed events and assign a rejection reason to invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions import wire
from minutebook.functions.evaluation import evaluate_once, evaluate_fields_once
from minutebook.functions.strict_json import (
    WRAPPED_VALUE_PATH,
    is_single_json_value,
    parse_with_sentinel,
)
from minutebook.functions.times import to_minute_bucket, parse_timestamp

PARTITION_KEY = ("topic", "partition_id")
MESSAGE_KEY = (*PARTITION_KEY, "log_offset")
EVENT_FIELDS = ("event_id", "tenant_id", "event_type", "value", "occurred_at")


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into event columns, with the first validation failure of a non-null one as `reason`."""
    payload = F.col("payload")
    wrapped_json = F.col("sealed")
    raw = F.col("raw")
    has_value = raw["value"].isNotNull() & ~F.is_variant_null(raw["value"])
    reason = (
        F.when(payload.isNull(), None)
        .when(raw.isNull(), "not_object")
        .when(F.col("event_id").isNull(), "bad_event_id")
        .when(F.col("event_type").isNull(), "bad_type")
        .when(has_value & F.col("value").isNull(), "bad_value")
        .when(F.col("occurred_at").isNull(), "bad_time")
    )
    parsed = F.when(
        is_single_json_value(wrapped_json, payload),
        F.try_variant_get(wrapped_json, WRAPPED_VALUE_PATH, wire.RAW_EVENT),
    )
    return (
        messages.withColumn("sealed", parse_with_sentinel(payload))
        .withColumn("raw", evaluate_once(parsed))
        .select("*", evaluate_fields_once(F.struct(*wire.extract_typed_fields(raw))))
        .withColumn("occurred_at", evaluate_once(parse_timestamp(F.col("occurred_at"))))
        .withColumn("reason", reason)
        .drop("sealed", "raw")
    )


def is_poison() -> Column:
    """Return whether a decoded message has a payload that failed validation."""
    return F.col("reason").isNotNull()


def is_usable() -> Column:
    """Return whether a decoded message contains a valid event. A null payload is neither usable nor poison."""
    return F.col("payload").isNotNull() & ~is_poison()


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def deduplicate_messages(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message with its key and `columns`. An export may contain exact duplicate rows."""
    return log.select(*MESSAGE_KEY, *columns).distinct()


def decode_log_events(log: DataFrame) -> DataFrame:
    """Return one typed event per usable message, with its minute bucket. Duplicate event ids are retained."""
    events = deduplicate_messages(
        decode_payloads(log).filter(is_usable()), *EVENT_FIELDS
    )
    return events.withColumn("bucket", to_minute_bucket("occurred_at"))
