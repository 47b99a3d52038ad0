"""The JSON wire format for events, and the validation rules for ingest and log consumption.

Ingest validation is strict because the producer's request can still be rejected. Log parsing is lenient because
direct publishers bypass ingest, and their events should be counted whenever they can be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.strict_json import finite_number_or_null, string_or_null
from minutebook.functions.times import is_utc_time

# Event keys, ingest limits (string lengths in UTF-16 code units) and default values.
EVENT_KEYS = ("eventId", "tenantId", "type", "value", "occurredAt")
MAX_ID_LENGTH = 128
MAX_NAME_LENGTH = 64
MAX_EVENTS_PER_REQUEST = 1000
DEFAULT_TENANT = "demo"
DEFAULT_VALUE = 1.0

RAW_EVENT = "struct<" + ", ".join(f"{key}: variant" for key in EVENT_KEYS) + ">"


def has_valid_length(text: Column, max_length: int) -> Column:
    """Check whether `text` has 1 to `max_length` UTF-16 code units (an emoji counts as two). Never returns null."""
    fits_utf8 = F.octet_length(text).between(1, max_length)
    fits_utf16 = F.octet_length(F.encode(text, "UTF-16BE")).between(2, 2 * max_length)
    return text.isNotNull() & (fits_utf8 | fits_utf16)


def tenant_or_default(tenant: Column | str = "tenant_id") -> Column:
    """Return the event's tenant, or `DEFAULT_TENANT` if it is null."""
    return F.coalesce(tenant, F.lit(DEFAULT_TENANT))


def extract_typed_fields(raw_event: Column) -> list[Column]:
    """Extract typed columns from a `RAW_EVENT`. Fields that are missing or have the wrong JSON type become null."""
    return [
        string_or_null(raw_event["eventId"]).alias("event_id"),
        string_or_null(raw_event["tenantId"]).alias("tenant_id"),
        string_or_null(raw_event["type"]).alias("event_type"),
        finite_number_or_null(raw_event["value"]).alias("value"),
        string_or_null(raw_event["occurredAt"]).alias("occurred_at"),
    ]


def bad_fields(raw_event: Column, typed_event: Column) -> Column:
    """Return the keys that fail ingest validation, or `['event']` if the event is not a JSON object."""

    def validate_optional(key: str, rule: Column) -> Column:
        return raw_event[key].isNull() | rule

    rules = {
        "eventId": validate_optional(
            "eventId", has_valid_length(typed_event["event_id"], MAX_ID_LENGTH)
        ),
        "tenantId": validate_optional(
            "tenantId", has_valid_length(typed_event["tenant_id"], MAX_NAME_LENGTH)
        ),
        "type": has_valid_length(typed_event["event_type"], MAX_NAME_LENGTH),
        "value": validate_optional("value", typed_event["value"].isNotNull()),
        "occurredAt": validate_optional(
            "occurredAt", is_utc_time(typed_event["occurred_at"])
        ),
    }
    invalid_keys = F.array(
        *(F.when(is_valid, None).otherwise(key) for key, is_valid in rules.items())
    )
    return F.when(raw_event.isNull(), F.array(F.lit("event"))).otherwise(
        F.array_compact(invalid_keys)
    )


def serialize_event(occurred_at_text: Column) -> Column:
    """Serialize the event in the current row to JSON, including null fields."""
    values = (
        F.col("event_id"),
        F.col("tenant_id"),
        F.col("event_type"),
        F.col("value"),
        occurred_at_text,
    )
    fields = F.struct(*(value.alias(key) for key, value in zip(EVENT_KEYS, values)))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def deserialize_event(payload: Column | str) -> Column:
    """Parse a `serialize_event` payload into a struct. Use only for messages written by this library."""
    event = F.from_json(
        payload,
        "eventId string, tenantId string, type string, value double, occurredAt string",
    )
    return event.cast(
        "struct<event_id string, tenant_id string, event_type string, value double, occurred_at string>"
    )


def assign_partition(event_id: Column | str, num_partitions: int) -> Column:
    """Hash an event id to a log partition, so that all duplicates of an event reach the same consumer."""
    return F.pmod(F.xxhash64(event_id), F.lit(num_partitions)).cast("int")
