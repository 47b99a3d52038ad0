"""Ingestion: validate raw requests and convert the accepted ones into events.

A request is accepted or rejected as a whole. Its events stay in an array on the request's row until that is
decided, so validation needs no shuffle and works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions import wire
from minutebook.functions.arithmetic import is_finite
from minutebook.functions.evaluation import evaluate_once
from minutebook.functions.strict_json import (
    WRAPPED_VALUE_PATH,
    is_single_json_value,
    starts_with_bracket,
    parse_with_sentinel,
)
from minutebook.functions.times import format_iso_timestamp

# Response status and error codes. 202 means the events are durably queued, not necessarily counted yet.
STATUS_ACCEPTED = 202
STATUS_REJECTED = 400
INVALID_JSON = "invalid_json"
INVALID_EVENT = "invalid_event"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's `body` and add the result columns.

    - `shape`: `single` for a JSON object, `batch` for an array, else `other`
    - `events`: per submitted event, its typed fields as `sent` and its `bad_fields`; empty for other shapes
    - `keys`: per submitted event, all its top-level keys
    - `error`: the rejection reason, or null if the request is accepted
    """
    body, wrapped_json, shape, events = (
        F.col(name) for name in ("body", "sealed", "shape", "events")
    )
    is_json = F.col("is_json")
    detected_shape = F.when(is_json & starts_with_bracket(body, "{"), "single").when(
        is_json & starts_with_bracket(body, "["), "batch"
    )

    def extract_elements(element_type: str) -> Column:
        """Return the submitted values as an array of `element_type`, with null for non-objects."""
        return (
            F.when(
                shape == "single",
                F.array(
                    F.try_variant_get(wrapped_json, WRAPPED_VALUE_PATH, element_type)
                ),
            )
            .when(
                shape == "batch",
                F.try_variant_get(
                    wrapped_json, WRAPPED_VALUE_PATH, f"array<{element_type}>"
                ),
            )
            .otherwise(F.array())
        )

    all_valid = F.size(events).between(1, wire.MAX_EVENTS_PER_REQUEST) & F.forall(
        events, is_valid
    )
    result_columns = {
        "keys": F.transform(extract_elements("map<string, variant>"), F.map_keys),
        "error": F.when(~is_json, INVALID_JSON).when(~all_valid, INVALID_EVENT),
    }
    return (
        requests.withColumn("sealed", evaluate_once(parse_with_sentinel(body)))
        .withColumn("is_json", is_single_json_value(wrapped_json, body))
        .withColumn("shape", detected_shape.otherwise("other"))
        .withColumn(
            "events", evaluate_once(_validate_events(extract_elements(wire.RAW_EVENT)))
        )
        .withColumns(result_columns)
        .drop("sealed", "is_json")
    )


def is_valid(event: Column) -> Column:
    """Return whether an element of a validated request's `events` passes all validation rules."""
    return F.size(event["bad_fields"]) == 0


def is_accepted() -> Column:
    """Return whether a validated request is accepted."""
    return F.col("error").isNull()


def accepted_count() -> Column:
    """Return the number of events that a validated request publishes to the log."""
    return F.when(is_accepted(), F.size("events")).otherwise(0)


def issues() -> Column:
    """Return a validated request's invalid events as (event_index, bad_fields) structs."""
    results = F.transform(
        "events",
        lambda event, index: F.struct(
            index.alias("event_index"), event["bad_fields"].alias("bad_fields")
        ),
    )
    return F.filter(results, lambda result: ~is_valid(result))


def explode_event_validations(validated_requests: DataFrame) -> DataFrame:
    """Return one row per submitted event, with the fields that failed validation."""
    event = F.col("event")
    return validated_requests.select(
        "request_id", F.posexplode("events").alias("event_index", "event")
    ).select(
        "request_id",
        "event_index",
        is_valid(event).alias("valid"),
        event["bad_fields"].alias("bad_fields"),
    )


def build_responses(validated_requests: DataFrame) -> DataFrame:
    """Build the response for each request."""
    status = F.when(is_accepted(), STATUS_ACCEPTED).otherwise(STATUS_REJECTED)
    return validated_requests.select(
        "request_id",
        status.alias("status"),
        accepted_count().alias("accepted"),
        "error",
    )


def build_ingest_records(validated_requests: DataFrame) -> DataFrame:
    """Return one row per accepted event, with defaults applied, and one per rejected request.

    Only the rows of rejected requests have an `error`, `issues` and a `body`.

    A missing id is derived deterministically from the event's position in its request. A random id would change
    on a task retry or job rerun, and the event would be double-counted.
    """
    submitted = F.col("event.sent")
    id_hash_input = F.concat_ws(
        "/", "request_id", F.unix_micros("received_at"), "event_index"
    )
    fields = {
        "sent_id": submitted["event_id"],
        "event_id": F.coalesce(
            submitted["event_id"], F.concat(F.lit("gen-"), F.sha2(id_hash_input, 256))
        ),
        "tenant_id": wire.tenant_or_default(submitted["tenant_id"]),
        "event_type": submitted["event_type"],
        "value": F.coalesce(submitted["value"], F.lit(wire.DEFAULT_VALUE)),
        "occurred_at": F.coalesce(
            submitted["occurred_at"], format_iso_timestamp("received_at")
        ),
    }
    return (
        validated_requests.withColumns(
            {
                "issues": F.when(~is_accepted(), issues()),
                "body": F.when(~is_accepted(), F.col("body")),
            }
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_accepted(), F.col("events"))).alias(
                "event_index", "event"
            ),
        )
        .withColumns(fields)
        .drop("keys", "events", "event")
    )


def validate_history(history: DataFrame) -> DataFrame:
    """Apply the ingestion validation rules to a historical event table. `reason` is null for valid rows."""
    reason = (
        F.when(F.col("ts").isNull(), "bad_time")
        .when(
            ~wire.has_valid_length(F.col("event_type"), wire.MAX_NAME_LENGTH),
            "bad_type",
        )
        .when(~is_finite(F.col("value")), "bad_value")
    )
    event_columns = {
        "event_id": F.col("event_id").cast("string"),
        "value": F.coalesce("value", F.lit(wire.DEFAULT_VALUE)),
        "occurred_at": F.col("ts"),
    }
    return history.withColumns(event_columns | {"reason": reason}).drop("ts")


def _validate_events(raw_events: Column) -> Column:
    """Cast and validate events in separate `transform`s, since Spark re-evaluates repeated expressions in a lambda."""
    typed_events = F.transform(
        raw_events,
        lambda raw: F.struct(
            raw.alias("raw"), F.struct(*wire.extract_typed_fields(raw)).alias("sent")
        ),
    )
    return F.transform(
        typed_events,
        lambda event: F.struct(
            event["sent"].alias("sent"),
            wire.bad_fields(event["raw"], event["sent"]).alias("bad_fields"),
        ),
    )
