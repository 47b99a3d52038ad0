"""Producer traffic and retry analysis. Every function takes the output of `ingest.validate_requests`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions import wire
from minutebook.functions.times import to_micros, micros_between
from minutebook.operators.components import connected_components
from minutebook.operators.ingest import accepted_count, is_accepted, is_valid
from minutebook.operators.ordered import (
    assign_range_blocks,
    latest,
    with_running_aggregates,
)
from minutebook.operators.quantiles import exact_quantiles
from minutebook.operators.skew import salted_join
from minutebook.session import materialize

REQUEST_ORDER = ("received_at", "request_id")
UNKNOWN_PRODUCER = "unknown"
RETRY_WINDOW = timedelta(minutes=5)


def summarize_rejections(judged: DataFrame) -> DataFrame:
    """Count rejected requests, their invalid events and the valid events dropped with them, per day and producer."""
    producer = F.coalesce("producer", F.lit(UNKNOWN_PRODUCER))
    rejected_count = F.count_if(~is_accepted())
    return (
        judged.withColumn("valid_events", F.size(F.filter("events", is_valid)))
        .groupBy(F.to_date("received_at").alias("day"), producer.alias("producer"))
        .agg(
            F.count("*").alias("requests"),
            rejected_count.alias("rejected"),
            (rejected_count / F.count("*")).alias("rejected_share"),
            F.sum(F.size("events") - F.col("valid_events")).alias("invalid_events"),
            F.sum(F.col("valid_events") - accepted_count()).alias("valid_events_lost"),
        )
    )


def find_unknown_keys(judged: DataFrame) -> DataFrame:
    """Find the top-level keys that ingest drops from accepted events, to detect misspelt fields and schema drift."""
    return (
        judged.filter(is_accepted())
        .select(*REQUEST_ORDER, F.explode_outer("keys").alias("keys"))
        .withColumn("lacks_id", ~F.array_contains("keys", "eventId"))
        .withColumn(
            "key_name", F.explode(F.array_except("keys", F.lit(list(wire.EVENT_KEYS))))
        )
        .groupBy("key_name")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("request_id").alias("requests"),
            F.count_if("lacks_id").alias("events_without_id"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_retries_without_ids(
    judged: DataFrame, retry_window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Find requests that repeat a producer's body within `retry_window` and double-count events that have no id.

    Bodies are compared by the SHA-256 of their full text to avoid shuffling them.
    """
    missing_id_count = (F.size("events") - F.size(_sent_ids())).cast("long")
    requests = materialize(
        judged.filter(is_accepted() & (missing_id_count > 0)).select(
            *REQUEST_ORDER,
            "producer",
            F.unhex(F.sha2("body", 256)).alias("digest"),
            missing_id_count.alias("idless_events"),
        )
    )
    with_previous = with_running_aggregates(
        requests,
        ["producer", "digest"],
        REQUEST_ORDER,
        assign_range_blocks(requests, REQUEST_ORDER),
        previous=latest(*REQUEST_ORDER, before=True),
    )
    return with_previous.select(
        "request_id",
        F.col("previous.request_id").alias("previous_request_id"),
        micros_between("previous.received_at", "received_at").alias("gap_us"),
        "idless_events",
    ).filter(F.col("gap_us") <= to_micros(retry_window))


def find_retry_groups(judged: DataFrame) -> DataFrame:
    """Group accepted requests connected by shared event ids. `group_id` is the id of the group's earliest request."""
    requests = materialize(
        judged.filter(is_accepted()).select(*REQUEST_ORDER, _sent_ids().alias("ids"))
    )
    components = connected_components(
        requests.select(
            F.col("request_id").alias("node"), F.explode("ids").alias("link")
        )
    )
    members = materialize(
        requests.join(
            components.withColumnRenamed("node", "request_id"), "request_id", "left"
        ).select(
            *REQUEST_ORDER, F.coalesce("component", "request_id").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*REQUEST_ORDER))["request_id"].alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return salted_join(members, groups, ["component"], ["request_id"]).select(
        "request_id", "group_id", "group_size"
    )


def load_by_shape(judged: DataFrame) -> DataFrame:
    """Compute rejections, exact latency percentiles, and accepted and deduplicated event counts per request shape."""
    requests = materialize(
        judged.select(
            "shape",
            "request_id",
            "duration_s",
            "error",
            accepted_count().alias("accepted"),
            F.when(is_accepted(), _sent_ids()).otherwise(F.array()).alias("ids"),
        )
    )
    probabilities = {"p50_s": 0.5, "p975_s": 0.975, "p99_s": 0.99}
    volumes = requests.groupBy("shape").agg(
        F.count("*").alias("requests"),
        F.count("error").alias("rejected"),
        F.sum("accepted").alias("accepted"),
        F.sum(F.col("accepted") - F.size("ids")).alias("idless"),
    )
    sent_ids = requests.select("shape", F.explode("ids").alias("id"))
    distinct_id_counts = sent_ids.groupBy("shape").agg(
        F.count_distinct("id").alias("ids")
    )
    expected_count = F.col("idless") + F.coalesce("ids", F.lit(0))
    return (
        volumes.join(distinct_id_counts, "shape", "left")
        .join(
            exact_quantiles(
                requests, "shape", "duration_s", "request_id", probabilities
            ),
            "shape",
            "left",
        )
        .select(
            "shape",
            "requests",
            "rejected",
            *probabilities,
            "accepted",
            expected_count.alias("expected"),
        )
    )


def _sent_ids() -> Column:
    return F.array_compact("events.sent.event_id")
