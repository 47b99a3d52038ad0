"""Event deduplication: keep the first delivery of each id across all tenants, types and batches.

Deduplication uses aggregates, so partial aggregation combines a hot id's duplicates in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import alias_columns
from minutebook.functions.wire import tenant_or_default
from minutebook.operators.skew import salted_join

CONTENT_FIELDS = ("tenant_id", "event_type", "value", "occurred_at")
COUNTED_FIELDS = ("event_type", "value", "occurred_at")


def deduplicate_events(
    deliveries: DataFrame,
    *fields: str,
    order: Sequence[str] = ("seq",),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per `event_id` with `fields` from its first delivery and `aggregates` over all its deliveries.

    `dropDuplicates` would keep an arbitrary row, which matters when duplicates differ in content.
    """
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    first_delivery = F.min_by(F.struct(*fields), sort_key).alias("first")
    return (
        deliveries.groupBy("event_id")
        .agg(first_delivery, *alias_columns(aggregates))
        .select("event_id", "first.*", *aggregates)
    )


def count_duplicates_per_event(deliveries: DataFrame) -> DataFrame:
    """Return each event with its number of duplicate deliveries."""
    return deduplicate_events(
        deliveries, "seq", *CONTENT_FIELDS, repeats=F.count("*") - 1
    )


def find_claimed_deliveries(deliveries: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the deliveries that a store would reject as already claimed, each with its matching claim."""
    rejected = salted_join(deliveries, claims, ["event_id"], ["seq"])
    return rejected.select("seq", "batch_id", "event_id", "shard_id", "claimed_at")


def find_conflicting_duplicates(deliveries: DataFrame) -> DataFrame:
    """Find ids delivered with conflicting content and list the fields that differ."""

    def has_conflict(field: str) -> Column:
        return (F.min(field) != F.max(field)) | F.count(field).between(
            1, F.count("*") - 1
        )

    variants = deliveries.groupBy("event_id", *CONTENT_FIELDS).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("variants"),
            (F.sum("copies") - F.min_by("copies", "seq")).alias("conflicting"),
            F.array_compact(
                F.array(
                    *(F.when(has_conflict(field), field) for field in CONTENT_FIELDS)
                )
            ).alias("changed_fields"),
        )
        .filter(F.col("variants") > 1)
    )


def summarize_tenant_duplicates(deliveries: DataFrame) -> DataFrame:
    """Break down each tenant's deliveries into counted events, same-tenant duplicates and cross-tenant id collisions."""
    id_counts = deliveries.groupBy(
        "event_id", tenant_or_default().alias("tenant_id")
    ).agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
    delivery_counts = id_counts.groupBy("tenant_id").agg(
        F.sum("copies").alias("deliveries"), F.count("seq").alias("ids")
    )
    event_counts = (
        deduplicate_events(id_counts, "tenant_id", "copies")
        .groupBy("tenant_id")
        .agg(F.count("*").alias("counted"))
    )
    counted = F.coalesce("counted", F.lit(0))
    return delivery_counts.join(event_counts, "tenant_id", "left").select(
        "tenant_id",
        "deliveries",
        counted.alias("counted"),
        (F.col("deliveries") - F.col("ids")).alias("own_repeats"),
        (F.col("ids") - counted).alias("lost_to_others"),
        ((F.col("deliveries") - counted) / F.col("deliveries")).alias(
            "duplicate_share"
        ),
    )
