"""Rollups of event counts and value totals per event-time minute and event type.

They are additive, so batches, shards and periods can be merged in any order and grouping.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import most_frequent, alias_columns, sum_or_zero
from minutebook.functions.times import (
    extract_iso_date,
    extract_iso_hour,
    format_iso_timestamp,
    truncate_to_minute,
)
from minutebook.functions.wire import tenant_or_default

ROLLUP_KEY = ("bucket", "event_type")
ROLLUP_COLUMNS = (*ROLLUP_KEY, "event_count", "total")
ROLLUP_SCHEMA = "bucket string, event_type string, event_count bigint, total double"

# Values below this magnitude are summed exactly, to six decimal places.
DECIMAL_LIMIT = 1e15
DECIMAL_VALUE = "decimal(28,6)"


def rollup_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rollups."""
    return [F.sum("event_count").alias("event_count"), F.sum("total").alias("total")]


def aggregate_by_minute(events: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Count events and sum their values per `minute` (a timestamp), type and extra `keys`. Null values count as 0."""
    return events.groupBy(
        *keys, truncate_to_minute("occurred_at").alias("minute"), "event_type"
    ).agg(
        F.count("*").alias("event_count"),
        sum_or_zero("value").alias("total"),
        *alias_columns(measures),
    )


def fold(events: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Run `aggregate_by_minute`, then format the minute as a `bucket` string once per rollup rather than per event."""
    rollups = aggregate_by_minute(events, *keys, **measures)
    return rollups.withColumn(
        "minute", format_iso_timestamp("minute")
    ).withColumnRenamed("minute", "bucket")


def merge(rollups: DataFrame, **measures: Column) -> DataFrame:
    """Sum the rollups for each bucket and event type."""
    return rollups.groupBy(*ROLLUP_KEY).agg(
        *rollup_merge_aggregates(), *alias_columns(measures)
    )


def partition_by_day(rollups: DataFrame) -> DataFrame:
    """Prepare rollups for a write partitioned by day. Rebalancing splits large partitions and coalesces small ones."""
    return rollups.withColumn("day", extract_iso_date("bucket")).hint(
        "rebalance", "day"
    )


def compute_rollups_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute point-in-time rollups from the events that had arrived by `as_of`, alongside their final counts."""
    has_arrived = F.col("arrived_at") <= F.lit(as_of)
    rollups = fold(
        events,
        known_count=F.count_if(has_arrived),
        known_total=sum_or_zero(F.when(has_arrived, F.col("value"))),
    )
    return rollups.filter(F.col("known_count") > 0).select(
        *ROLLUP_KEY,
        F.col("known_count").alias("event_count"),
        F.col("known_total").alias("total"),
        F.col("event_count").alias("final_count"),
    )


def downsample(rollups: DataFrame) -> DataFrame:
    """Aggregate minute rollups to hourly, daily and all-time grains, per event type and across all types."""
    minute_rollups = rollups.groupingSets([ROLLUP_KEY, ["bucket"]], *ROLLUP_KEY).agg(
        (F.grouping("event_type") == 1).alias("all_types"), *rollup_merge_aggregates()
    )
    periods = F.create_map(
        F.lit("hour"),
        extract_iso_hour("bucket"),
        F.lit("day"),
        extract_iso_date("bucket"),
        F.lit("all"),
        F.lit("all"),
    )
    return (
        minute_rollups.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy(
            "grain",
            "period",
            "all_types",
            F.coalesce("event_type", F.lit("")).alias("event_type"),
        )
        .agg(
            *rollup_merge_aggregates(),
            F.count("*").alias("active_minutes"),
            F.max("event_count").alias("peak_minute_count"),
        )
    )


def compute_decimal_totals(events: DataFrame) -> DataFrame:
    """Compute daily totals as exact decimals, so that the result does not depend on summation order."""
    decimal_value = F.when(
        F.abs("value") < DECIMAL_LIMIT, F.col("value").cast(DECIMAL_VALUE)
    )
    return events.groupBy(F.to_date("occurred_at").alias("day"), "event_type").agg(
        F.count("*").alias("event_count"),
        (F.count("*") - F.count(decimal_value)).alias("skipped"),
        sum_or_zero(decimal_value).alias("total"),
    )


def compute_tenant_daily_usage(events: DataFrame) -> DataFrame:
    """Compute usage per tenant and event date. Grouping sets aggregate by minute and by type in one pass."""
    usage_key = ("tenant_id", "day")
    keyed_events = events.withColumns(
        {
            "tenant_id": tenant_or_default(),
            "day": F.to_date("occurred_at"),
            "minute": truncate_to_minute("occurred_at"),
        }
    )
    subtotals = keyed_events.groupingSets(
        [(*usage_key, "minute"), (*usage_key, "event_type")],
        *usage_key,
        "minute",
        "event_type",
    ).agg(F.count("*").alias("events"), F.sum("value").alias("value"))
    is_minute = F.col("minute").isNotNull()
    return subtotals.groupBy(*usage_key).agg(
        F.sum(F.when(is_minute, F.col("events"))).alias("event_count"),
        sum_or_zero(F.when(is_minute, F.col("value"))).alias("total"),
        F.count("event_type").alias("event_types"),
        F.count("minute").alias("active_minutes"),
        F.max(F.when(is_minute, F.col("events"))).alias("peak_minute_count"),
        most_frequent("event_type", "events").alias("top_type"),
    )
