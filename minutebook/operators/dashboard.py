"""Dashboard queries. Each takes rollup rows, which do not need to be merged across shards first."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import most_frequent, sum_or_zero
from minutebook.functions.times import ceil_to_bucket
from minutebook.operators.rollups import ROLLUP_COLUMNS, merge, rollup_merge_aggregates

# Default lookback windows and row limits for the dashboard.
TIMESERIES_MINUTES = 60
TREND_MINUTES = 30
TOP_TYPES = 8
RECENT_ROWS = 12


def totals(rollups: DataFrame) -> DataFrame:
    """Return one row with the event count, total value and (minute, type) pair count; zeros for an empty store."""
    return merge(rollups).agg(
        sum_or_zero("event_count").alias("events"),
        sum_or_zero("total").alias("value"),
        F.count("*").alias("buckets"),
    )


def is_recent(now: datetime, minutes: int) -> Column:
    """Return whether a bucket starts at or after `now` minus `minutes`. A bucket spanning the cutoff is excluded."""
    return F.col("bucket") >= ceil_to_bucket(
        now - timedelta(minutes=_require_non_negative("minutes", minutes))
    )


def timeseries(
    rollups: DataFrame, now: datetime, minutes: int = TIMESERIES_MINUTES
) -> DataFrame:
    """Return the recent rollups, oldest first."""
    return merge(rollups.filter(is_recent(now, minutes))).orderBy(
        "bucket", "event_type"
    )


def get_top_types(rollups: DataFrame, limit: int = TOP_TYPES) -> DataFrame:
    """Rank the top event types by all-time count, with each count as a percentage of the highest."""
    top_count = F.greatest(F.get("top", 0)["event_count"], F.lit(1))
    ranked = _collect_top_types(rollups, limit).select(
        top_count.alias("leader"), F.posexplode("top").alias("index", "row")
    )
    return ranked.select(
        (F.col("index") + 1).alias("rank"),
        "row.*",
        (100.0 * F.col("row.event_count") / F.col("leader")).alias("percent_of_top"),
    )


def trend(rollups: DataFrame, now: datetime, minutes: int = TREND_MINUTES) -> DataFrame:
    """Return recent event counts per minute across all types.

    The latest minute is partial and would show a false drop, so it is marked completed only if it is the only one.
    """
    series = (
        rollups.filter(is_recent(now, minutes))
        .groupBy("bucket")
        .agg(F.sum("event_count").alias("event_count"))
    )
    bounds = series.agg(
        F.struct(F.min("bucket").alias("oldest"), F.max("bucket").alias("newest"))
    ).scalar()
    is_current = F.col("bucket") == F.col("ends.newest")
    is_completed = ~is_current | (F.col("bucket") == F.col("ends.oldest"))
    return series.withColumn("ends", bounds).select(
        "bucket",
        "event_count",
        is_current.alias("is_current"),
        is_completed.alias("is_completed"),
    )


def recent_minutes(
    rollups: DataFrame, now: datetime, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest completed minutes of the trend, newest first."""
    latest = (
        trend(rollups, now)
        .filter("is_completed")
        .orderBy(F.desc("bucket"))
        .limit(_require_non_negative("limit", limit))
    )
    collected = latest.agg(
        F.sort_array(
            F.collect_list(F.struct("bucket", "event_count")), asc=False
        ).alias("rows")
    )
    return collected.select(F.posexplode("rows").alias("index", "row")).select(
        (F.col("index") + 1).alias("rank"), "row.*"
    )


def snapshot(rollups: DataFrame, lag: Column, now: datetime) -> DataFrame:
    """Build the single document used to render the dashboard: `totals`, `lag`, `top` and `buckets`."""
    recent = merge(rollups.filter(is_recent(now, TREND_MINUTES)))
    return totals(rollups).select(
        F.struct("events", "value", "buckets").alias("totals"),
        lag.alias("lag"),
        _collect_top_types(rollups, TOP_TYPES).scalar().alias("top"),
        recent.agg(F.sort_array(F.collect_list(F.struct(*ROLLUP_COLUMNS))))
        .scalar()
        .alias("buckets"),
    )


def tiles(rollups: DataFrame, now: datetime) -> DataFrame:
    """Return the dashboard's summary metrics as one row, aggregating by type and by trend minute in one pass."""
    in_trend = is_recent(now, TREND_MINUTES)
    latest_bucket = rollups.filter(in_trend).agg(F.max("bucket")).scalar()
    subtotals = (
        merge(rollups)
        .withColumn("minute", F.when(in_trend, F.col("bucket")))
        .groupingSets([["event_type"], ["minute"]], "event_type", "minute")
        .agg(*rollup_merge_aggregates(), F.count("*").alias("pairs"))
        .withColumn("is_current", F.col("minute") == latest_bucket)
    )

    def when_grouped_by_type(value: Column) -> Column:
        return F.when(F.col("event_type").isNotNull(), value)

    event_count = F.col("event_count")
    current_count = sum_or_zero(F.when(F.col("is_current"), event_count))
    completed_count = F.when(~F.col("is_current"), event_count)
    return subtotals.agg(
        sum_or_zero(when_grouped_by_type(event_count)).alias("events"),
        sum_or_zero(when_grouped_by_type(F.col("total"))).alias("value"),
        sum_or_zero(when_grouped_by_type(F.col("pairs"))).alias("buckets"),
        most_frequent("event_type", "event_count").alias("top_type"),
        F.max("minute").alias("current_bucket"),
        current_count.alias("current_count"),
        F.coalesce(F.sum(completed_count), current_count).alias("completed_events"),
        F.coalesce(F.max(completed_count), current_count).alias("peak_count"),
    )


def _collect_top_types(rollups: DataFrame, limit: int) -> DataFrame:
    """Return one row with the `limit` most frequent types in the array `top`, breaking ties by name."""
    entry = F.struct(
        -F.col("event_count"),
        F.struct("event_type", "event_count", "total").alias("row"),
    )
    top_types = (
        rollups.groupBy("event_type")
        .agg(*rollup_merge_aggregates())
        .orderBy(F.desc("event_count"), "event_type")
        .limit(_require_non_negative("limit", limit))
    )
    return top_types.agg(F.sort_array(F.collect_list(entry))["row"].alias("top"))


def _require_non_negative(name: str, value: int) -> int:
    if not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a whole number of 0 or more, not {value!r}")
    return value
