"""Analyze late events and duplicates: arrival delays, rollup revisions, and watermark and retention trade-offs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.aggregates import aggregate_rows, sum_or_zero
from minutebook.functions.arithmetic import floor_div
from minutebook.functions.times import (
    MINUTE_US,
    MINUTES_PER_DAY,
    micros_between,
    to_epoch_minute,
    truncate_to_minute,
)
from minutebook.functions.wire import tenant_or_default
from minutebook.operators.dedupe import COUNTED_FIELDS, deduplicate_events
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from minutebook.operators.quantiles import exact_quantiles
from minutebook.operators.rollups import aggregate_by_minute
from minutebook.operators.skew import salted_join
from minutebook.session import materialize

ALLOWANCES_MINUTES = (0, 1, 5, 15, 60, 360, 1440)
RETENTION_WINDOWS_MINUTES = (1, 10, 60, 360, 1440, 10080)


def find_bucket_revisions(deliveries: DataFrame) -> DataFrame:
    """Return each minute in which late events changed a rollup, with the count before and after."""
    events = deduplicate_events(deliveries, *COUNTED_FIELDS, "arrived_at")
    deltas = aggregate_by_minute(
        events.withColumn("revised_at", truncate_to_minute("arrived_at")), "revised_at"
    )
    running_window = Window.partitionBy("minute", "event_type").orderBy("revised_at")
    is_late = F.col("revised_at") > F.col("minute")
    count_after = F.sum("event_count").over(running_window)
    return deltas.select(
        "minute",
        "event_type",
        "revised_at",
        F.count_if(is_late).over(running_window).cast("int").alias("revision"),
        F.col("event_count").alias("added_count"),
        F.col("total").alias("added_total"),
        (count_after - F.col("event_count")).alias("count_before"),
        count_after.alias("count_after"),
    ).filter(is_late)


def compute_delay_percentiles(deliveries: DataFrame) -> DataFrame:
    """Compute exact event-to-arrival delay percentiles per tenant. A negative delay means the producer clock is ahead."""
    events = deduplicate_events(
        deliveries, "seq", "tenant_id", "occurred_at", "arrived_at"
    )
    delay = micros_between("occurred_at", "arrived_at").alias("delay")
    delays = materialize(
        events.select(tenant_or_default().alias("tenant_id"), "seq", delay)
    )
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    tenant_stats = delays.groupBy("tenant_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("delay") < 0).alias("ahead_count"),
        F.max("delay").alias("max_us"),
    )
    return tenant_stats.join(
        exact_quantiles(delays, "tenant_id", "delay", "seq", quantiles), "tenant_id"
    ).select("tenant_id", "event_count", "ahead_count", *quantiles, "max_us")


def simulate_watermark_drops(
    deliveries: DataFrame, allowances: Sequence[int] = ALLOWANCES_MINUTES
) -> DataFrame:
    """Count the events that a watermark would drop from minute buckets for each allowed lateness.

    The watermark advances with event time, capped at each event's arrival time.
    """
    events = deduplicate_events(
        deliveries, "seq", "event_type", "occurred_at", "arrived_at"
    )
    max_event_time = RunningAggregate(
        F.max, F.least("occurred_at", "arrived_at"), before=True
    )
    with_max_event_time = with_running_aggregates(
        events,
        [],
        ["seq"],
        assign_range_blocks(deliveries, ["seq"]),
        clock=max_event_time,
    )
    minutes_past_end = to_epoch_minute("clock") - to_epoch_minute("occurred_at") - 1
    bucket_counts = with_max_event_time.groupBy(
        truncate_to_minute("occurred_at"), "event_type"
    ).agg(
        F.count("*").alias("events"),
        *(
            F.count_if(minutes_past_end >= allowance).alias(f"lost_{allowance}")
            for allowance in allowances
        ),
    )
    drop_metrics = (
        {
            "allowance_minutes": allowance,
            "dropped": sum_or_zero(f"lost_{allowance}"),
            "dropped_share": F.coalesce(
                F.sum(f"lost_{allowance}") / F.sum("events"), F.lit(0.0)
            ),
            "buckets_affected": F.count_if(F.col(f"lost_{allowance}") > 0),
        }
        for allowance in allowances
    )
    return aggregate_rows(bucket_counts, drop_metrics)


def evaluate_retention_windows(
    deliveries: DataFrame, windows: Sequence[int] = RETENTION_WINDOWS_MINUTES
) -> DataFrame:
    """For each retention window, count duplicates arriving after expiry and the peak number of retained claims."""
    claims = materialize(
        deliveries.groupBy("event_id")
        .agg(
            F.min_by("arrived_at", "seq").alias("claimed_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .select(
            F.when(
                _exceeds_retention("last_at", min(windows)), F.col("event_id")
            ).alias("event_id"),
            "claimed_at",
        )
    )
    late_duplicate_claims = claims.filter(F.col("event_id").isNotNull())
    late_counts = (
        salted_join(deliveries, late_duplicate_claims, ["event_id"], ["seq"])
        .groupBy("event_id")
        .agg(
            *(
                F.count_if(_exceeds_retention("arrived_at", window)).alias(
                    f"beyond_{window}"
                )
                for window in windows
            )
        )
    )
    duplicate_metrics = (
        {
            "window_minutes": window,
            "repeats_beyond": sum_or_zero(f"beyond_{window}"),
            "ids_beyond": F.count_if(F.col(f"beyond_{window}") > 0),
        }
        for window in windows
    )
    report = aggregate_rows(late_counts, duplicate_metrics).join(
        _compute_peak_claims(claims, windows), "window_minutes", "left"
    )
    return report.fillna({"peak_claims": 0})


def _exceeds_retention(arrival_column: str, window_minutes: int) -> Column:
    return micros_between("claimed_at", arrival_column) > window_minutes * MINUTE_US


def _compute_peak_claims(claims: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Find peak retained claims with a sweep line: add each minute's claims at its start, expire them a window later."""
    minute_counts = claims.groupBy(to_epoch_minute("claimed_at").alias("start")).agg(
        F.count("*").alias("claims")
    )
    added = F.struct(F.col("start").alias("minute"), F.col("claims").alias("change"))
    expired = F.struct(
        (F.col("start") + F.col("window_minutes")).alias("minute"),
        (-F.col("claims")).alias("change"),
    )
    deltas = minute_counts.withColumn(
        "window_minutes", F.explode(F.lit(list(windows)))
    ).select("window_minutes", F.inline(F.array(added, expired)))
    day_blocks = floor_div(F.col("minute"), MINUTES_PER_DAY)
    retained_counts = with_running_aggregates(
        deltas,
        ["window_minutes"],
        ["minute"],
        day_blocks,
        held=RunningAggregate(F.sum, F.col("change")),
    )
    return retained_counts.groupBy("window_minutes").agg(
        F.max("held").alias("peak_claims")
    )
