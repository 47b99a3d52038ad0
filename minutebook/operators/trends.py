"""Event-time series. Each starts by aggregating events by type and minute, or by a coarser time slot."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.arithmetic import floor_div
from minutebook.functions.evaluation import evaluate_once
from minutebook.functions.times import (
    MINUTES_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    to_epoch_minute,
    from_epoch_minute,
)
from minutebook.operators.dashboard import TOP_TYPES
from minutebook.operators.dedupe import COUNTED_FIELDS, deduplicate_events
from minutebook.operators.ordered import (
    RunningAggregate,
    with_lookback,
    with_running_aggregates,
)
from minutebook.operators.rollups import aggregate_by_minute

# A weight this small cannot change a double that holds at least one event, whatever count it multiplies.
NEGLIGIBLE_WEIGHT = 1e-40


def get_top_types(counts: DataFrame, limit: int = TOP_TYPES) -> DataFrame:
    """Return the event types with the highest total `event_count`, breaking ties by name."""
    type_totals = counts.groupBy("event_type").agg(F.sum("event_count").alias("events"))
    return (
        type_totals.orderBy(F.desc("events"), "event_type")
        .limit(limit)
        .select("event_type")
    )


def arrival_span(deliveries: DataFrame, arrival_slot: Column) -> Column:
    """Return a scalar struct with the `first` and `last` value of `arrival_slot`, an expression over `arrived_at`."""
    return deliveries.agg(
        F.struct(F.min(arrival_slot).alias("first"), F.max(arrival_slot).alias("last"))
    ).scalar()


def build_gap_filled_series(
    deliveries: DataFrame, num_types: int = TOP_TYPES, window_minutes: int = 15
) -> DataFrame:
    """Build a zero-filled minute series for the top types from first to last arrival, with a trailing average."""
    counts = _count_per_slot(deliveries, to_epoch_minute("occurred_at"))
    first = F.col("span.first")
    last = F.col("span.last")
    grid = (
        get_top_types(counts, num_types)
        .withColumn("span", arrival_span(deliveries, to_epoch_minute("arrived_at")))
        .withColumn("day", F.explode(F.sequence(first, last, F.lit(MINUTES_PER_DAY))))
        .repartition("event_type", "day")
        .select(
            "event_type",
            F.explode(
                F.sequence("day", F.least(F.col("day") + MINUTES_PER_DAY - 1, last))
            ).alias("slot"),
        )
    )
    series = grid.join(counts, ["event_type", "slot"], "left").fillna(
        {"event_count": 0}
    )
    trailing_window = (
        Window.partitionBy("event_type", "block")
        .orderBy("slot")
        .rowsBetween(1 - window_minutes, 0)
    )
    return (
        with_lookback(series, F.col("slot"), window_minutes)
        .withColumn(
            f"avg_{window_minutes}m", F.avg("event_count").over(trailing_window)
        )
        .filter("is_own")
        .select(
            "event_type",
            from_epoch_minute(F.col("slot")).alias("minute"),
            "event_count",
            f"avg_{window_minutes}m",
        )
    )


def compute_running_totals(deliveries: DataFrame) -> DataFrame:
    """Compute running counts and value totals per type over event time, plus a running count across all types.

    Each type's window partition holds one row per minute, regardless of its event volume.
    """
    type_window = Window.partitionBy("event_type").orderBy("minute")
    minute_rollups = aggregate_by_minute(
        deduplicate_events(deliveries, *COUNTED_FIELDS)
    )
    with_overall_count = with_running_aggregates(
        minute_rollups,
        [],
        ["minute"],
        to_epoch_hour("minute"),
        running_all=RunningAggregate(F.sum, F.col("event_count")),
    )
    return with_overall_count.select(
        "event_type",
        "minute",
        "event_count",
        F.sum("event_count").over(type_window).alias("running_count"),
        F.sum("total").over(type_window).alias("running_total"),
        "running_all",
    )


def get_hourly_top_types(deliveries: DataFrame, limit: int = TOP_TYPES) -> DataFrame:
    """Return the top event types per hour, with their rank and count in the previous clock hour."""
    hour_window = Window.partitionBy("slot")
    type_window = Window.partitionBy("event_type").orderBy("slot")
    ranked = _count_per_slot(deliveries, to_epoch_hour("occurred_at")).withColumns(
        {
            "rank": F.row_number().over(
                hour_window.orderBy(F.desc("event_count"), "event_type")
            ),
            "share": F.col("event_count") / F.sum("event_count").over(hour_window),
        }
    )

    def lag_one_hour(name: str) -> Column:
        return F.when(
            F.lag("slot").over(type_window) == F.col("slot") - 1,
            F.lag(name).over(type_window),
        )

    return ranked.select(
        from_epoch_hour(F.col("slot")).alias("hour"),
        "event_type",
        "rank",
        "event_count",
        "share",
        lag_one_hour("rank").alias("previous_rank"),
        lag_one_hour("event_count").otherwise(0).alias("previous_count"),
    ).filter(F.col("rank") <= limit)


def detect_count_spikes(
    deliveries: DataFrame,
    slot_minutes: int = 10,
    lookback_slots: int = 12,
    threshold: float = 5,
) -> DataFrame:
    """Find slots whose count is more than `threshold` median absolute deviations from the preceding slots' median.

    Each non-empty slot is replicated to the slots whose lookback window includes it, so the cost scales with the
    data rather than the full grid of types and slots. The slot of the latest arrival is incomplete and is excluded.
    """
    counts = _count_per_slot(
        deliveries, floor_div(to_epoch_minute("occurred_at"), slot_minutes)
    )
    event_count = F.col("event_count")
    age = F.col("age")
    target_slot = (F.col("slot") + age).alias("slot")
    lagged_counts = (
        counts.withColumn(
            "span",
            arrival_span(
                deliveries, floor_div(to_epoch_minute("arrived_at"), slot_minutes)
            ),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_slots))))
        .filter(
            (F.col("slot") + age).between(
                F.col("span.first") + lookback_slots, F.col("span.last") - 1
            )
        )
        .groupBy("event_type", target_slot)
        .agg(
            *(
                sum_or_zero(F.when(age == lag, event_count)).alias(f"back_{lag}")
                for lag in range(lookback_slots + 1)
            ),
            F.max(event_count).alias("greatest"),
        )
        .filter(F.col("greatest") > threshold)
    )
    previous_counts = [F.col(f"back_{lag}") for lag in range(1, lookback_slots + 1)]
    deviation = F.col("back_0") - F.col("baseline")
    return (
        lagged_counts.withColumn("baseline", evaluate_once(_median(previous_counts)))
        .withColumn(
            "spread",
            _median([F.abs(count - F.col("baseline")) for count in previous_counts]),
        )
        .filter(F.abs(deviation) > threshold * F.greatest("spread", F.lit(1.0)))
        .select(
            "event_type",
            from_epoch_minute(F.col("slot") * slot_minutes).alias("slot_start"),
            F.col("back_0").alias("event_count"),
            "baseline",
            "spread",
            F.when(deviation > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def compute_smoothed_rates(deliveries: DataFrame, memory: float = 0.9) -> DataFrame:
    """Compute an exponentially weighted moving average of events per minute, with `memory` as the decay factor.

    The recurrence unrolls to a running sum of weighted counts. Weights are relative to the start of a block to avoid
    overflow and underflow. Blocks are long enough that anything before the previous block has negligible weight.
    """
    if not 0 < memory < 1:
        raise ValueError(f"memory must lie between 0 and 1, not {memory}")
    lookback_minutes = math.ceil(math.log(NEGLIGIBLE_WEIGHT, memory))
    decay = F.pow(F.lit(memory), F.col("slot") - F.col("block") * lookback_minutes)
    running_window = Window.partitionBy("event_type", "block").orderBy("slot")
    return (
        with_lookback(
            _count_per_slot(deliveries, to_epoch_minute("occurred_at")),
            F.col("slot"),
            lookback_minutes,
        )
        .withColumn(
            "rate",
            (1 - memory)
            * decay
            * F.sum(F.col("event_count") / decay).over(running_window),
        )
        .filter("is_own")
        .select(
            "event_type",
            from_epoch_minute(F.col("slot")).alias("minute"),
            "event_count",
            "rate",
        )
    )


def _count_per_slot(deliveries: DataFrame, slot: Column) -> DataFrame:
    events = deduplicate_events(deliveries, "event_type", "occurred_at")
    return events.groupBy("event_type", slot.alias("slot")).agg(
        F.count("*").alias("event_count")
    )


def _median(values: list[Column]) -> Column:
    sorted_values = F.sort_array(F.array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2
