"""Hourly traffic models. Each holds out the last full day and trains only on earlier arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.times import HOURS_PER_DAY, to_epoch_hour, from_epoch_hour
from minutebook.models.daily_cycle import hour_of_day_median
from minutebook.operators.dedupe import deduplicate_events
from minutebook.operators.trends import get_top_types
from minutebook.session import materialize

LATE_ARRIVAL_HOURS = 24


def forecast_hourly(deliveries: DataFrame) -> DataFrame:
    """Return predicted and actual hourly arrivals for the top event types over the holdout day.

    Each forecast is the event type's level times the service-wide seasonal factor for that hour of day. Both are
    estimated with medians.
    """
    first_hour, cutoff = _first_hour_and_cutoff(deliveries)
    events = deduplicate_events(deliveries, "event_type", "arrived_at")
    counts = materialize(
        events.groupBy("event_type", to_epoch_hour("arrived_at").alias("hour")).agg(
            F.count("*").alias("event_count")
        )
    )
    hour = F.col("hour")
    is_train = F.col("hour") < cutoff
    hours = F.sequence(
        F.lit(min(first_hour, cutoff)).cast("long"), F.lit(cutoff + HOURS_PER_DAY - 1)
    )
    type_window = Window.partitionBy("event_type")
    series = (
        get_top_types(counts.filter(is_train))
        .withColumn("hour", F.explode(hours))
        .join(counts, ["event_type", "hour"], "left")
        .fillna({"event_count": 0})
        .withColumn("seen", F.when(is_train, F.col("event_count")))
    )
    normalized = series.withColumn(
        "relative", F.try_divide("seen", F.avg("seen").over(type_window))
    )
    seasonal_factor = F.coalesce(hour_of_day_median(normalized, "relative"), F.lit(1.0))
    level = F.coalesce(
        F.median(F.try_divide("seen", "shape")).over(type_window), F.lit(0.0)
    )
    return (
        series.withColumn("shape", seasonal_factor)
        .withColumn("predicted", level * F.col("shape"))
        .filter(~is_train)
        .select(
            "event_type",
            from_epoch_hour(hour).alias("hour"),
            F.col("event_count").alias("actual"),
            "predicted",
        )
    )


def predict_final_counts(deliveries: DataFrame) -> DataFrame:
    """Predict final hourly counts, including late-arriving events, for the day before the cutoff.

    Uses the additive method of loss reserving. Historical hours give the arrival rate at each delay, relative to
    the baseline on-time count for their hour of day. Each recent hour adds the expected arrivals for the delays
    not yet observed. Scaling by the hour's own count instead would overestimate after a spike.
    """
    first_hour, cutoff = _first_hour_and_cutoff(deliveries)
    hour = F.col("hour")
    delay = F.col("delay")
    events = F.col("events")
    hours_late = F.greatest(
        to_epoch_hour("arrived_at") - to_epoch_hour("occurred_at"), F.lit(0)
    )
    event_delays = (
        deduplicate_events(deliveries, "occurred_at", "arrived_at")
        .select(
            to_epoch_hour("occurred_at").alias("hour"),
            hours_late.alias("delay"),
            F.lit(1).alias("events"),
        )
        .filter((hour < cutoff) & (delay <= LATE_ARRIVAL_HOURS))
    )
    recent_hours = deliveries.sparkSession.range(
        cutoff - HOURS_PER_DAY, cutoff, numPartitions=1
    )
    zero_fill_rows = recent_hours.filter(deliveries.exists()).select(
        "id", F.lit(0), F.lit(0)
    )
    lags = range(1, LATE_ARRIVAL_HOURS + 1)
    runoff_triangle = materialize(
        event_delays.union(zero_fill_rows)
        .groupBy("hour")
        .agg(
            sum_or_zero(F.when(hour + delay < cutoff, events)).alias("seen"),
            F.sum(events).alias("settled"),
            *(
                sum_or_zero(F.when(delay == lag, events)).alias(f"after_{lag}")
                for lag in (0, *lags)
            ),
        )
    )

    observed_hours = runoff_triangle.filter(hour >= first_hour)
    with_baseline = runoff_triangle.withColumn(
        "usual", F.coalesce(hour_of_day_median(observed_hours, "after_0"), F.lit(0.0))
    )

    def estimate_arrival_rate(lag: int) -> Column:
        is_observed = hour.between(first_hour, cutoff - lag - 1)
        arrivals, baseline = (
            F.sum(F.when(is_observed, F.col(name)))
            for name in (f"after_{lag}", "usual")
        )
        return F.coalesce(F.try_divide(arrivals, baseline), F.lit(0.0))

    remaining_rates = F.slice("rates", (cutoff - hour).cast("int"), LATE_ARRIVAL_HOURS)
    expected_late = F.col("usual") * F.aggregate(
        remaining_rates, F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        with_baseline.filter(hour >= cutoff - HOURS_PER_DAY)
        .withColumn(
            "rates",
            with_baseline.agg(F.array(*map(estimate_arrival_rate, lags))).scalar(),
        )
        .select(
            from_epoch_hour(hour).alias("hour"),
            "seen",
            "settled",
            (F.col("seen") + expected_late).alias("predicted"),
        )
    )


def _first_hour_and_cutoff(deliveries: DataFrame) -> tuple[int, int]:
    """Return the epoch hours of the earliest arrival and of the cutoff, one day before the latest arrival."""
    first, last = deliveries.agg(
        to_epoch_hour(F.min("arrived_at")), to_epoch_hour(F.max("arrived_at"))
    ).first()
    return first or 0, (last or 0) - HOURS_PER_DAY
