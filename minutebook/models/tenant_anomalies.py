"""Detect hourly traffic anomalies against each tenant's own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.times import (
    HOURS_PER_DAY,
    MINUTE_US,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
)
from minutebook.functions.wire import tenant_or_default
from minutebook.models.daily_cycle import hour_of_day_median
from minutebook.operators.dedupe import deduplicate_events
from minutebook.session import materialize

LATE_AFTER_US = 5 * MINUTE_US
ANOMALY_THRESHOLD = 5.0
SILENT_HOURS_LISTED = 24

# The median absolute deviation (MAD) of the standard normal distribution.
NORMAL_MEDIAN_DEVIATION = 0.6745


def compute_anomaly_scores(deliveries: DataFrame) -> DataFrame:
    """Score each tenant and arrival hour, from the tenant's first hour to the table's last, including inactive hours.

    Gaps in activity get one row per hour for up to a day. The last row represents the rest of the gap, with its
    length in `hours`. The statistics include every hour of the gap. Four signals are scored in standard deviations:

    - `volume`: delivery count against the tenant's seasonal baseline; negative when lower than expected
    - `mix`: event type distribution against the tenant's overall distribution, using a G-test
    - `lateness` and `repeat`: late and duplicate delivery rates against the tenant's baseline rates

    Signals are scaled down for tenants where they are consistently noisy. `score` is the largest absolute signal
    score, `reason` names that signal, and `is_anomaly` flags scores of at least `ANOMALY_THRESHOLD`. All window
    functions run over hourly aggregates.
    """
    hourly_counts = materialize(_aggregate_hourly_counts(deliveries))
    hours = _with_expected_volume(
        _fill_missing_hours(_aggregate_tenant_hours(hourly_counts), hourly_counts),
        hourly_counts,
    )
    signals = {
        "volume": 2
        * (
            F.sqrt(F.col("deliveries") + 3 / 8)
            - F.sqrt(F.col("expected_deliveries") + 3 / 8)
        ),
        "mix": _type_mix_deviation(),
        "lateness": _excess_share("late"),
        "repeat": _excess_share("repeats"),
    }
    scored = hours.withColumns(signals).withColumns(
        {f"{name}_score": _normalize_by_tenant_noise(name) for name in signals}
    )
    top_signal = F.greatest(
        *(
            F.struct(F.abs(f"{name}_score").alias("score"), F.lit(name).alias("reason"))
            for name in signals
        )
    )
    return scored.filter("is_listed").select(
        "tenant_id",
        from_epoch_hour(F.col("hour")).alias("hour"),
        "hours",
        "deliveries",
        "expected_deliveries",
        *(f"{name}_score" for name in signals),
        top_signal["score"].alias("score"),
        top_signal["reason"].alias("reason"),
        (top_signal["score"] >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _aggregate_hourly_counts(deliveries: DataFrame) -> DataFrame:
    """Count total, late and duplicate deliveries per tenant, hour and event type."""
    group_keys = ("tenant_id", "hour", "event_type")
    keyed = deliveries.withColumns(
        {"tenant_id": tenant_or_default(), "hour": to_epoch_hour("arrived_at")}
    )
    with_late_flag = keyed.select(
        *group_keys,
        (micros_between("occurred_at", "arrived_at") > LATE_AFTER_US).alias("is_late"),
    )
    deduplicated = deduplicate_events(keyed, *group_keys).select(*group_keys)
    return (
        with_late_flag.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("is_late").alias("deliveries"),
            F.count_if("is_late").alias("late"),
            (F.count("is_late") - F.count_if(F.col("is_late").isNull())).alias(
                "repeats"
            ),
        )
    )


def _aggregate_tenant_hours(hourly_counts: DataFrame) -> DataFrame:
    """Roll up counts to tenant and hour, summing the per-type G-test terms into `log_ratio`."""
    delivery_count = F.col("deliveries")
    type_total = F.sum(delivery_count).over(
        Window.partitionBy("tenant_id", "event_type")
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("deliveries", "late", "repeats", "log_ratio")
    )
    return (
        hourly_counts.withColumn(
            "log_ratio", delivery_count * F.log(delivery_count / type_total)
        )
        .groupBy("tenant_id", "hour")
        .agg(F.count("*").alias("types"), *sums)
    )


def _fill_missing_hours(hours: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Fill each tenant's inactive hours with zero counts.

    Beyond `SILENT_HOURS_LISTED`, a gap is collapsed to one row per hour of day, with its frequency in `occurs`.
    """
    hour = F.col("hour")
    last_listed = F.col("last_listed")
    gap_end = F.col("until")
    next_active_hour = F.lead(hour).over(Window.partitionBy("tenant_id").orderBy(hour))
    hour_spine = (
        hourly_counts.select("tenant_id", "hour")
        .distinct()
        .withColumn(
            "until",
            F.coalesce(next_active_hour - 1, hourly_counts.agg(F.max(hour)).scalar()),
        )
        .withColumn("last_listed", F.least("until", hour + SILENT_HOURS_LISTED))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(hour, F.least(gap_end, last_listed + HOURS_PER_DAY - 1))
            ),
        )
        .select(
            "tenant_id",
            "hour",
            F.when(hour == last_listed, gap_end - hour + 1).otherwise(1).alias("hours"),
            F.when(hour >= last_listed, F.floor((gap_end - hour) / HOURS_PER_DAY) + 1)
            .otherwise(1)
            .alias("occurs"),
            (hour <= last_listed).alias("is_listed"),
        )
    )
    return hour_spine.join(hours, ["tenant_id", "hour"], "left").fillna(0)


def _with_expected_volume(hours: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Add `expected_deliveries` by allocating each tenant's total in proportion to service-wide hour-of-day medians."""
    hourly_totals = hourly_counts.groupBy("hour").agg(
        F.sum("deliveries").alias("deliveries")
    )
    weighted = hours.withColumn(
        "weight",
        F.coalesce(hour_of_day_median(hourly_totals, "deliveries"), F.lit(0.0)),
    )
    tenant_share = _over_tenant_window(F.sum("deliveries")) / _over_tenant_window(
        F.sum(F.col("weight") * F.col("occurs"))
    )
    return weighted.withColumn("expected_deliveries", F.col("weight") * tenant_share)


def _type_mix_deviation() -> Column:
    """Convert the hour's G statistic to an approximate z-score given its number of event types, floored at zero."""
    delivery_count = F.col("deliveries")
    g_statistic = 2 * (
        F.col("log_ratio")
        - delivery_count
        * F.log(delivery_count / _over_tenant_window(F.sum(delivery_count)))
    )
    return F.greatest(
        F.sqrt(2 * F.greatest(g_statistic, F.lit(0.0))) - F.sqrt(2 * F.col("types")),
        F.lit(0.0),
    )


def _excess_share(count_col: str) -> Column:
    """Score how far the hour's `count_col` rate exceeds the tenant's baseline rate.

    Uses the arcsine transform, which suits small counts.
    """
    baseline_rate = _over_tenant_window(F.sum(count_col)) / _over_tenant_window(
        F.sum("deliveries")
    )
    excess = F.asin(F.sqrt(F.try_divide(count_col, "deliveries"))) - F.asin(
        F.sqrt(baseline_rate)
    )
    return F.greatest(2 * F.sqrt("deliveries") * excess, F.lit(0.0))


def _normalize_by_tenant_noise(signal: str) -> Column:
    robust_std = (
        _over_tenant_window(F.percentile(F.abs(signal), 0.5, F.col("occurs")))
        / NORMAL_MEDIAN_DEVIATION
    )
    return F.col(signal) / F.greatest(robust_std, F.lit(1.0))


def _over_tenant_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("tenant_id"))
