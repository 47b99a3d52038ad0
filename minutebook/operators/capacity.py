"""Capacity planning: find the minimum constant processing rate that keeps the counter's backlog under a limit."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import aggregate_rows, sum_or_zero
from minutebook.functions.arithmetic import ceil_div, floor_div
from minutebook.functions.times import MINUTES_PER_DAY, to_epoch_minute
from minutebook.operators.ordered import RunningAggregate, with_running_aggregates
from minutebook.session import materialize

BACKLOG_LIMITS = (50, 500, 5000)
RATES_PER_PASS = 18


def find_required_rates(
    deliveries: DataFrame, limits: Sequence[int] = BACKLOG_LIMITS
) -> DataFrame:
    """Return the minimum integer rate per minute that keeps the backlog below each limit, with backlog metrics.

    The peak per-minute arrival count is always sufficient, and a rate that is `limit` lower never is. Each pass
    tests evenly spaced rates between these bounds against the per-minute counts, for all limits at once.
    """
    minute_counts = materialize(_count_arrivals_per_minute(deliveries))
    peak_arrivals = minute_counts.agg(F.max("arrivals")).first()[0] or 1
    best_rates = dict.fromkeys(limits, peak_arrivals)
    search_ranges = {
        limit: range(max(1, peak_arrivals - limit + 1), peak_arrivals)
        for limit in limits
    }
    while candidate_rates := {
        rate
        for rates in search_ranges.values()
        for rate in _sample_candidate_rates(rates)
    }:
        peak_backlogs = (
            _simulate_backlogs(minute_counts, candidate_rates)
            .groupBy("rate")
            .agg(F.max("backlog"))
            .collect()
        )
        for limit in limits:
            best_rates[limit] = min(
                [
                    best_rates[limit],
                    *(rate for rate, peak in peak_backlogs if peak < limit),
                ]
            )
            max_failing_rate = max(
                [
                    search_ranges[limit].start - 1,
                    *(rate for rate, peak in peak_backlogs if peak >= limit),
                ]
            )
            search_ranges[limit] = range(max_failing_rate + 1, best_rates[limit])

    def build_metrics(limit: int) -> dict[str, object]:
        is_best_rate = F.col("rate") == best_rates[limit]
        return {
            "backlog_limit": limit,
            "rate_per_minute": F.lit(best_rates[limit]).cast("long"),
            "peak_backlog": F.coalesce(
                F.max(F.when(is_best_rate, F.col("backlog"))), F.lit(0)
            ),
            "minutes_behind": sum_or_zero(
                F.when(is_best_rate, F.col("minutes_behind"))
            ),
        }

    return aggregate_rows(
        _simulate_backlogs(minute_counts, set(best_rates.values())),
        map(build_metrics, limits),
    )


def _sample_candidate_rates(rates: range) -> range:
    return rates[:: max(1, math.ceil(len(rates) / RATES_PER_PASS))]


def _count_arrivals_per_minute(deliveries: DataFrame) -> DataFrame:
    """Count `arrivals` per active minute (offset from 0), with the prior total (`before`) and preceding gap (`idle`)."""
    counts = deliveries.groupBy(to_epoch_minute("arrived_at").alias("minute")).agg(
        F.count("*").alias("arrivals")
    )
    minute = F.col("minute")
    return with_running_aggregates(
        counts,
        [],
        ["minute"],
        floor_div(minute, MINUTES_PER_DAY),
        total=RunningAggregate(F.sum, F.col("arrivals")),
        first=RunningAggregate(F.min, minute),
        previous=RunningAggregate(F.max, minute, before=True),
    ).select(
        (minute - F.col("first")).alias("minute"),
        "arrivals",
        (F.col("total") - F.col("arrivals")).alias("before"),
        F.coalesce(minute - F.col("previous") - 1, F.lit(0)).alias("idle"),
    )


def _simulate_backlogs(minute_counts: DataFrame, rates: Collection[int]) -> DataFrame:
    """For each rate and active minute, compute the ending `backlog` and `minutes_behind` since the previous one.

    The surplus is cumulative arrivals minus cumulative capacity. Since the backlog cannot be negative, it equals
    the surplus minus its running minimum, so the recurrence can be computed with running aggregates.
    """
    rate = F.col("rate")
    minute = F.col("minute")
    idle_minutes = F.col("idle")
    surplus_before = F.col("before") - rate * minute
    with_running_min = with_running_aggregates(
        minute_counts.withColumn(
            "rate", F.explode(F.lit(sorted(rates)).cast("array<bigint>"))
        ),
        ["rate"],
        ["minute"],
        floor_div(minute, MINUTES_PER_DAY),
        low=RunningAggregate(F.min, surplus_before),
        earlier_low=RunningAggregate(F.min, surplus_before, before=True),
    )
    backlog = F.greatest(
        surplus_before + F.col("arrivals") - rate - F.col("low"), F.lit(0)
    )
    previous_backlog = F.greatest(
        surplus_before + rate * idle_minutes - F.col("earlier_low"), F.lit(1)
    )
    idle_minutes_behind = F.least(ceil_div(previous_backlog, rate) - 1, idle_minutes)
    return with_running_min.select(
        "rate",
        backlog.alias("backlog"),
        (idle_minutes_behind + (backlog > 0).cast("long")).alias("minutes_behind"),
    )
