"""Detect deliveries whose batch was not acknowledged within a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.times import to_micros
from minutebook.operators.batches import has_failed
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from minutebook.operators.skew import salted_join
from minutebook.session import cached
from minutebook.sources.dataset import Commit, Table
from minutebook.streaming.two_streams import IDLE_ALLOWANCE, TwoStreamJob

OVERDUE = Table(
    "overdue",
    "seq bigint, batch_id bigint, arrived_at timestamp, failed_attempts bigint",
    append_only=True,
)


class OverdueDeliveries(TwoStreamJob):
    """Flags a delivery as overdue if no successful attempt at its batch starts within `ack_timeout` of its arrival.

    Attempts in each timeout window are counted as the running total at its end minus the total before its start.
    This avoids a many-to-many join, so a batch's cost scales with deliveries plus attempts rather than their product.
    """

    waiting = Table(
        "waiting", "batch_id bigint, at timestamp, seq bigint, failed boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ack_timeout: timedelta,
        idle_allowance: timedelta | None = IDLE_ALLOWANCE,
    ):
        super().__init__(spark, path, idle_allowance)
        self.span_end_us = F.unix_micros("at") + to_micros(ack_timeout)

    @classmethod
    def signals(cls, deliveries_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
        """Combine the delivery and batch attempt streams into the input for `run`."""
        return cls.side_by_side(
            deliveries_df.select("batch_id", F.col("arrived_at").alias("at"), "seq"),
            attempts_df.select(
                "batch_id",
                F.col("started_at").alias("at"),
                has_failed().alias("failed"),
            ),
        )

    def settle(
        self, commit: Commit, buffered_df: DataFrame, watermark_us: Column
    ) -> None:
        finalized_df = buffered_df.filter(
            F.col("seq").isNotNull() & (self.span_end_us < watermark_us)
        )
        attempts_df = buffered_df.filter(F.col("seq").isNull()).withColumn(
            "tick", F.unix_micros("at")
        )
        with cached(self._in_doubt(finalized_df, attempts_df)) as candidates_df:
            commit.append(OVERDUE, self._overdue(candidates_df, attempts_df))

    def still_needed(self, buffered_df: DataFrame, watermark_us: Column) -> DataFrame:
        return buffered_df.filter(self.span_end_us >= watermark_us)

    def deliveries(self) -> DataFrame:
        """Return the overdue deliveries so far, each with the number of failed attempts in its timeout window."""
        return self.read(OVERDUE)

    def _in_doubt(self, deliveries_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
        """Filter out the common case: deliveries acknowledged in time by their batch's first successful attempt."""
        first_success_df = (
            attempts_df.filter(~F.col("failed"))
            .groupBy("batch_id")
            .agg(F.min("tick").alias("success"))
        )
        is_within_timeout = F.col("success").between(
            F.unix_micros("at"), self.span_end_us
        )
        joined_df = salted_join(
            deliveries_df, first_success_df, ["batch_id"], ["seq"], "left"
        )
        return joined_df.filter(F.col("success").isNull() | ~is_within_timeout).drop(
            "success"
        )

    def _overdue(self, deliveries_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
        bounds_by_sign = F.create_map(
            F.lit(-1), F.unix_micros("at") - 1, F.lit(1), self.span_end_us
        )
        window_bounds_df = deliveries_df.select(
            "*", F.explode(bounds_by_sign).alias("sign", "tick")
        )
        timeline_df = window_bounds_df.unionByName(
            attempts_df, allowMissingColumns=True
        )
        running_counts_df = with_running_aggregates(
            timeline_df,
            ["batch_id"],
            ["tick", "seq"],
            assign_range_blocks(timeline_df, ["tick", "seq"]),
            failures=RunningAggregate(F.sum, F.when(F.col("failed"), 1).otherwise(0)),
            successes=RunningAggregate(F.sum, F.when(~F.col("failed"), 1).otherwise(0)),
        )
        window_counts_df = (
            running_counts_df.filter(F.col("seq").isNotNull())
            .groupBy("seq", "batch_id", F.col("at").alias("arrived_at"))
            .agg(
                F.sum(F.col("sign") * F.col("failures")).alias("failed_attempts"),
                F.sum(F.col("sign") * F.col("successes")).alias("successes"),
            )
        )
        return window_counts_df.filter(F.col("successes") == 0).drop("successes")
