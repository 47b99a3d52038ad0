"""Event-time window aggregations over a stream deduplicated by event ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.times import MINUTE_US, to_micros, truncate_to_minute
from minutebook.operators.dedupe import CONTENT_FIELDS, COUNTED_FIELDS
from minutebook.operators.rollups import (
    ROLLUP_SCHEMA,
    fold,
    aggregate_by_minute,
    merge,
    rollup_merge_aggregates,
)
from minutebook.session import materialize
from minutebook.sources.dataset import Commit, Table
from minutebook.streaming.dedupe import get_new_events, track_ids
from minutebook.streaming.runner import StreamJob

_EVENT_SCHEMA = (
    "event_id string, seq bigint, tenant_id string, event_type string, value double, occurred_at timestamp, "
    "arrived_at timestamp"
)
LATE_EVENTS = Table("late_events", _EVENT_SCHEMA, append_only=True)
OPEN_MINUTES = Table("open_minutes", ROLLUP_SCHEMA)
CLOSED_MINUTES = Table("closed_minutes", ROLLUP_SCHEMA, append_only=True)
WINDOW_DELTAS = Table(
    "window_deltas",
    "window_start timestamp, event_type string, event_count bigint, total double",
)


class ClosedMinutes(StreamJob):
    """Appends the final rollups of each one-minute window once, `allowed_lateness` after the window ends.

    The stream is in arrival order, and windows close based on arrival time at the service. A watermark on
    `occurred_at` would not work: a single event dated years ahead would close every window.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, allowed_lateness: timedelta):
        super().__init__(spark, path)
        self.allowance = allowed_lateness

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_ids(stream)

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        prev_clock_us = F.lit(commit.base.notes.get("clock_us"))
        stats = Observation()
        df = batch_df.observe(
            stats,
            F.greatest(F.max(F.unix_micros("arrived_at")), prev_clock_us).alias(
                "clock_us"
            ),
        )
        events = materialize(
            get_new_events(
                df, "seq", *CONTENT_FIELDS, "arrived_at", order=("arrived_at", "seq")
            )
        )
        clock_us = commit.notes["clock_us"] = stats.get["clock_us"]
        is_late = F.greatest(
            F.unix_micros("arrived_at"), prev_clock_us
        ) >= self._closes_at(truncate_to_minute("occurred_at"))
        commit.append(LATE_EVENTS, events.filter(is_late))

        rollups = merge(
            commit.base.read(OPEN_MINUTES).unionByName(fold(events.filter(~is_late)))
        )
        is_closed = self._closes_at(F.to_timestamp("bucket")) <= F.lit(clock_us)
        commit.clear(OPEN_MINUTES)
        commit.route(rollups, {CLOSED_MINUTES: is_closed, OPEN_MINUTES: F.lit(True)})

    def rollups(self) -> DataFrame:
        """Return the rollups of closed windows. These rows are never updated."""
        return self.read(CLOSED_MINUTES)

    def late_events(self) -> DataFrame:
        """Return the events that were not counted because they arrived after their window closed."""
        return self.read(LATE_EVENTS)

    def _closes_at(self, window_start: Column) -> Column:
        return F.unix_micros(window_start) + MINUTE_US + to_micros(self.allowance)


class SlidingCounts(StreamJob):
    """Maintains per-type counts and totals in `minutes`-long windows with a one-minute slide. Windows never close."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, minutes: int):
        super().__init__(spark, path)
        self.minutes = minutes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_ids(stream)

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        # Pre-aggregate by minute so that rollups, rather than raw events, are replicated across windows.
        window = F.window("minute", f"{self.minutes} minutes", "1 minute")
        deltas = aggregate_by_minute(
            get_new_events(batch_df, *COUNTED_FIELDS)
        ).withColumn("window_start", window["start"])
        commit.append(WINDOW_DELTAS, _sum_windows(deltas))

    def tidy(self) -> None:
        self.merge_recent(WINDOW_DELTAS, _sum_windows)

    def windows(self) -> DataFrame:
        """Return the current aggregates for every non-empty window."""
        return _sum_windows(self.read(WINDOW_DELTAS))


def _sum_windows(shares: DataFrame) -> DataFrame:
    return shares.groupBy("window_start", "event_type").agg(*rollup_merge_aggregates())
