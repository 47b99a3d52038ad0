"""Incrementally refresh the dashboard tiles as events stream in."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from minutebook.functions.aggregates import most_frequent, sum_or_zero
from minutebook.functions.times import EPOCH
from minutebook.operators import dashboard
from minutebook.operators.rollups import rollup_merge_aggregates
from minutebook.sources.dataset import Commit, Dataset, Snapshot, Table
from minutebook.sources.store import ROLLUPS, Store, rollup_rows
from minutebook.streaming.counter import EventCounter
from minutebook.streaming.gauge import never_failing

TILES = Table(
    "tiles",
    "events bigint, value double, buckets bigint, top_type string, current_bucket string, current_count bigint, "
    "completed_events bigint, peak_count bigint",
)
DAY_TOTALS = Table(
    "day_totals",
    "day string, event_type string, event_count bigint, total double, buckets bigint",
)


class LiveDashboard(EventCounter):
    """Counts deliveries and publishes the dashboard tiles to `output_dataset` after every batch.

    The latest arrival time serves as the current time. All tiles use the same store snapshot, so they are
    consistent. Totals are stored per day and event type, so only the day partitions a batch changed are reread.
    """

    def __init__(self, store: Store, output_dataset: Dataset):
        super().__init__(store)
        self.feed = output_dataset

    def tallies(self) -> dict[str, Column]:
        return {"clock_us": F.max(F.unix_micros("arrived_at"))}

    def write(
        self,
        commit: Commit,
        write_counts: Callable[[], object],
        decoded_df: DataFrame,
        stats: Row,
    ) -> None:
        commit.notes["clock_us"] = max(
            {stats.clock_us, commit.base.notes.get("clock_us")} - {None}, default=None
        )
        write_counts()

    def tidy(self) -> None:
        super().tidy()
        with never_failing("publish the tiles"):
            self.publish(self.store.fold_deltas())

    def publish(self, store_snapshot: Snapshot) -> None:
        """Publish the tiles for a store snapshot. All its rollups must already be merged into day partitions."""
        now = EPOCH + timedelta(microseconds=store_snapshot.notes.get("clock_us") or 0)
        recent_df = dashboard.tiles(
            rollup_rows(
                store_snapshot, now - timedelta(minutes=dashboard.TREND_MINUTES)
            ),
            now,
        )
        with self.feed.commit() as commit:
            commit.replace(DAY_TOTALS, _update_day_totals(store_snapshot, commit.base))
            all_time_df = _compute_all_time_totals(commit.added(DAY_TOTALS))
            metrics_df = recent_df.withColumn(
                "all_time", all_time_df.select(F.struct("*")).scalar()
            )
            commit.replace(
                TILES,
                metrics_df.select(
                    "all_time.*", *recent_df.drop(*all_time_df.columns).columns
                ),
            )
            commit.notes["store_version"] = store_snapshot.version

    def current(self) -> DataFrame:
        """Return the latest tiles, refreshing them first if the store has a newer version."""
        if self.feed.latest().notes.get("store_version") != self.store.latest().version:
            self.publish(self.store.fold_deltas())
        return self.feed.read(TILES)


def _update_day_totals(
    store_snapshot: Snapshot, published_snapshot: Snapshot
) -> DataFrame:
    day_parts = store_snapshot.parts_of(ROLLUPS)
    published_version = published_snapshot.notes.get("store_version", 0)
    changed_days = {
        part.value for part in day_parts if part.version > published_version
    }
    unchanged_df = published_snapshot.read(DAY_TOTALS).filter(
        F.col("day").isin([day for _, day in day_parts if day not in changed_days])
    )
    changed_groups = store_snapshot.read(
        ROLLUPS, [part for part in day_parts if part.value in changed_days]
    ).groupBy("day", "event_type")
    return unchanged_df.unionByName(
        changed_groups.agg(
            *rollup_merge_aggregates(), F.count_distinct("bucket").alias("buckets")
        )
    )


def _compute_all_time_totals(day_totals_df: DataFrame) -> DataFrame:
    type_totals_df = day_totals_df.groupBy("event_type").agg(
        *rollup_merge_aggregates(), F.sum("buckets").alias("buckets")
    )
    return type_totals_df.agg(
        sum_or_zero("event_count").alias("events"),
        sum_or_zero("total").alias("value"),
        sum_or_zero("buckets").alias("buckets"),
        most_frequent("event_type", "event_count").alias("top_type"),
    )
