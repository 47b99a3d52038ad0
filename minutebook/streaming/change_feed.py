"""A rollup change feed that lets any number of dashboards maintain a replica without polling the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.dedupe import COUNTED_FIELDS
from minutebook.operators.rollups import (
    ROLLUP_KEY,
    ROLLUP_SCHEMA,
    partition_by_day,
    fold,
    merge,
)
from minutebook.sources.dataset import Commit, Table
from minutebook.sources.store import get_affected_partitions
from minutebook.streaming.dedupe import get_new_events, track_ids
from minutebook.streaming.runner import StreamJob

_VERSIONED_SCHEMA = f"{ROLLUP_SCHEMA}, version bigint"
FILES_PER_BATCH = 1000

LAST_DELTAS = Table("deltas", _VERSIONED_SCHEMA)
FEED = Table("feed", _VERSIONED_SCHEMA, append_only=True)
REPLICA_ROLLUPS = Table(
    "rollups", f"{_VERSIONED_SCHEMA}, day string", partition_by="day"
)


class ChangePublisher(StreamJob):
    """Aggregates deliveries in `seq` order and appends the full updated row for every rollup that a batch changed.

    A record's `version` is the highest `seq` aggregated into it, so it increases with every change. The publisher
    partitions its rollups by day, and each batch reads only the affected partitions.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_ids(stream)

    def write_batch(self, commit: Commit, batch: DataFrame) -> None:
        commit.replace(
            LAST_DELTAS,
            fold(get_new_events(batch, "seq", *COUNTED_FIELDS), version=F.max("seq")),
        )
        deltas = commit.added(LAST_DELTAS)
        days = get_affected_partitions(commit.base.parts_of(REPLICA_ROLLUPS), deltas)
        updated = merge(
            commit.base.read(REPLICA_ROLLUPS, days).drop("day").unionByName(deltas),
            version=F.max("version"),
        )
        commit.replace(REPLICA_ROLLUPS, partition_by_day(updated), days)
        commit.append(
            FEED,
            commit.added(REPLICA_ROLLUPS)
            .drop("day")
            .join(deltas, list(ROLLUP_KEY), "left_semi"),
        )

    def feed(self) -> DataFrame:
        """Stream the change feed from the beginning in bounded micro-batches."""
        return self.follow(FEED, FILES_PER_BATCH)


class Subscriber(StreamJob):
    """Upserts change feed records into a rollup replica, rewriting only the affected day partitions.

    The highest version of each rollup is kept, so duplicate and out-of-order records are safe.
    """

    def write_batch(self, commit: Commit, batch: DataFrame) -> None:
        days = get_affected_partitions(commit.base.parts_of(REPLICA_ROLLUPS), batch)
        candidates = (
            commit.base.read(REPLICA_ROLLUPS, days).drop("day").unionByName(batch)
        )
        latest_rollups = candidates.groupBy(*ROLLUP_KEY).agg(
            *(
                F.max_by(name, "version").alias(name)
                for name in ("event_count", "total", "version")
            )
        )
        commit.replace(REPLICA_ROLLUPS, partition_by_day(latest_rollups), days)

    def rollups(self) -> DataFrame:
        """Return the subscriber's replica of the rollups."""
        return self.read(REPLICA_ROLLUPS).drop("day")
