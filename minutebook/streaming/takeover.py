"""Take over from another consumer, resuming from a copy of its store and its committed offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.lag import consumer_lag, read_position
from minutebook.operators.decode import PARTITION_KEY
from minutebook.operators.dedupe import deduplicate_events
from minutebook.operators.offsets import get_committed_offsets
from minutebook.operators.skew import join_low_cardinality_keys
from minutebook.sources.dataset import Commit, Table
from minutebook.sources.store import CLAIMS
from minutebook.streaming.counter import LogCounter
from minutebook.streaming.runner import get_query_id

_READ = ("usable", "skipped")
_INSERTED = ("inserted", "inserted_value")
PARTITIONS = Table(
    "partitions",
    "topic string, partition_id bigint, start_offset bigint, next_offset bigint, usable bigint, skipped bigint, "
    "inserted bigint, inserted_value double",
)


class TakeoverCounter(LogCounter):
    """A log counter that commits each partition's next offset and statistics with every batch."""

    def has_taken_over(self) -> bool:
        return bool(self.store.latest().parts_of(PARTITIONS))

    def take_over(
        self, claims: DataFrame, rollups: DataFrame, log: DataFrame, commits: DataFrame
    ) -> None:
        """Load the previous consumer's store and start each `log` partition at its latest committed offset, or 0."""
        self.store.load(claims, rollups)
        partitions = (
            log.select(*PARTITION_KEY)
            .distinct()
            .join(get_committed_offsets(commits), list(PARTITION_KEY), "left")
        )
        start_offsets = partitions.select(
            *PARTITION_KEY, read_position().alias("start_offset")
        )
        self.store.replace(
            PARTITIONS, start_offsets.withColumn("next_offset", F.col("start_offset"))
        )

    def unread(self, log: DataFrame) -> DataFrame:
        """Return the distinct messages at or after each partition's start offset."""
        start_offsets = self.store.read(PARTITIONS).select(
            *PARTITION_KEY, "start_offset"
        )
        joined_df = join_low_cardinality_keys(
            log, start_offsets, PARTITION_KEY, ["log_offset"]
        )
        return (
            joined_df.filter("log_offset >= start_offset")
            .select(*self.order, "payload")
            .distinct()
        )

    def write(
        self,
        commit: Commit,
        count_events: Callable[[], object],
        batch_df: DataFrame,
        batch_stats: Row,
    ) -> None:
        super().write(commit, count_events, batch_df, batch_stats)
        query_id = get_query_id(self.store.spark)
        last_query_id, last_batch_id = commit.base.notes.get(
            "partitions_after", (query_id, -1)
        )
        if last_query_id == query_id and last_batch_id >= batch_stats.batch_id:
            return
        commit.notes["partitions_after"] = (query_id, batch_stats.batch_id)
        # If the checkpoint was lost, every message is replayed, so reset the read counts.
        previous = commit.base.read(PARTITIONS).drop(
            *(() if last_query_id == query_id else _READ)
        )

        is_usable = F.col("event_id").isNotNull()
        consumed = batch_df.select(
            *PARTITION_KEY,
            (F.col("log_offset") + 1).alias("next_offset"),
            is_usable.cast("long").alias("usable"),
            (~is_usable).cast("long").alias("skipped"),
        )
        deduplicated = deduplicate_events(
            batch_df.filter(is_usable), *PARTITION_KEY, "value", order=self.order
        )
        inserted = deduplicated.join(
            commit.added(CLAIMS), "event_id", "left_semi"
        ).select(
            *PARTITION_KEY,
            F.lit(1).alias("inserted"),
            F.col("value").alias("inserted_value"),
        )
        stats = previous.unionByName(consumed, allowMissingColumns=True).unionByName(
            inserted, allowMissingColumns=True
        )
        max_offsets = (
            F.max(name).alias(name) for name in ("start_offset", "next_offset")
        )
        sums = (sum_or_zero(name).alias(name) for name in _READ + _INSERTED)
        commit.replace(
            PARTITIONS, stats.groupBy(*PARTITION_KEY).agg(*max_offsets, *sums)
        )

    def report(self, end_offsets: DataFrame) -> DataFrame:
        """Return per-partition statistics since the takeover, with the initial and current lag behind `end_offset`."""
        stats = (
            self.store.read(PARTITIONS)
            .fillna(0)
            .join(end_offsets, list(PARTITION_KEY), "left")
        )
        has_end_offset = F.col("end_offset").isNotNull()
        return stats.select(
            *PARTITION_KEY,
            "start_offset",
            "next_offset",
            *_INSERTED,
            (F.col("usable") - F.col("inserted")).alias("duplicates"),
            "skipped",
            F.when(has_end_offset, consumer_lag(committed_offset="start_offset")).alias(
                "lag_before"
            ),
            F.when(has_end_offset, consumer_lag(committed_offset="next_offset")).alias(
                "lag_after"
            ),
        )

    def lag(self, end_offsets: DataFrame) -> int:
        """Return the current consumer lag summed over all partitions."""
        return self.report(end_offsets).agg(sum_or_zero("lag_after")).first()[0]
