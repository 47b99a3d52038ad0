"""Streaming deduplication by event id, with either unbounded state or a retention window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.functions.times import to_micros
from minutebook.operators.dedupe import CONTENT_FIELDS, deduplicate_events
from minutebook.operators.retention import passing_rows, compute_rows_per_interval
from minutebook.sources.dataset import Commit, Table
from minutebook.streaming.runner import StreamJob

FIRST_DELIVERIES = Table(
    "events",
    "event_id string, seq bigint, tenant_id string, event_type string, value double, occurred_at timestamp",
    append_only=True,
)
EMITTED = Table(
    "emitted", "seq bigint, event_id string, arrived_at timestamp", append_only=True
)
HELD_IDS = Table("held_ids", "event_id string, at bigint")


def track_ids(deliveries_df: DataFrame) -> DataFrame:
    """Return an update-mode stream of the deliveries plus an `is_new` marker row for each id in its first batch.

    Spark's state store holds only the ids, without event data, so cost scales with batch size rather than history.
    Streaming `dropDuplicates` does this too, but keeps an arbitrary duplicate and shuffles every row of a hot key.
    An id is new if all its rows have the same batch timestamp, which Spark reuses when it retries a batch.
    A row with a null `seq` only registers its id as seen.
    """
    is_delivery = F.col("seq").isNotNull()
    batch_timestamp = F.when(
        is_delivery, F.unix_millis(F.current_timestamp())
    ).otherwise(0)
    is_new = (F.min("stamp") == F.max("stamp")) & (F.min("stamp") > 0)
    markers_df = (
        deliveries_df.withColumn("stamp", batch_timestamp)
        .groupBy("event_id")
        .agg(is_new.alias("is_new"))
    )
    return deliveries_df.filter(is_delivery).unionByName(
        markers_df.filter("is_new"), allowMissingColumns=True
    )


def get_new_events(
    batch_df: DataFrame, *columns: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return `columns` from the first delivery of each new id in a `track_ids` batch."""
    deduplicated_df = deduplicate_events(
        batch_df, *columns, order=("is_new", *order), is_new=F.bool_or("is_new")
    )
    return deduplicated_df.filter("is_new").drop("is_new")


def seed_with_claims(deliveries_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Seed the deduplication state by adding a stream of already claimed ids as rows with a null `seq`.

    `claims_df` must not be rate-limited, so that all of it arrives in the first batch.
    """
    return deliveries_df.unionByName(
        claims_df.select("event_id"), allowMissingColumns=True
    )


class FirstDeliveries(StreamJob):
    """Appends each id's first delivery, however late its duplicates arrive. See `seed_with_claims` to seed the state."""

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return track_ids(stream_df)

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.append(
            FIRST_DELIVERIES, get_new_events(batch_df, "seq", *CONTENT_FIELDS)
        )

    def events(self) -> DataFrame:
        """Return all events emitted so far."""
        return self.read(FIRST_DELIVERIES)


class RetentionDedupe(StreamJob):
    """Emits a delivery unless its id was emitted within the preceding `retention`. Expects input in arrival order.

    State between batches holds only the ids emitted within the latest retention window.
    """

    def __init__(self, spark: SparkSession, path: str, retention: timedelta):
        super().__init__(spark, path)
        self.retention_us = to_micros(retention)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("event_id", "seq", "arrived_at")

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        # Keep time monotonic: clamp late rows to the high-water mark of the previous batches.
        high_water_mark_us = F.lit(commit.base.notes.get("clock_us"))
        clamped_df = batch_df.withColumn(
            "at", F.greatest(F.unix_micros("arrived_at"), high_water_mark_us)
        )
        min_time_us, max_time_us = clamped_df.agg(F.min("at"), F.max("at")).first()
        if max_time_us is None:
            return
        with_state_df = clamped_df.unionByName(
            commit.base.read(HELD_IDS), allowMissingColumns=True
        )
        rows_per_interval = compute_rows_per_interval(
            max_time_us - min_time_us, self.retention_us
        )
        with passing_rows(
            with_state_df, self.retention_us, rows_per_interval
        ) as deduplicated_df:
            commit.append(
                EMITTED, deduplicated_df.filter(F.col("seq").isNotNull()).drop("at")
            )
            commit.replace(
                HELD_IDS,
                deduplicated_df.filter(
                    F.col("at") + self.retention_us >= max_time_us
                ).select("event_id", "at"),
            )
        commit.notes["clock_us"] = max_time_us

    def held_ids(self) -> DataFrame:
        """Return the ids that would currently be dropped as duplicates."""
        return self.read(HELD_IDS).select("event_id")

    def emitted(self) -> DataFrame:
        """Return all emitted rows. `claim_no` numbers each id's emissions, at most one per retention window."""
        claim_no = F.row_number().over(
            Window.partitionBy("event_id").orderBy("arrived_at", "seq")
        )
        return self.read(EMITTED).withColumn("claim_no", claim_no)
