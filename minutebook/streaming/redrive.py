"""Reprocess dead letters using corrected payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.decode import MESSAGE_KEY
from minutebook.operators.dedupe import COUNTED_FIELDS, deduplicate_events
from minutebook.operators.rollups import ROLLUP_KEY, fold
from minutebook.session import cached
from minutebook.sources.dataset import Table
from minutebook.sources.store import CLAIMS, Store, claim_and_count
from minutebook.streaming.counter import LogCounter

OUTCOMES = Table(
    "redrive_outcomes",
    "topic string, partition_id bigint, log_offset bigint, outcome string, event_id string, event_type string, "
    "value double, occurred_at timestamp",
)


def redrive(store: Store, fixes_df: DataFrame) -> DataFrame:
    """Reprocess open dead letters in log order using their latest fixes, and return every dead letter's `outcome`.

    The outcome is `counted`, `duplicate` if the id was already counted, or `open` if the latest fix is missing,
    withdrawn or invalid. Only open dead letters are retried. Outcomes, claims and rollups are committed
    atomically, so an interrupted or repeated redrive never double-counts.
    """
    counter = LogCounter(store)
    join_keys = list(MESSAGE_KEY)
    latest_fixes_df = fixes_df.groupBy(*join_keys).agg(
        F.max_by("payload", F.struct("submitted_at", "fix_id")).alias("payload")
    )
    with store.commit() as commit:
        resolved_df = commit.base.read(OUTCOMES).filter("outcome != 'open'")
        unresolved_df = (
            commit.base.read(counter.letters)
            .select(*counter.order)
            .join(resolved_df, join_keys, "left_anti")
        )
        with cached(
            counter.decode(unresolved_df.join(latest_fixes_df, join_keys, "left"))
        ) as decoded_df:
            events_df = decoded_df.filter(F.col("event_id").isNotNull())
            claim_and_count(commit, events_df, counter.order)
            deduplicated_df = deduplicate_events(
                events_df, *join_keys, order=counter.order
            )
            counted_df = deduplicated_df.join(
                commit.added(CLAIMS), "event_id", "left_semi"
            )
            flagged_df = decoded_df.join(
                counted_df.select(*join_keys, F.lit(True).alias("won")),
                join_keys,
                "left",
            )
            outcome = (
                F.when(F.col("won"), "counted")
                .when(F.col("event_id").isNull(), "open")
                .otherwise("duplicate")
            )
            outcomes_df = flagged_df.select(
                *join_keys, outcome.alias("outcome"), "event_id", *COUNTED_FIELDS
            )
            commit.replace(OUTCOMES, resolved_df.unionByName(outcomes_df))
    return store.read(OUTCOMES)


def get_rollups_with_redrive_counts(store: Store) -> DataFrame:
    """Return the store's rollups, each with its number of redriven events."""
    redriven_rollups_df = fold(store.read(OUTCOMES).filter("outcome = 'counted'"))
    redrive_counts_df = redriven_rollups_df.select(
        *ROLLUP_KEY, F.col("event_count").alias("redriven")
    )
    return (
        store.rollups()
        .join(redrive_counts_df, list(ROLLUP_KEY), "left")
        .fillna({"redriven": 0})
    )
