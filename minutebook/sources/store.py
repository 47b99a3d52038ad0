"""Transactional store for claims (records of processed event ids) and their minute rollups.

Delivery is at-least-once. Aggregation is exactly-once because an event's claim and its rollup contribution are
committed atomically: after a failure, either both exist and the redelivery is deduplicated, or neither does.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from minutebook.functions.aggregates import alias_columns, sum_or_zero
from minutebook.functions.times import extract_iso_date, ceil_to_bucket
from minutebook.operators.dedupe import COUNTED_FIELDS, deduplicate_events
from minutebook.operators.rollups import ROLLUP_SCHEMA, partition_by_day, fold, merge
from minutebook.session import run_concurrently
from minutebook.sources.dataset import (
    COMPACTION,
    Commit,
    Dataset,
    Part,
    Snapshot,
    Table,
)

# New claims include the event's aggregation inputs, so a batch's rollups come from exactly the rows it claimed.
CLAIMS = Table(
    "claims",
    "event_id string, shard_id bigint, claimed_at timestamp, "
    "seq bigint, event_type string, value double, occurred_at timestamp",
)
# Each batch appends small additive deltas; compaction merges them into the rollups, which are partitioned by day.
ROLLUP_DELTAS = Table("rollup_deltas", ROLLUP_SCHEMA)
ROLLUPS = Table("rollups", f"{ROLLUP_SCHEMA}, day string", partition_by="day")

# In addition to its events, a batch may include one marker row with this column set for each of its unclaimed ids.
UNCLAIMED_COLUMN = "is_unclaimed"

# Without marker rows, a batch is broadcast (one 8-byte hash per event) to avoid shuffling the claims, but only
# when the batch is small enough and the claims table is large enough.
MAX_BROADCAST_EVENTS = 5_000_000
MIN_CLAIMS_FOR_BROADCAST = 10_000_000


@dataclass(frozen=True)
class ApplyResult:
    """Counts from applying a batch. `inserted + duplicates` always equals the number of events in the batch."""

    inserted: int
    duplicates: int


class Store(Dataset):
    """Claims and rollups under one directory. A store that does not exist yet is treated as empty."""

    def claims(self) -> DataFrame:
        """Return one row per processed event id."""
        return self.read(CLAIMS)

    def rollups(self, since: datetime | None = None) -> DataFrame:
        """Return one row per bucket and event type, optionally limited to buckets starting at or after `since`."""
        return merge(rollup_rows(self.latest(), since))

    def progress_folder(self, reader: str) -> str:
        """Return the checkpoint directory for a stream writing to this store. After a reset, it is new and empty."""
        return (
            self.root
            / "progress"
            / f"since-{self.latest().notes.get('cleared_at', 0)}"
            / reader
        ).path

    def apply(
        self,
        events: DataFrame,
        order: Sequence[str] = ("seq",),
        scope: str | None = None,
    ) -> ApplyResult:
        """Aggregate events with unclaimed ids, using the first row by `order` for each id.

        Writers with disjoint sets of ids can run concurrently if each passes its own `scope`.
        Any other overlap raises `CommitConflict` in the later writer, and none of its changes are applied.
        """
        with self.commit(scope) as commit:
            return claim_and_count(commit, events, order)

    def load(
        self, claims: DataFrame | None = None, rollups: DataFrame | None = None
    ) -> None:
        """Overwrite the store with another store's claims and rollups, summing the rollups across shards."""
        with self.commit() as commit:
            _clear(commit)
            writes = ((_replace_claims, claims), (_replace_rollups, rollups))
            run_concurrently(
                self.spark,
                *(partial(write, commit, df) for write, df in writes if df is not None),
            )

    def reset(self) -> None:
        """Atomically clear all claims and rollups, and invalidate the checkpoints in `progress_folder`."""
        with self.commit() as commit:
            _clear(commit)

    def replace_range(self, start: datetime, end: datetime, rollups: DataFrame) -> None:
        """Replace the buckets in `[start, end)` with those from `rollups`, rewriting only their day partitions."""
        in_range = bucket_within(start, end)
        first_day, last_day = (
            ceil_to_bucket(bound).partition("T")[0] for bound in (start, end)
        )
        with self.commit() as commit:
            days = [
                part
                for part in commit.base.parts_of(ROLLUPS)
                if first_day <= part.value <= last_day
            ]
            retained_rollups = _with_deltas(
                commit.base, commit.base.read(ROLLUPS, days)
            ).filter(~in_range)
            _replace_rollups(
                commit, retained_rollups.unionByName(rollups.filter(in_range)), days
            )

    def expire_claims(self, cutoff: datetime) -> None:
        """Remove claims older than `cutoff`. An expired id is counted again if it is redelivered."""
        with self.commit() as commit:
            _replace_claims(
                commit, commit.base.read(CLAIMS).filter(~claimed_before(cutoff))
            )
            _mark_claims_changed(commit)

    def compact(self) -> None:
        """Merge deltas into their day partitions and claims into one directory. Safe to run during ingestion."""
        with self.commit(COMPACTION) as commit:
            _compact_deltas(commit)
            _replace_claims(commit, commit.base.read(CLAIMS))

    def fold_deltas(self) -> Snapshot:
        """Merge deltas into their day partitions and return the resulting snapshot."""
        commit = self.begin(COMPACTION)
        if not commit.base.parts_of(ROLLUP_DELTAS):
            return commit.base
        _compact_deltas(commit)
        return commit.publish()

    def compact_recent(self) -> None:
        """Run the minor compaction that a streaming counter performs between batches. Usually a no-op."""
        self.merge_recent(CLAIMS)
        self.merge_recent(ROLLUP_DELTAS, merge)

    def batch_audit(self) -> DataFrame:
        """Return each applied batch's received, inserted and duplicate counts and duration from the commit history."""
        inserted = F.col("events_processed")
        duplicates = F.col("events_duplicate")
        metrics = alias_columns(
            {
                "received": inserted + duplicates,
                "inserted": inserted,
                "duplicates": duplicates,
            }
        )
        commits = self.history("batches", "events_processed", "events_duplicate")
        return commits.filter(F.col("batches") > 0).select(
            "version", *metrics, "duration_s"
        )


def claim_and_count(
    commit: Commit, events: DataFrame, order: Sequence[str]
) -> ApplyResult:
    """Add a batch's new claims and their rollup deltas to `commit`."""
    result = _claim(commit, events, order)
    if result.inserted:
        commit.append(ROLLUP_DELTAS, fold(commit.added(CLAIMS)))
    return result


def claim_and_count_by_day(
    commit: Commit, events: DataFrame, order: Sequence[str]
) -> ApplyResult:
    """Like `claim_and_count`, but write rollups directly to the day partitions. Intended for bulk loads."""
    result = _claim(commit, events, order)
    if result.inserted:
        commit.append(ROLLUPS, partition_by_day(fold(commit.added(CLAIMS))))
    return result


def rollup_rows(snapshot: Snapshot, since: datetime | None = None) -> DataFrame:
    """Return a snapshot's rollups and deltas, unmerged. `since` prunes day partitions and row groups."""
    if since is None:
        return _with_deltas(snapshot, snapshot.read(ROLLUPS))
    min_bucket = F.lit(ceil_to_bucket(since))
    pruned_rollups = snapshot.read(ROLLUPS).filter(
        F.col("day") >= extract_iso_date(min_bucket)
    )
    return _with_deltas(snapshot, pruned_rollups).filter(F.col("bucket") >= min_bucket)


def claims_signature(metadata: Mapping[str, object], scope: str | None) -> str:
    """Return a hash of store metadata that changes whenever the claimed ids in `scope` may have changed."""
    change_tokens = {
        key: value for key, value in metadata.items() if key.startswith("claims/")
    }
    relevant = (
        change_tokens.values()
        if scope is None
        else (change_tokens.get("claims/"), change_tokens.get(f"claims/{scope}"))
    )
    return hashlib.sha256(str(sorted(map(str, relevant))).encode()).hexdigest()


def get_affected_partitions(days: Sequence[Part], rollups: DataFrame) -> list[Part]:
    """Return the partitions in `days` for which `rollups` has at least one bucket."""
    affected = (
        {
            day
            for (day,) in rollups.select(extract_iso_date("bucket"))
            .distinct()
            .collect()
        }
        if days
        else set()
    )
    return [part for part in days if part.value in affected]


def bucket_within(start: datetime, end: datetime) -> Column:
    """Return a predicate matching rollups whose bucket starts in `[start, end)`."""
    return (F.col("bucket") >= ceil_to_bucket(start)) & (
        F.col("bucket") < ceil_to_bucket(end)
    )


def claimed_before(cutoff: datetime) -> Column:
    """Return a predicate matching claims older than `cutoff`. A null `claimed_at` evaluates to false."""
    return F.coalesce(F.col("claimed_at") < F.lit(cutoff), F.lit(False))


def _claim(commit: Commit, events: DataFrame, order: Sequence[str]) -> ApplyResult:
    cols = [name for name in ("seq", *COUNTED_FIELDS) if name in events.columns]
    if UNCLAIMED_COLUMN in events.columns:
        is_event = F.col(UNCLAIMED_COLUMN).isNull()
        aggs = {"copies": F.count_if(is_event), "is_new": F.bool_or(~is_event)}
        candidates = deduplicate_events(
            events, *cols, order=[UNCLAIMED_COLUMN, *order], **aggs
        ).filter("copies > 0")
    else:
        claimed_ids = _claims_to_check(commit.base, events).withColumn(
            "is_new", F.lit(False)
        )
        candidates = deduplicate_events(
            events, *cols, order=order, copies=F.count("*")
        ).join(claimed_ids, "event_id", "left")
    is_new = F.coalesce("is_new", F.lit(True))
    metrics = Observation()
    new_claims = (
        candidates.observe(
            metrics,
            sum_or_zero("copies").alias("received"),
            F.count_if(is_new).alias("inserted"),
        )
        .filter(is_new)
        .select("event_id", F.current_timestamp().alias("claimed_at"), *cols)
    )
    _mark_claims_changed(commit)
    commit.append(CLAIMS, new_claims)

    result = ApplyResult(
        metrics.get["inserted"], metrics.get["received"] - metrics.get["inserted"]
    )
    commit.counters.update(
        batches=1,
        claims=result.inserted,
        events_processed=result.inserted,
        events_duplicate=result.duplicates,
    )
    return result


def _claims_to_check(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Return the claimed ids to deduplicate a batch against.

    A small batch's id hashes are broadcast to prefilter the claims without a shuffle; a hash collision only passes
    an extra claim to the exact join. A large batch is joined against all claims.
    """
    claimed_ids = snapshot.read(CLAIMS).select("event_id")
    if (
        snapshot.counters.get("claims", 0) < MIN_CLAIMS_FOR_BROADCAST
        or events.count() > MAX_BROADCAST_EVENTS
    ):
        return claimed_ids
    hashes = events.select(F.xxhash64("event_id").alias("id_hash"))
    return claimed_ids.join(
        F.broadcast(hashes), F.xxhash64("event_id") == F.col("id_hash"), "left_semi"
    )


def _mark_claims_changed(commit: Commit) -> None:
    commit.notes[f"claims/{commit.scope or ''}"] = uuid.uuid4().hex


def _compact_deltas(commit: Commit) -> None:
    days = get_affected_partitions(
        commit.base.parts_of(ROLLUPS), commit.base.read(ROLLUP_DELTAS)
    )
    _replace_rollups(
        commit, _with_deltas(commit.base, commit.base.read(ROLLUPS, days)), days
    )


def _clear(commit: Commit) -> None:
    for table in (CLAIMS, ROLLUPS, ROLLUP_DELTAS):
        commit.clear(table)
    commit.counters.subtract(commit.base.counters)
    commit.notes |= {
        name: None for name in commit.base.notes if name.startswith("read/")
    }
    commit.notes["cleared_at"] = commit.base.version + 1
    _mark_claims_changed(commit)


def _replace_claims(commit: Commit, claims: DataFrame) -> None:
    metrics = Observation()
    commit.replace(CLAIMS, claims.observe(metrics, F.count("*").alias("claims")))
    commit.counters["claims"] = metrics.get["claims"] - commit.base.counters.get(
        "claims", 0
    )


def _replace_rollups(
    commit: Commit, rollups: DataFrame, days: Sequence[Part] | None = None
) -> None:
    """Clear all deltas and overwrite the given day partitions (all by default) with `rollups`."""
    commit.clear(ROLLUP_DELTAS)
    commit.replace(ROLLUPS, partition_by_day(merge(rollups)), days)


def _with_deltas(snapshot: Snapshot, base_rollups: DataFrame) -> DataFrame:
    return base_rollups.drop("day").unionByName(snapshot.read(ROLLUP_DELTAS))
