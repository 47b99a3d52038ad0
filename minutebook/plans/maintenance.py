"""Batch jobs that load, update, compact and repair a store. Each returns rows read back from its output."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.times import to_minute_bucket
from minutebook.operators import ingest, reconcile, rollups
from minutebook.plans.defaults import REPAIR_END, REPAIR_START, STORE_COPIED_AT
from minutebook.session import run_concurrently, new_work_dir
from minutebook.sources.dataset import Dataset, Table
from minutebook.sources.store import (
    CLAIMS,
    ROLLUP_DELTAS,
    ROLLUPS,
    Store,
    bucket_within,
    claim_and_count_by_day,
    claimed_before,
    rollup_rows,
)
from minutebook.sources.tables import read_table, read_tables

MERGED_ROLLUPS = Table(
    "rollups", f"{rollups.ROLLUP_SCHEMA}, shards bigint, day string", partition_by="day"
)
COARSE_ROLLUPS = Table(
    "coarse_rollups",
    "grain string, period string, all_types boolean, event_type string, event_count bigint, total double, "
    "active_minutes bigint, peak_minute_count bigint",
    partition_by="grain",
)
REJECTED_ROWS = Table(
    "rejected_rows",
    "event_id string, user_id bigint, event_type string, value double, props string, occurred_at timestamp, "
    "reason string",
)


def apply_batches_to_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply deliveries to the existing store, and return its rollups with the number of events `added` to each."""
    store = _open_store(
        spark,
        output,
        *read_tables(spark, data_dir, "processed_events", "stored_rollups"),
    )
    store.apply(read_table(spark, data_dir, "event_deliveries"))
    snapshot = store.latest()
    added_counts = snapshot.added(ROLLUP_DELTAS).select(
        *rollups.ROLLUP_KEY, F.col("event_count").alias("added")
    )
    combined_df = rollup_rows(snapshot).unionByName(
        added_counts, allowMissingColumns=True
    )
    return rollups.merge(combined_df, added=sum_or_zero("added"))


def claim_new_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Claim the delivered event ids that are not yet in the store, and return the newly claimed events."""
    store = _open_store(
        spark, output, claims=read_table(spark, data_dir, "processed_events")
    )
    store.apply(read_table(spark, data_dir, "event_deliveries"))
    new_claims = store.latest().added(CLAIMS)
    return new_claims.select(
        "event_id",
        "seq",
        to_minute_bucket("occurred_at").alias("bucket"),
        "event_type",
        "value",
    )


def backfill_events_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill a store from the historical `events` table and record the rejected rows. Reruns are idempotent."""
    validated_df = ingest.validate_history(read_table(spark, data_dir, "events"))
    is_valid = F.col("reason").isNull()
    store = Store(spark, output or new_work_dir(spark, "store"))
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: claim_and_count_by_day(
                commit,
                validated_df.filter(is_valid),
                ("occurred_at", "event_type", "value"),
            ),
            lambda: commit.replace(REJECTED_ROWS, validated_df.filter(~is_valid)),
        )
    return store.rollups()


def recompute_rollup_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPAIR_START,
    end: datetime = REPAIR_END,
    output: str | None = None,
) -> DataFrame:
    """Atomically rebuild a range of buckets from the claimed events, leaving the rest of the store unchanged."""
    store = _open_store(
        spark, output, stored=read_table(spark, data_dir, "stored_rollups")
    )
    recomputed = reconcile.claimed_rollups(
        *read_tables(spark, data_dir, "event_deliveries", "processed_events")
    )
    store.replace_range(start, end, recomputed)
    return store.rollups().withColumn("recomputed", bucket_within(start, end))


def expire_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = STORE_COPIED_AT,
    retention_hours: int = 24,
    output: str | None = None,
) -> DataFrame:
    """Expire old claims to bound the table's size, and report what a replay could now double-count."""
    claims, deliveries = read_tables(
        spark, data_dir, "processed_events", "event_deliveries"
    )
    cutoff = now - timedelta(hours=retention_hours)
    store = _open_store(spark, output, claims=claims)
    expired = store.claims().filter(claimed_before(cutoff))
    store.expire_claims(cutoff)
    return reconcile.expiry_exposure(store.claims(), expired, deliveries)


def compact_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply deliveries to the store, compact its deltas into daily partitions, and summarize each partition."""
    store = _open_store(
        spark,
        output,
        *read_tables(spark, data_dir, "processed_events", "stored_rollups"),
    )
    store.apply(read_table(spark, data_dir, "event_deliveries"))
    store.compact()
    rollups_by_day = store.read(ROLLUPS).groupBy(F.to_date("day").alias("day"))
    return rollups_by_day.agg(
        F.count("*").alias("rollup_rows"), *rollups.rollup_merge_aggregates()
    )


def merge_rollups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the rollups of all shards into one table partitioned by day. A rerun overwrites it."""
    merged = rollups.merge(
        read_table(spark, data_dir, "stored_rollups"), shards=F.count("*")
    )
    target = Dataset(spark, output or new_work_dir(spark, "rollups"))
    return target.replace(MERGED_ROLLUPS, rollups.partition_by_day(merged)).drop("day")


def rollup_downsample(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Downsample minute rollups to hours, days and all time for long-range queries, and write one partition per grain."""
    downsampled = rollups.downsample(read_table(spark, data_dir, "stored_rollups"))
    return Dataset(spark, output or new_work_dir(spark, "rollups")).replace(
        COARSE_ROLLUPS, downsampled
    )


def _open_store(
    spark: SparkSession,
    path: str | None,
    claims: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> Store:
    """Open the store at `path`, initializing it from the given claims and rollups if it does not exist."""
    store = Store(spark, path or new_work_dir(spark, "store"))
    if not store.latest().version:
        store.load(claims, stored)
    return store
