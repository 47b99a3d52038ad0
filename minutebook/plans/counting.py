"""Jobs that deduplicate deliveries by event id and count them, without modifying a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import batches, dedupe, rollups
from minutebook.plans.defaults import AS_OF_TIME
from minutebook.session import new_work_dir
from minutebook.sources.dataset import Dataset, Table
from minutebook.sources.tables import read_table, read_tables

PACKED_DELTAS = Table("packed_deltas", batches.PACKED_SCHEMA)


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events and sum their values by event-time minute and type."""
    return rollups.fold(_read_deduplicated_events(spark, data_dir))


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each event id with its duplicate count."""
    return dedupe.count_duplicates_per_event(
        read_table(spark, data_dir, "event_deliveries")
    )


def already_claimed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that the store would skip because their event id is already claimed."""
    return dedupe.find_claimed_deliveries(
        *read_tables(spark, data_dir, "event_deliveries", "processed_events")
    )


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids resent with a different payload, which first-wins deduplication discards."""
    return dedupe.find_conflicting_duplicates(
        read_table(spark, data_dir, "event_deliveries")
    )


def tenant_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's counted events, same-tenant duplicates and events lost to cross-tenant id collisions."""
    return dedupe.summarize_tenant_duplicates(
        read_table(spark, data_dir, "event_deliveries")
    )


def tenant_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per tenant and day, a breakdown that the minute rollups do not retain."""
    return rollups.compute_tenant_daily_usage(
        _read_deduplicated_events(spark, data_dir, "tenant_id")
    )


def decimal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily value totals as exact decimals to avoid floating-point drift in monetary and similar amounts."""
    return rollups.compute_decimal_totals(_read_deduplicated_events(spark, data_dir))


def rollups_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF_TIME
) -> DataFrame:
    """Return the point-in-time rollups at `as_of` alongside their final counts."""
    return rollups.compute_rollups_as_of(
        _read_deduplicated_events(spark, data_dir, "arrived_at"), as_of
    )


def bounded_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = batches.BATCH_SIZE
) -> DataFrame:
    """Split deliveries into ordered batches of at most `batch_size` and report what each would insert."""
    return batches.simulate_fixed_size_batches(
        read_table(spark, data_dir, "event_deliveries"), batch_size
    )


def batch_apply_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's inserted events, in-batch duplicates and previously processed events."""
    return batches.compute_apply_results(
        *read_tables(spark, data_dir, "event_deliveries", "processed_events")
    )


def batch_rollup_deltas(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each batch's rollup deltas as one record for a bulk upsert, and return them unpacked."""
    packed_deltas = batches.pack_deltas(read_table(spark, data_dir, "event_deliveries"))
    stored_deltas = Dataset(spark, output or new_work_dir(spark, "deltas")).replace(
        PACKED_DELTAS, packed_deltas
    )
    return batches.unpack_deltas(stored_deltas)


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    return dedupe.deduplicate_events(
        read_table(spark, data_dir, "event_deliveries"),
        *dedupe.COUNTED_FIELDS,
        *extra_fields,
    )
