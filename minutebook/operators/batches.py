"""Delivery batch and write attempt operators. No step assumes that a batch is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import ceil_div, floor_div
from minutebook.functions.times import truncate_to_hour, micros_between
from minutebook.operators.dedupe import COUNTED_FIELDS, deduplicate_events
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    with_running_aggregates,
)
from minutebook.operators.quantiles import exact_quantiles
from minutebook.operators.rollups import ROLLUP_COLUMNS, ROLLUP_KEY, fold
from minutebook.operators.skew import find_hot_keys, salted_join
from minutebook.session import materialize

BATCH_SIZE = 500

# Array columns of a packed record, in the same order as the corresponding rollup columns.
PACKED_ARRAY_COLUMNS = ("buckets", "types", "counts", "totals")
PACKED_SCHEMA = (
    "batch_id bigint, part bigint, buckets array<string>, types array<string>, counts array<bigint>, "
    "totals array<double>"
)


def has_failed() -> Column:
    """Return whether an attempt was not acknowledged, causing its batch to be redelivered."""
    return F.col("outcome") != "ok"


def has_written() -> Column:
    """Return whether an attempt committed its batch to the store, acknowledged or not."""
    return F.col("outcome").isin("ok", "failed_after_commit")


def compute_batch_sizes(deliveries: DataFrame) -> DataFrame:
    """Count the `deliveries` in each batch, including duplicates."""
    return deliveries.groupBy("batch_id").agg(F.count("*").alias("deliveries"))


def summarize_batch_writes(attempts: DataFrame) -> DataFrame:
    """Return the write count (`writes`) and first write time (`written_at`) of each committed batch."""
    committed_attempts = attempts.filter(has_written())
    return committed_attempts.groupBy("batch_id").agg(
        F.count("*").alias("writes"), F.min("started_at").alias("written_at")
    )


def simulate_fixed_size_batches(
    deliveries: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the queue into consecutive batches of `batch_size` and count each one's inserts into an empty store.

    Each id's first `seq` is added as a zero-weight marker row, which falls in the same batch as its delivery.
    """
    markers = (
        deliveries.groupBy("event_id")
        .agg(F.min("seq").alias("seq"))
        .select("seq", F.lit(0).alias("weight"))
    )
    queue = materialize(
        deliveries.select("seq", F.lit(1).alias("weight")).unionByName(markers)
    )
    numbered = with_running_aggregates(
        queue,
        [],
        ["seq"],
        assign_range_blocks(queue, ["seq"]),
        place=RunningAggregate(F.sum, F.col("weight")),
    )
    received = F.sum("weight")
    inserted = F.count_if(F.col("weight") == 0)
    return numbered.groupBy(
        floor_div(F.col("place") - 1, batch_size).alias("batch_no")
    ).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        received.alias("received"),
        inserted.alias("inserted"),
        (received - inserted).alias("duplicates"),
    )


def compute_apply_results(deliveries: DataFrame, claims: DataFrame) -> DataFrame:
    """Count each recorded batch's inserts and its duplicates by cause, given the store's initial `claims`."""
    id_counts = deliveries.groupBy("event_id", "batch_id").agg(
        F.count("*").alias("copies")
    )
    batch_sizes = id_counts.groupBy("batch_id").agg(
        F.sum("copies").alias("received"), F.count("*").alias("ids")
    )
    first_batches = deliveries.groupBy("event_id").agg(
        F.min_by("batch_id", "seq").alias("batch_id")
    )
    insert_counts = (
        first_batches.join(claims, "event_id", "left_anti")
        .groupBy("batch_id")
        .agg(F.count("*").alias("inserted"))
    )
    received = F.col("received")
    distinct_ids = F.col("ids")
    inserted = F.coalesce("inserted", F.lit(0))
    return batch_sizes.join(insert_counts, "batch_id", "left").select(
        "batch_id",
        "received",
        inserted.alias("inserted"),
        (received - inserted).alias("duplicates"),
        (received - distinct_ids).alias("in_batch_repeats"),
        (distinct_ids - inserted).alias("known_ids"),
    )


def pack_deltas(deliveries: DataFrame, deltas_per_part: int | None = None) -> DataFrame:
    """Aggregate each batch into rollup deltas and pack them as parallel arrays for a single bulk upsert.

    By default each batch becomes one record, regardless of size. For sinks with a record size limit,
    `deltas_per_part` splits a batch into `part`s of approximately that many deltas.
    """
    deltas = fold(
        deduplicate_events(deliveries, "batch_id", *COUNTED_FIELDS), "batch_id"
    ).withColumn("parts", F.lit(1))
    if deltas_per_part:
        deltas = materialize(deltas.drop("parts"))
        part_counts = deltas.groupBy("batch_id").agg(
            ceil_div(F.count("*"), deltas_per_part).alias("parts")
        )
        deltas = salted_join(deltas, part_counts, ["batch_id"], ROLLUP_KEY)
    records = deltas.groupBy(
        "batch_id", F.pmod(F.xxhash64(*ROLLUP_KEY), F.col("parts")).alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct(*ROLLUP_COLUMNS))).alias("deltas"))
    array_columns = (
        F.col("deltas")[column].alias(name)
        for name, column in zip(PACKED_ARRAY_COLUMNS, ROLLUP_COLUMNS)
    )
    return records.select("batch_id", "part", *array_columns)


def unpack_deltas(records: DataFrame) -> DataFrame:
    """Explode packed records into one row per rollup delta."""
    return records.select(
        "batch_id", F.inline(F.arrays_zip(*PACKED_ARRAY_COLUMNS)).alias(*ROLLUP_COLUMNS)
    )


def build_retry_report(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report attempt counts, write counts and recovery time for batches that failed at least once."""
    attempt_order = F.struct("started_at", "attempt_id")
    failed_batches = (
        attempts.filter(has_failed())
        .groupBy("batch_id")
        .agg(F.min(attempt_order).alias("first_failure"))
    )
    first_failed_at = F.min("first_failure.started_at")
    recovered_at = F.min(
        F.when(
            ~has_failed() & (attempt_order > F.col("first_failure")),
            F.col("started_at"),
        )
    )
    report = (
        salted_join(attempts, failed_batches, ["batch_id"], ["attempt_id"])
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_failed()).alias("failures"),
            F.count_if(has_written()).alias("writes"),
            first_failed_at.alias("first_failed_at"),
            micros_between(first_failed_at, recovered_at).alias("recovery_us"),
            F.max_by("error_text", F.when(has_failed(), attempt_order)).alias(
                "last_error"
            ),
        )
    )
    report_with_sizes = report.join(
        compute_batch_sizes(deliveries), "batch_id", "left"
    ).fillna({"deliveries": 0})
    return report_with_sizes.select(
        "batch_id",
        "attempts",
        "failures",
        "writes",
        "deliveries",
        "first_failed_at",
        "recovery_us",
        "last_error",
    )


def compute_counting_latency(deliveries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from event arrival to first batch write, per arrival hour."""
    events = deduplicate_events(deliveries, "seq", "batch_id", "arrived_at")
    hot_batches = find_hot_keys(deliveries, ["batch_id"])
    latencies = materialize(
        salted_join(
            events,
            summarize_batch_writes(attempts),
            ["batch_id"],
            ["seq"],
            "left",
            hot_batches,
        ).select(
            truncate_to_hour("arrived_at").alias("hour"),
            "seq",
            micros_between("arrived_at", "written_at").alias("wait"),
        )
    )
    quantiles = {"p50_us": 0.5, "p99_us": 0.99}
    hourly_stats = latencies.groupBy("hour").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("wait").isNull()).alias("unwritten"),
        F.max("wait").alias("max_us"),
    )
    return hourly_stats.join(
        exact_quantiles(latencies, "hour", "wait", "seq", quantiles), "hour", "left"
    ).select("hour", "event_count", "unwritten", *quantiles, "max_us")
