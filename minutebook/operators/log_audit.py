"""Audit a log export for missing offsets, incorrect message keys and stalls caused by poison messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.arithmetic import floor_div
from minutebook.operators.batches import BATCH_SIZE
from minutebook.operators.decode import (
    MESSAGE_KEY,
    PARTITION_KEY,
    decode_payloads,
    deduplicate_messages,
    is_poison,
    is_usable,
    payload_bytes,
)
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    running_row_count,
    with_running_aggregates,
)
from minutebook.session import materialize


def summarize_partition_health(log: DataFrame) -> DataFrame:
    """Report each partition's missing offsets, duplicate rows and load relative to the topic average."""
    offset = F.col("log_offset")
    messages = log.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("copies"), F.max(payload_bytes()).alias("bytes")
    )
    blocks = assign_range_blocks(log, ["log_offset"])
    with_previous_offset = with_running_aggregates(
        messages,
        PARTITION_KEY,
        ["log_offset"],
        blocks,
        previous=RunningAggregate(F.max, offset, before=True),
    )
    gap_size = F.coalesce(offset - F.col("previous") - 1, F.lit(0))
    partition_stats = with_previous_offset.groupBy(*PARTITION_KEY).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count("*").alias("messages"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        sum_or_zero("bytes").alias("payload_bytes"),
    )
    return partition_stats.withColumn(
        "load_ratio",
        F.col("messages") / F.avg("messages").over(Window.partitionBy("topic")),
    )


def find_misrouted_ids(log: DataFrame) -> DataFrame:
    """Find event ids that appear in multiple partitions of a topic or do not match their message key."""
    is_key_mismatch = ~F.col("msg_key").eqNullSafe(F.col("event_id"))
    messages = deduplicate_messages(
        decode_payloads(log).filter(is_usable()),
        "event_id",
        is_key_mismatch.alias("wrong_key"),
    )
    return (
        messages.groupBy("topic", "event_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("partition_id").alias("partitions"),
            F.count_if("wrong_key").alias("wrong_keys"),
        )
        .filter((F.col("partitions") > 1) | (F.col("wrong_keys") > 0))
    )


def summarize_poison_losses(log: DataFrame) -> DataFrame:
    """Count poison messages per reason, and how many of their event ids were lost or counted via a valid duplicate."""
    non_null_messages = decode_payloads(log).filter(F.col("payload").isNotNull())
    messages = materialize(
        deduplicate_messages(non_null_messages, "event_id", "reason")
    )
    poison_counts = (
        messages.filter(is_poison())
        .groupBy("reason", "event_id")
        .agg(F.count("*").alias("messages"))
    )
    counted_ids = (
        messages.filter(~is_poison())
        .select("event_id", F.lit(True).alias("is_counted"))
        .distinct()
    )
    return (
        poison_counts.join(counted_ids, "event_id", "left")
        .groupBy("reason")
        .agg(
            F.sum("messages").alias("messages"),
            sum_or_zero(F.when(F.col("event_id").isNull(), F.col("messages"))).alias(
                "without_id"
            ),
            F.count("is_counted").alias("ids_counted_anyway"),
            (F.count("event_id") - F.count("is_counted")).alias("ids_lost"),
        )
    )


def find_poison_stalls(log: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Find where a consumer without a dead-letter queue would stall on each partition, and count the blocked events."""
    offset = F.col("log_offset")
    columns = (
        F.when(is_usable(), F.col("event_id")).alias("event_id"),
        is_poison().alias("poison"),
    )
    numbered = with_running_aggregates(
        materialize(deduplicate_messages(decode_payloads(log), *columns)),
        PARTITION_KEY,
        ["log_offset"],
        assign_range_blocks(log, ["log_offset"]),
        place=running_row_count(),
        first_poison=RunningAggregate(F.min, F.when(F.col("poison"), offset)),
    )
    batch_window = Window.partitionBy(
        *PARTITION_KEY, floor_div(F.col("place") - 1, batch_size)
    )
    is_stalled = F.col("stalled")
    return (
        numbered.withColumn("stalled", F.count("first_poison").over(batch_window) > 0)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count_if("poison").alias("poison_messages"),
            F.min("first_poison").alias("poison_offset"),
            F.min(F.when(is_stalled, offset)).alias("resume_offset"),
            F.count_distinct(F.when(~is_stalled, F.col("event_id"))).alias("counted"),
            F.count(F.when(is_stalled, F.col("event_id"))).alias("blocked"),
        )
    )
