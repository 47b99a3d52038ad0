"""Approximate aggregations using bounded-size sketches that can be merged in any order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.times import (
    extract_iso_date,
    truncate_to_hour,
    extract_iso_hour,
    format_iso_timestamp,
)
from minutebook.functions.wire import tenant_or_default
from minutebook.operators.dedupe import deduplicate_events

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8 percent.
HLL_PRECISION = 14
HOURLY_SKETCH_SCHEMA = "hour string, deliveries bigint, ids binary"

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

MERGE_GROUPS = 1024

# A Bloom filter block is four 64-bit words and holds 14 claims, each of which sets two bits in every word.
# This costs under 3 bytes per claim, with a false positive rate of about 1 in 400.
FILTER_WORDS = ("word_0", "word_1", "word_2", "word_3")
CLAIMS_PER_BLOCK = 14
FILTER_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *FILTER_WORDS))


def build_hourly_id_sketches(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and a HyperLogLog sketch of the event ids for each arrival hour."""
    hourly_sketches = deliveries.groupBy(
        truncate_to_hour("arrived_at").alias("hour")
    ).agg(
        F.count("*").alias("deliveries"),
        _distinct_sketch(F.col("event_id")).alias("ids"),
    )
    return hourly_sketches.withColumn(
        "hour", extract_iso_hour(format_iso_timestamp("hour"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct event ids per hour, per day and overall, using only the hourly sketches."""
    periods = sketches.withColumn(
        "period", F.explode(F.array("hour", extract_iso_date("hour"), F.lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_events"),
    )


def estimate_active_tenants(deliveries: DataFrame, window_days: int = 3) -> DataFrame:
    """Estimate distinct tenants per event type for each arrival day and the trailing `window_days` ending on it."""
    daily_sketches = deliveries.groupBy(
        "event_type", F.to_date("arrived_at").alias("day")
    ).agg(_distinct_sketch(tenant_or_default()).alias("tenants"))
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("event_type", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("tenants"))).alias(
                "tenants_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("tenants")).alias(
                f"tenants_{window_days}d"
            ),
        )
        .filter(F.col("tenants_1d").isNotNull())
    )


def estimate_hourly_latency(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of request and batch durations."""

    def select_timings(df: DataFrame, metric: str, start_col: str) -> DataFrame:
        return df.select(
            F.lit(metric).alias("metric"),
            truncate_to_hour(start_col).alias("hour"),
            "duration_s",
        )

    quantiles = _quantiles("duration_s", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99})
    return (
        select_timings(requests, "ingest", "received_at")
        .unionByName(select_timings(attempts, "batch_apply", "started_at"))
        .filter(F.col("duration_s").isNotNull())
        .groupBy("metric", "hour")
        .agg(F.count("*").alias("observations"), *quantiles)
    )


def estimate_value_distribution(deliveries: DataFrame) -> DataFrame:
    """Compute the exact range and approximate percentiles of event values for each event type."""
    events = deduplicate_events(deliveries, "event_type", "value").filter(
        F.col("value").isNotNull()
    )
    return events.groupBy("event_type").agg(
        F.count("*").alias("observations"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *_quantiles("value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def find_hot_event_ids(
    deliveries: DataFrame, inverse_frequency: int = 1000
) -> DataFrame:
    """Find the ids that account for more than 1/`inverse_frequency` of deliveries, without shuffling by id.

    A frequent-items sketch never underestimates a count, and at this size overestimates by less than a third of
    the threshold. Per-task sketches are merged in two stages, so that no single task has to merge them all.
    """
    top_k = F.lit(2 * inverse_frequency)
    max_tracked = F.lit(8 * inverse_frequency)
    partial_sketches = deliveries.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", "event_id", max_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no row; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    candidates = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        merged_sketch.select(
            "rows", F.inline(candidates).alias("event_id", "approx_deliveries")
        )
        .filter(F.col("approx_deliveries") * inverse_frequency > F.col("rows"))
        .drop("rows")
    )


def compute_filter_block_count(num_claims: int) -> int:
    """Return the number of Bloom filter blocks needed for `num_claims` claims."""
    return max(1, math.ceil(num_claims / CLAIMS_PER_BLOCK))


def build_claim_filter(claims: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter of the claimed ids with one row per block, so no machine has to hold all of it."""
    words = (F.bit_or(mask).alias(word) for word, mask in _filter_masks().items())
    return claims.groupBy(_filter_block(num_blocks).alias("block")).agg(*words)


def probe_claim_filter(
    ids: DataFrame, claim_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Look up distinct ids in the Bloom filter and add `maybe_claimed`. False means the id is definitely new."""
    all_bits_set = reduce(
        Column.__and__,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _filter_masks().items()
        ),
    )
    return (
        ids.withColumn("block", _filter_block(num_blocks))
        .join(claim_filter, "block", "left")
        .select(
            *ids.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_claimed")
        )
    )


def _distinct_sketch(column: Column) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


def _quantiles(value_col: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def _filter_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_blocks))


def _filter_masks() -> dict[str, Column]:
    """Return an id's bitmask for each word of its block, using six-bit chunks of a second hash as bit positions."""
    secondary_hash = F.xxhash64(F.lit("bits"), "event_id")

    def build_mask(chunk_index: int) -> Column:
        position = (
            F.shiftright(secondary_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: build_mask(2 * index).bitwiseOR(build_mask(2 * index + 1))
        for index, word in enumerate(FILTER_WORDS)
    }
