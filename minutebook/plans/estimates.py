"""Jobs that compute approximate results from compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.operators import sketches
from minutebook.session import new_work_dir
from minutebook.sources.dataset import Dataset, Table
from minutebook.sources.tables import read_table, read_tables

HOURLY_SKETCHES = Table("hourly_sketches", sketches.HOURLY_SKETCH_SCHEMA)
CLAIM_FILTER = Table("claim_filter", sketches.FILTER_SCHEMA)


def approx_distinct_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write hourly event id sketches and use them to estimate distinct ids per hour, per day and overall."""
    hourly_sketches = sketches.build_hourly_id_sketches(
        read_table(spark, data_dir, "event_deliveries")
    )
    stored_sketches = Dataset(spark, output or new_work_dir(spark, "sketches")).replace(
        HOURLY_SKETCHES, hourly_sketches
    )
    return sketches.estimate_distinct_events(stored_sketches)


def approx_active_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tenants per event type for each day and over the trailing three days."""
    return sketches.estimate_active_tenants(
        read_table(spark, data_dir, "event_deliveries")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles for ingest requests and batch attempts."""
    return sketches.estimate_hourly_latency(
        *read_tables(spark, data_dir, "ingest_requests", "batch_attempts")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value distribution per event type, which counts and sums do not capture."""
    return sketches.estimate_value_distribution(
        read_table(spark, data_dir, "event_deliveries")
    )


def approx_hot_event_ids(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: event ids with a significant share of all deliveries, which indicate stuck producers."""
    return sketches.find_hot_event_ids(
        read_table(spark, data_dir, "event_deliveries"), one_in
    )


def approx_claim_filter(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of claimed ids, and return each delivered id's filter result and actual claim status."""
    claims, deliveries = read_tables(
        spark, data_dir, "processed_events", "event_deliveries"
    )
    filter_dataset = Dataset(spark, output or new_work_dir(spark, "claim-filter"))
    with filter_dataset.commit() as commit:
        commit.notes["blocks"] = sketches.compute_filter_block_count(claims.count())
        commit.replace(
            CLAIM_FILTER, sketches.build_claim_filter(claims, commit.notes["blocks"])
        )
    delivered_ids = (
        deliveries.select("event_id")
        .distinct()
        .join(
            claims.select("event_id", F.lit(True).alias("claimed")), "event_id", "left"
        )
        .fillna({"claimed": False})
    )
    snapshot = filter_dataset.latest()
    return sketches.probe_claim_filter(
        delivered_ids, snapshot.read(CLAIM_FILTER), snapshot.notes["blocks"]
    )
