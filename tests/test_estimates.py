"""Check that each estimate is within its stated error bound of the exact result."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from minutebook.operators import sketches
from minutebook.plans import estimates
from tests.rows import (
    collect_dicts,
    first_deliveries,
    read_rows,
    get_tenant_id,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_approx_quantile(
    estimate: float, probability: float, values: list[float]
) -> bool:
    sorted_values = sorted(values)
    rank_tolerance = 0.005 * len(values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def test_distinct_events(spark, data_dir):
    ids_by_period = defaultdict(list)
    for row in read_rows(data_dir, "event_deliveries"):
        for period in (
            f"{row['arrived_at']:%Y-%m-%dT%H}",
            f"{row['arrived_at']:%Y-%m-%d}",
            "all",
        ):
            ids_by_period[period].append(row["event_id"])
    actual = collect_tuples(estimates.approx_distinct_events(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (period, len(event_ids)) for period, event_ids in ids_by_period.items()
    )
    assert all(
        is_within_tolerance(estimate, len(set(ids_by_period[period])))
        for period, _, estimate in actual
    )


def test_active_tenants(spark, data_dir):
    tenants = defaultdict(set)
    for row in read_rows(data_dir, "event_deliveries"):
        tenants[row["event_type"], row["arrived_at"].date()].add(get_tenant_id(row))
    actual = collect_tuples(estimates.approx_active_tenants(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(tenants)
    for event_type, day, estimate_1d, estimate_3d in actual:
        tenants_3d = set().union(
            *(
                tenants.get((event_type, day - timedelta(days=days_ago)), ())
                for days_ago in range(3)
            )
        )
        assert (
            estimate_1d >= 1
            and is_within_tolerance(estimate_1d, len(tenants[event_type, day]))
            and is_within_tolerance(estimate_3d, len(tenants_3d))
        )


def test_latency_quantiles(spark, data_dir):
    durations = defaultdict(list)
    sources = [
        ("ingest", "ingest_requests", "received_at"),
        ("batch_apply", "batch_attempts", "started_at"),
    ]
    for metric, table, start_col in sources:
        for row in read_rows(data_dir, table):
            if row["duration_s"] is not None:
                durations[
                    metric, row[start_col].replace(minute=0, second=0, microsecond=0)
                ].append(row["duration_s"])
    actual = collect_tuples(estimates.approx_latency_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in durations.items()
    )
    for metric, hour, _, *quantiles in actual:
        assert all(
            is_approx_quantile(*pair, durations[metric, hour])
            for pair in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_value_quantiles(spark, data_dir):
    values_by_type = defaultdict(list)
    for row in first_deliveries(read_rows(data_dir, "event_deliveries")):
        if row["value"] is not None:
            values_by_type[row["event_type"]].append(row["value"])
    actual = collect_tuples(estimates.approx_value_quantiles(spark, data_dir))
    expected = sorted(
        (event_type, len(values), min(values), max(values))
        for event_type, values in values_by_type.items()
    )
    assert [row[:4] for row in actual] == expected
    for event_type, _, _, _, *quantiles in actual:
        assert all(
            is_approx_quantile(*pair, values_by_type[event_type])
            for pair in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_hot_event_ids(spark, data_dir):
    delivery_counts = Counter(
        row["event_id"] for row in read_rows(data_dir, "event_deliveries")
    )
    total = delivery_counts.total()
    actual = dict(collect_tuples(estimates.approx_hot_event_ids(spark, data_dir)))
    assert {
        event_id for event_id, count in delivery_counts.items() if count > total / 1000
    } <= set(actual)
    assert all(
        delivery_counts[event_id]
        >= total / 2000
        >= abs(estimate - delivery_counts[event_id])
        for event_id, estimate in actual.items()
    )


def test_detects_hot_id_just_above_threshold_in_high_cardinality_data(spark):
    row_id = F.col("id")
    event_id = (
        F.when(row_id <= 400, "hot")
        .when(row_id < 600, "lukewarm")
        .otherwise(row_id.cast("string"))
    )
    [(hot_id, estimate)] = collect_tuples(
        sketches.find_hot_event_ids(
            spark.range(400_000).select(event_id.alias("event_id"))
        )
    )
    assert hot_id == "hot" and 401 <= estimate <= 601


def test_claim_filter(spark, data_dir):
    claimed_ids = {row["event_id"] for row in read_rows(data_dir, "processed_events")}
    delivered_ids = {row["event_id"] for row in read_rows(data_dir, "event_deliveries")}
    actual = collect_dicts(estimates.approx_claim_filter(spark, data_dir))
    assert sorted((row["event_id"], row["claimed"]) for row in actual) == sorted(
        (i, i in claimed_ids) for i in delivered_ids
    )
    flagged_ids = {row["event_id"] for row in actual if row["maybe_claimed"]}
    assert flagged_ids >= delivered_ids & claimed_ids
    assert (
        len(flagged_ids - claimed_ids) <= 0.01 * len(delivered_ids - claimed_ids) + 10
    )


def test_claim_filter_uses_at_most_four_bytes_per_claim(spark, large_dir, tmp_path):
    estimates.approx_claim_filter(spark, large_dir, output=str(tmp_path))
    size_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("*") if file.is_file()
    )
    assert size_bytes <= 4 * len(read_rows(large_dir, "processed_events"))
