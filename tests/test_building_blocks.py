"""Test the skew-resistant operators against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import count
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from minutebook.operators.batches import pack_deltas, unpack_deltas
from minutebook.operators.capacity import find_required_rates
from minutebook.operators.components import connected_components
from minutebook.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    latest,
    running_row_count,
    with_running_aggregates,
)
from minutebook.operators.quantiles import exact_quantiles
from minutebook.operators.retention import passing_rows
from minutebook.operators.search import find_first_at_or_above
from minutebook.operators.skew import find_hot_keys, salted_join
from minutebook.plans.sql import render_sql
from minutebook.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.rows import at, read_rows, collect_tuples


def table(spark, column_names: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])
    )


def test_running_aggregates_match_sequential_scan_per_key(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "b", None]),
            rng.choice([5, rng.randint(-50, 50)]),
            i,
        )
        for i in range(600)
    ]
    expected = []
    row_counts = Counter()
    previous_ids = {}
    sums = Counter()
    for key, timestamp, row_id in sorted(rows, key=lambda row: row[1:]):
        row_counts[key] += 1
        sums[key] += timestamp
        expected.append((row_id, row_counts[key], previous_ids.get(key), sums[key]))
        previous_ids[key] = row_id

    df = table(spark, "key moment number", rows)
    order_by = ["moment", "number"]
    aggregates = {
        "place": running_row_count(),
        "previous": latest(*order_by, before=True),
        "total": RunningAggregate(F.sum, F.col("moment")),
    }
    result_df = with_running_aggregates(
        df, ["key"], order_by, assign_range_blocks(df, order_by), **aggregates
    )
    assert collect_tuples(
        result_df.withColumn("previous", F.col("previous.number")),
        "number",
        *aggregates,
    ) == sorted(expected)


def test_range_blocks_stay_small_when_a_third_of_rows_tie(spark):
    df = spark.range(30_000).withColumn(
        "moment", F.when(F.col("id") % 3 == 0, 7).otherwise(F.pow("id", 2))
    )
    sizes = [
        size
        for _, size in df.groupBy(assign_range_blocks(df, ["moment", "id"]))
        .count()
        .collect()
    ]
    assert max(sizes) < 30_000 / 16


def test_quantiles_are_exact(spark):
    rng = Random(2)
    rows = [("hot", rng.choice([0, rng.randint(-9, 2**60)]), i) for i in range(900)]
    rows += [("hundred", value, 1000 + value) for value in range(1, 101)] + [
        ("one", 4, 2000),
        ("none", None, 2001),
    ]
    quantiles = {"least": 0.0, "p07": 0.07, "p50": 0.5, "p975": 0.975, "most": 1.0}
    values_by_key = defaultdict(list)
    for key, value, _ in sorted(row for row in rows if row[1] is not None):
        values_by_key[key].append(value)
    expected = [
        (
            key,
            *(
                values[max(0, math.ceil(Fraction(str(quantile)) * len(values)) - 1)]
                for quantile in quantiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert (
        collect_tuples(
            exact_quantiles(
                table(spark, "key value id", rows), "key", "value", "id", quantiles
            )
        )
        == expected
    )


@pytest.mark.parametrize("year", [1, 9000])
def test_quantiles_are_exact_beyond_double_precision(spark, year):
    delay = (at() - datetime(year, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )
    rows = [("key", delay + step, -step) for step in range(100)]
    result_df = exact_quantiles(
        table(spark, "key value id", rows),
        "key",
        "value",
        "id",
        {"a": 0.5, "b": 0.95, "c": 0.99},
    )
    assert collect_tuples(result_df) == [("key", delay + 49, delay + 94, delay + 98)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 600, F.col("id") % 2).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 900, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("found")
    )
    assert len(find_hot_keys(skewed_df, ["key"])) == 2
    assert collect_tuples(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    ) == collect_tuples(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("fan_out", [4, 1000])
def test_finds_first_subsequent_row_at_or_above_target(spark, fan_out):
    rng = Random(3)
    series = [
        (key, position, rng.randint(0, 99), f"{key}{position}")
        for key in "ab"
        for position in range(1, 65)
    ]
    queries = [(key, position, rng.randint(0, 105)) for key, position, _, _ in series]
    expected = []
    for key, after, target in queries:
        matches = (
            name
            for row_key, position, value, name in series
            if row_key == key and position > after and value >= target
        )
        expected.append((key, after, next(matches, None)))
    result_df = find_first_at_or_above(
        table(spark, "key place height answer", series),
        table(spark, "key after target", queries),
        ["key"],
        fan_out,
    )
    assert collect_tuples(result_df, "key", "after", "answer") == expected


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    chain = [(node, f"chain-{node + step}") for node in range(300) for step in (0, 1)]
    clique = [(node, "undefined") for node in range(1000, 1500)]
    star = [
        (member, f"spoke-{node}")
        for node in range(2001, 2100)
        for member in (2000, node)
    ]
    isolated = [(3000, "own"), (3000, "own")]
    groups = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(
            table(spark, "node link", chain + clique + star + isolated)
        )
    ):
        groups[component].add(node)
    assert sorted(groups.values(), key=min) == [
        set(range(300)),
        set(range(1000, 1500)),
        set(range(2000, 2100)),
    ]


@pytest.mark.parametrize("rows_per_stretch", [3, 128])
def test_retention_deduplication_is_exact_across_multiple_passes(
    spark, rows_per_stretch
):
    rng = Random(4)
    rows = [
        (
            rng.choice(["stuck", "stuck", f"e{rng.randint(0, 30)}"]),
            rng.randint(-100, 400),
            seq,
        )
        for seq in range(500)
    ]
    expected, last_accepted_at = [], {}
    for event_id, timestamp, seq in sorted(rows):
        if (
            event_id not in last_accepted_at
            or timestamp > last_accepted_at[event_id] + 100
        ):
            last_accepted_at[event_id] = timestamp
            expected.append((event_id, timestamp, seq))
    with passing_rows(
        table(spark, "event_id at seq", rows), 100, rows_per_stretch
    ) as accepted_df:
        assert collect_tuples(accepted_df) == expected


def test_large_batch_is_packed_into_one_record_by_default(spark):
    deliveries_df = spark.range(50_001).selectExpr(
        "id AS seq",
        "1 AS batch_id",
        "string(id) AS event_id",
        "'a' AS event_type",
        "1D AS value",
    )
    packed_df = pack_deltas(
        deliveries_df.withColumn("occurred_at", F.timestamp_seconds(F.col("seq") % 360))
    )
    assert collect_tuples(packed_df.select("batch_id", F.size("buckets"))) == [(1, 6)]


def test_deltas_per_part_splits_large_batch_without_data_loss(spark, awkward_dir):
    packed_df = pack_deltas(
        read_table(spark, awkward_dir, "event_deliveries"), deltas_per_part=60
    )
    part_counts = Counter(
        batch_id for (batch_id,) in collect_tuples(packed_df, "batch_id")
    )
    assert part_counts.pop(0) > 1 and set(part_counts.values()) == {1}
    assert_matches_sql(
        unpack_deltas(packed_df), awkward_dir, render_sql("batch_rollup_deltas")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_required_rate_is_minimum_that_keeps_backlog_below_limit(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    arrivals = Counter(
        int(row["arrived_at"].timestamp() // 60)
        for row in read_rows(data_dir, "event_deliveries")
    )

    def simulate_backlog(rate: int) -> list[int]:
        backlogs = [0]
        for minute in range(min(arrivals, default=0), max(arrivals, default=0) + 1):
            backlogs.append(max(0, backlogs[-1] + arrivals.get(minute, 0) - rate))
        return backlogs

    limits, expected = (1, 7, 50, 500, 5000), []
    for limit in limits:
        rate = next(rate for rate in count(1) if max(simulate_backlog(rate)) < limit)
        expected.append(
            (
                limit,
                rate,
                max(simulate_backlog(rate)),
                sum(backlog > 0 for backlog in simulate_backlog(rate)),
            )
        )
    assert (
        collect_tuples(
            find_required_rates(read_table(spark, data_dir, "event_deliveries"), limits)
        )
        == expected
    )
