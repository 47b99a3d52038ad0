"""Skew-tolerant running aggregates over ordered rows.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in one task, and a log partition or a tenant may
hold a third of a table. This module range-partitions the rows into blocks of roughly equal size. Each block of a
key is pre-aggregated to one row, and the aggregates of the preceding blocks are prepended to each block as a
carry-in row. A window partitioned by (key, block) then gives the exact result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from minutebook.functions.arithmetic import floor_div
from minutebook.operators.skew import sample_for_partitioning
from minutebook.session import parallelism

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """A running `aggregate` of `value`, where `aggregate` is `F.sum`, `F.min` or `F.max`.

    The window frame includes the current row and its ties. With `before`, it covers only the preceding rows.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    before: bool = False


def running_row_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number under a total ordering."""
    return RunningAggregate(F.sum, F.lit(1).cast("long"))


def latest(
    *fields: str, where: Column | None = None, before: bool = False
) -> RunningAggregate:
    """Forward-fill a struct of `fields` from the latest row matching `where`. List the ordering columns first."""
    row = F.struct(*fields)
    return RunningAggregate(F.max, row if where is None else F.when(where, row), before)


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> Column:
    """Return a block id that increases with `order` and splits `df` evenly, using sampled range boundaries.

    `order` is one numeric or timestamp column and an optional tie-breaker. A heavily repeated value becomes a
    boundary itself, and its rows are split further by the tie-breaker. The id is a deterministic function of the
    row, so a retried task assigns the same blocks. It can be applied to any DataFrame with these columns: the
    boundaries affect only load balance, never the result.
    """
    num_blocks = min(BLOCKS_PER_TASK * parallelism(df.sparkSession), MAX_BLOCKS)
    fractions = _array_literal(
        "double", (index / num_blocks for index in range(1, num_blocks))
    )
    values = [_as_number(df, name) for name in order]
    sample = sample_for_partitioning(df.select(*order), df.count(), num_blocks)
    column_quantiles = sample.agg(
        *(F.percentile_approx(value, fractions, 4 * num_blocks) for value in values)
    ).first()
    boundaries = [sorted(set(quantiles or [0])) for quantiles in column_quantiles]

    def break_ties(position: Column) -> Column:
        is_on_boundary = position % 2 == 1
        return position * (2 * num_blocks) + F.when(
            is_on_boundary, _binary_search_position(values[1], boundaries[1])
        ).otherwise(0)

    return _binary_search_position(
        values[0], boundaries[0], break_ties if len(order) > 1 else None
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and ordered by `order`.

    `block_id` must be non-decreasing in `order`. Use `assign_range_blocks` for raw rows, and a calendar unit for
    rows that are already aggregated by time. Without `keys`, Spark warns about an unpartitioned window; that
    window holds only one row per block.
    """
    input_cols = {name: f"_{name}_input" for name in totals}
    rows = df.withColumns(
        {"_block": block_id}
        | {input_cols[name]: total.value for name, total in totals.items()}
    )

    def build_aggregate(name: str) -> Column:
        return totals[name].aggregate(input_cols[name])

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        rows.groupBy(*keys, "_block")
        .agg(*(build_aggregate(name).alias(input_cols[name]) for name in totals))
        .withColumns(
            {
                input_cols[name]: build_aggregate(name).over(preceding_blocks)
                for name in totals
            }
        )
    )

    inclusive_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order)
    exclusive_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(
            carry_in_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: build_aggregate(name).over(
                    exclusive_window if totals[name].before else inclusive_window
                )
                for name in totals
            }
        )
        .filter("_is_row")
        .drop("_is_row", "_block", *input_cols.values())
    )


def with_lookback(df: DataFrame, index: Column, lookback: int) -> DataFrame:
    """Split a series into blocks of `lookback` steps and replicate each row into the next block.

    A window over (key, `block`) then covers at least `lookback` steps before every row where `is_own` is true.
    """
    source_block = floor_div(index, lookback)
    replicated = df.withColumn(
        "block", F.explode(F.array(source_block, source_block + 1))
    )
    return replicated.withColumn("is_own", F.col("block") == source_block)


def _as_number(df: DataFrame, name: str) -> Column:
    """Convert a column to a number. Integers and timestamps use long, since a double loses precision above 2^53."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    return F.col(name).cast("long" if isinstance(data_type, IntegralType) else "double")


def _array_literal(element_type: str, numbers: Iterable[float]) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.split(F.lit(",".join(map(repr, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def _binary_search_position(
    value: Column,
    boundaries: Sequence[float],
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Binary search the sorted `boundaries` for `value`. The position is odd on a boundary and even otherwise.

    The result is made non-nullable; otherwise a join on it would repeat the search to filter out nulls.
    """
    if isinstance(boundaries[0], int):
        edges = _array_literal(
            "long",
            (
                edge
                for bound in boundaries
                for edge in (max(bound - 1, -(2**63)), bound)
            ),
        )
    else:
        edges = _array_literal(
            "double",
            (
                edge
                for bound in boundaries
                for edge in (math.nextafter(bound, -math.inf), bound)
            ),
        )
    strides = _array_literal(
        "long",
        (1 << bit for bit in reversed(range((2 * len(boundaries)).bit_length()))),
    )

    def advance(position: Column, stride: Column) -> Column:
        return F.when(
            F.get(edges, (position + stride - 1).cast("int")) < value, position + stride
        ).otherwise(position)

    return F.coalesce(
        F.aggregate(strides, F.lit(0).cast("long"), advance, finish), F.lit(0)
    )
