"""Aggregation helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null `value_col` with the highest `count_col`, breaking ties by ascending code-point order."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row per spec in a single pass. Each value is a literal or a global aggregate over `df`.

    All rows are returned even if `df` is empty.
    """
    row_structs = F.array(*(F.struct(*alias_columns(spec)) for spec in row_specs))
    return df.agg(row_structs.alias("rows")).select(F.inline("rows"))
