"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task. This module counts the values in each
range block and sorts only the blocks that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import ceil_div
from minutebook.operators.ordered import assign_range_blocks


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    row_id_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact nearest-rank quantiles of `value_col` for each non-null `key`.

    `probabilities` maps output columns to quantile probabilities. Null values are ignored, and keys without values
    are omitted. `df` is scanned three times, so materialize it if it is expensive to compute.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    rows = non_null_df.select(
        key,
        value_col,
        assign_range_blocks(non_null_df, [value_col, row_id_col]).alias("block"),
    )

    key_window = Window.partitionBy(key)
    preceding_count = F.sum("size").over(key_window.orderBy("block")) - F.col("size")
    rank_in_block = {
        name: _rank(F.sum("size").over(key_window), p) - preceding_count
        for name, p in probabilities.items()
    }
    target_blocks = (
        rows.groupBy(key, "block")
        .agg(F.count("*").alias("size"))
        .withColumns(rank_in_block)
        .filter(
            F.exists(
                F.array(*probabilities), lambda rank: rank.between(1, F.col("size"))
            )
        )
    )
    return (
        rows.join(target_blocks, [key, "block"])
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(key, "block").orderBy(value_col)),
        )
        .groupBy(key)
        .agg(
            *(
                F.min(F.when(F.col("rank") == F.col(name), F.col(value_col))).alias(
                    name
                )
                for name in probabilities
            )
        )
    )


def _rank(count: Column, probability: float) -> Column:
    """Compute a quantile's rank with integer arithmetic, since 0.07 * 100 slightly exceeds 7 in floating point."""
    fraction = Fraction(str(probability))
    return F.greatest(
        ceil_div(count * fraction.numerator, fraction.denominator), F.lit(1)
    )
