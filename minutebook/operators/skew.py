"""Helpers for balancing work across tasks, mainly salted lookup joins that handle skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It cannot help when
the lookup side is an aggregate on the join key, which is the usual case here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.session import parallelism

MAX_SALTS = 2048
MIN_ROWS_TO_SALT = 10_000
SAMPLE_ROWS_PER_PARTITION = 100


def sample_for_partitioning(df: DataFrame, size: int, num_partitions: int) -> DataFrame:
    """Sample enough of a DataFrame's `size` rows to plan `num_partitions` balanced partitions.

    The sample only determines how rows are assigned to tasks. Results are computed from the full data.
    """
    sampled_df = df.sample(
        min(1.0, SAMPLE_ROWS_PER_PARTITION * num_partitions / max(size, 1)), seed=0
    )
    return sampled_df.coalesce(parallelism(df.sparkSession))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], size: int | None = None
) -> list[int]:
    """Return the hashes of keys with more than one task's share of the rows. By definition, there are only a few."""
    size = df.count() if size is None else size
    if size < MIN_ROWS_TO_SALT:
        return []
    num_salts = _salt_count(df)
    hot_threshold = min(SAMPLE_ROWS_PER_PARTITION, size / num_salts)
    counts = (
        sample_for_partitioning(df.select(*keys), size, num_salts)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    return [
        key_hash
        for key_hash, _ in counts.filter(F.col("count") > hot_threshold).collect()
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, salting hot keys with a hash of `salt_cols` to distribute them across all tasks.

    Only the lookup rows for hot keys are replicated. If `rows` is expensive to compute, run `find_hot_keys` on a
    cheaper DataFrame with the same skew and pass the result as `hot`. `how` must be `inner`, `left`, `left_semi`
    or `left_anti`.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    salts_per_key = F.when(
        F.xxhash64(*keys).isin(list(hot)), _salt_count(rows)
    ).otherwise(1)
    return join_with_salts(rows, lookup, keys, salt_cols, how, salts_per_key)


def join_low_cardinality_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on low-cardinality keys, such as topics. Every key is salted, so no scan for hot keys is needed."""
    return join_with_salts(rows, lookup, keys, salt_cols, how, F.lit(_salt_count(rows)))


def join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
    salts_per_key: Column,
) -> DataFrame:
    """Join on `keys` plus a salt, distributing each key's rows across `salts_per_key` copies of its lookup rows."""
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), salts_per_key).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan or micro-batch across all cores if it would use fewer than half of them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def _salt_count(df: DataFrame) -> int:
    return min(2 * parallelism(df.sparkSession), MAX_SALTS)
