"""Deduplication with a TTL: a delivery is accepted unless its id was accepted in the preceding retention period.

Each decision depends on the last accepted delivery, so each id forms a chain that is traversed in time order. A
hot id can have billions of deliveries but is accepted at most once per retention period, so the traversal reads
only the first deliveries of each retention-length interval. If the next accepted delivery might be among the
truncated rows, the chain stops and resumes in another iteration, with the intervals realigned to its last
accepted delivery. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import ceil_div
from minutebook.operators.skew import salted_join
from minutebook.session import cached, materialize

# Approximate row limit per id and traversal. Spark applies a group limit before the shuffle only up to 1000 rows.
ROWS_PER_WALK = 100_000
MAX_ROWS_PER_INTERVAL = 1000


def compute_rows_per_interval(span_us: int, retention_us: int) -> int:
    """Return the per-interval row limit for a traversal over `span_us`. A higher limit means fewer iterations."""
    num_intervals = span_us // retention_us + 1
    return max(2, min(MAX_ROWS_PER_INTERVAL, ROWS_PER_WALK // num_intervals))


@contextmanager
def passing_rows(
    rows: DataFrame, retention_us: int, rows_per_stretch: int
) -> Iterator[DataFrame]:
    """Yield the accepted `rows` (`event_id`, `at` in microseconds, `seq`, ...), cached until the context exits.

    Among rows with the same timestamp, a null `seq` sorts first.
    """
    fields = [
        "at",
        "seq",
        *(name for name in rows.columns if name not in ("event_id", "at", "seq")),
    ]
    unresolved = rows.withColumn("origin", F.lit(0))
    accepted_dfs = []
    with ExitStack() as caches:
        while unresolved is not None:
            chains = caches.enter_context(
                cached(
                    _traverse_retention_chains(
                        unresolved, fields, retention_us, rows_per_stretch
                    )
                )
            )
            accepted_dfs.append(chains.select("event_id", F.inline("passed")))
            unresolved = _get_unresolved_rows(unresolved, chains, retention_us)
        yield reduce(DataFrame.unionByName, accepted_dfs)


def _get_unresolved_rows(
    rows: DataFrame, chains: DataFrame, retention_us: int
) -> DataFrame | None:
    """Return the rows a stopped chain may still accept, with its last accepted time as `origin`, or None if empty."""
    stopped_chains = chains.filter("stopped").select(
        "event_id", F.element_at("passed", -1)["at"].alias("origin")
    )
    if not stopped_chains.count():
        return None
    resumed = salted_join(rows.drop("origin"), stopped_chains, ["event_id"], ["seq"])
    unresolved = resumed.filter(F.col("at") > F.col("origin") + retention_us)
    return None if unresolved.isEmpty() else materialize(unresolved)


def _traverse_retention_chains(
    rows: DataFrame, fields: list[str], retention_us: int, rows_per_stretch: int
) -> DataFrame:
    """Return each id's rows confirmed as accepted (`passed`) and whether truncation `stopped` the traversal.

    Spark applies the limit on `place` in every task before the shuffle, so no task collects all rows of a hot id.
    """
    interval_end = (
        F.col("origin")
        + ceil_div(F.col("at") - F.col("origin"), retention_us) * retention_us
    )
    row_number = F.row_number().over(
        Window.partitionBy("event_id", "stretch_end").orderBy("at", "seq")
    )
    truncated_until = F.when(
        F.col("place") == rows_per_stretch, F.col("stretch_end")
    ).alias("unseen_until")

    def advance(chain: Column, step: Column) -> Column:
        expires_at = F.try_element_at(chain["passed"], F.lit(-1))["at"] + retention_us
        is_accepted = ~chain["stopped"] & F.coalesce(
            step["row"]["at"] > expires_at, F.lit(True)
        )
        may_miss_rows = ~is_accepted & F.coalesce(
            step["unseen_until"] > expires_at, F.lit(False)
        )
        accepted_rows = F.when(
            is_accepted, F.array_append(chain["passed"], step["row"])
        ).otherwise(chain["passed"])
        return F.struct(
            accepted_rows.alias("passed"),
            (chain["stopped"] | may_miss_rows).alias("stopped"),
        )

    initial_state = F.struct(
        F.slice("steps.row", 1, 0).alias("passed"), F.lit(False).alias("stopped")
    )
    return (
        rows.withColumn("stretch_end", interval_end)
        .withColumn("place", row_number)
        .filter(F.col("place") <= rows_per_stretch)
        .groupBy("event_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.struct(*fields).alias("row"), truncated_until)
                )
            ).alias("steps")
        )
        .select("event_id", F.aggregate("steps", initial_state, advance).alias("chain"))
        .select("event_id", "chain.*")
    )
