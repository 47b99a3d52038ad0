"""Find the first subsequent row at or above a threshold, without joining every query to every later row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import floor_div
from minutebook.operators.skew import join_with_salts, salted_join
from minutebook.session import materialize, parallelism

FAN_OUT = 128


def find_first_at_or_above(
    series: DataFrame, queries: DataFrame, keys: Sequence[str], fan_out: int = FAN_OUT
) -> DataFrame:
    """Add to each query the `answer` of the first row with the same key, `place > after` and `height >= target`.

    `series` has `keys`, a dense index `place`, `height` and `answer`, and is scanned once per level. Its rows form
    a segment tree with `fan_out` children per node that tracks each node's maximum `height`. A query ascends until
    a later sibling reaches the target, then descends into it. Each step is one equi-join on nodes of bounded size.
    """
    levels = _build_tree_levels(series, keys, fan_out)
    join_keys = [*keys, "node"]

    def get_ancestor(level: int) -> Column:
        return floor_div(F.col("after"), fan_out**level)

    def join_children(df: DataFrame, level: int, is_descent: bool) -> DataFrame:
        """Join queries to their nodes. The few upper nodes are all hot and replicated; hot leaves must be detected."""
        if is_descent and level == 0:
            return salted_join(materialize(df), levels[0], join_keys, ["after"], "left")
        num_salts = min(fan_out**level, parallelism(series.sparkSession))
        return join_with_salts(
            df, levels[level], join_keys, ["after"], "left", F.lit(num_salts)
        )

    def search_level(df: DataFrame, level: int, is_descent: bool) -> DataFrame:
        hit = F.col("hit")
        is_active = (
            hit.isNotNull() & (F.col("hit_level") > level)
            if is_descent
            else hit.isNull()
        )
        node = F.coalesce(F.when(is_active, hit["place"]), get_ancestor(level + 1))
        candidates = F.filter(
            "children",
            lambda child: (child["place"] > get_ancestor(level))
            & (child["height"] >= F.col("target")),
        )
        updates = {
            "hit": F.when(is_active, F.array_min(candidates)).otherwise(hit),
            "hit_level": F.when(is_active, level).otherwise(F.col("hit_level")),
        }
        return (
            join_children(df.withColumn("node", node), level, is_descent)
            .withColumns(updates)
            .drop("children")
        )

    null_hit = F.lit(None).cast(
        levels[0].schema["children"].dataType.elementType.simpleString()
    )
    search_state = queries.withColumns({"hit": null_hit, "hit_level": F.lit(0)})
    for level in range(len(levels)):
        search_state = search_level(search_state, level, is_descent=False)
    for level in reversed(range(len(levels) - 1)):
        search_state = search_level(search_state, level, is_descent=True)
    return search_state.select(*queries.columns, "hit.answer")


def _build_tree_levels(
    series: DataFrame, keys: Sequence[str], fan_out: int
) -> list[DataFrame]:
    """Build one DataFrame per tree level, from the leaf nodes up to each key's root."""
    max_position = series.agg(F.max("place")).first()[0] or 0
    null_answer = F.lit(None).cast(series.schema["answer"].dataType)
    node_summary = {
        "place": F.col("node"),
        "height": F.array_max("children.height"),
        "answer": null_answer,
    }
    levels: list[DataFrame] = []
    while not levels or fan_out ** len(levels) <= max_position:
        rows = levels[-1].withColumns(node_summary) if levels else series
        nodes = rows.groupBy(*keys, floor_div(F.col("place"), fan_out).alias("node"))
        levels.append(
            nodes.agg(
                F.collect_list(F.struct("place", "height", "answer")).alias("children")
            )
        )
    return levels
