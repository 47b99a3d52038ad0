"""Connected components of a graph whose nodes are connected by shared links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.skew import find_hot_keys, salted_join
from minutebook.session import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a `component` label to every node that shares a link with another, given (`node`, `link`) rows.

    Uses randomized graph contraction. Each iteration relabels every node with the first node, in pseudo-random
    order, that it shares a link with, and drops links left with a single node. Each ordering is used for two
    iterations, which contracts a star regardless of its hub's rank; reseeding then keeps chains shrinking by a
    constant factor. The iteration count is therefore logarithmic, and links are never expanded into node pairs.
    """
    hot_links = find_hot_keys(memberships, ["link"])
    graph, iterations = memberships, []
    while True:
        edges = materialize(
            _assign_link_leaders(graph, len(iterations) // 2, hot_links)
        )
        edge_count = edges.count()
        if not edge_count:
            break
        label_mapping = edges.groupBy("node").agg(
            F.min_by("leader", "turn").alias("component")
        )
        relabeled = salted_join(
            edges,
            label_mapping,
            ["node"],
            ["link"],
            hot=find_hot_keys(edges, ["node"], edge_count),
        )
        graph = relabeled.select(F.col("component").alias("node"), "link").distinct()
        iterations.append((label_mapping, find_hot_keys(edges, ["leader"], edge_count)))

    labels = memberships.select("node", F.col("node").alias("component")).limit(0)
    for label_mapping, hot_leaders in reversed(iterations):
        final_labels = labels.toDF("component", "final")
        resolved = salted_join(
            label_mapping, final_labels, ["component"], ["node"], "left", hot_leaders
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _assign_link_leaders(
    graph: DataFrame, seed: int, hot_links: list[int]
) -> DataFrame:
    """Return memberships of multi-node links, with each link's lowest-hash node (`leader`) and its hash (`turn`)."""
    node_hash = F.xxhash64(F.lit(seed), "node")
    leaders = (
        graph.groupBy("link")
        .agg(
            F.min_by("node", node_hash).alias("leader"),
            F.min(node_hash).alias("turn"),
            F.max(node_hash).alias("last_turn"),
        )
        .filter(F.col("turn") < F.col("last_turn"))
    )
    return salted_join(
        graph, leaders.drop("last_turn"), ["link"], ["node"], hot=hot_links
    )
