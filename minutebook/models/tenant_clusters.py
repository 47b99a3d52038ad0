"""Cluster tenants by their event type distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.wire import tenant_or_default
from minutebook.operators.dedupe import deduplicate_events
from minutebook.operators.ordered import (
    assign_range_blocks,
    running_row_count,
    with_running_aggregates,
)
from minutebook.operators.trends import get_top_types
from minutebook.session import materialize

CLUSTERS = 4
MIN_EVENTS = 20

# Convergence threshold: stop when at most this fraction of tenants would be reassigned to another cluster.
MAX_REASSIGNED_FRACTION = 0.02


def cluster_tenants(
    deliveries: DataFrame, n_clusters: int = CLUSTERS, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Run k-means on each tenant's shares of the top event types.

    Clusters are initialized as equal-sized groups ordered by share of the top type. Unlike MLlib's random
    initialization, this makes the result deterministic and never worse than that baseline split. Each iteration
    is a single aggregation over the tenant features.
    """
    features, share_cols = _build_tenant_features(deliveries, min_events)
    n_tenants = features.count()
    if not n_tenants:
        return features.select("tenant_id", "event_count", F.lit(0).alias("cluster_id"))

    order_cols = [share_cols[0], "tenant_id"]
    ranked = materialize(
        with_running_aggregates(
            features,
            [],
            order_cols,
            assign_range_blocks(features, share_cols[:1]),
            place=running_row_count(),
        )
    )
    cluster = _assign_initial_clusters(F.col("place"), n_tenants, n_clusters)
    centroids, _ = _compute_centroids(ranked, share_cols, cluster, cluster)
    while True:
        next_cluster = _nearest_centroid(share_cols, centroids)
        centroids, n_reassigned = _compute_centroids(
            ranked, share_cols, next_cluster, cluster
        )
        if n_reassigned <= MAX_REASSIGNED_FRACTION * n_tenants:
            return ranked.select(
                "tenant_id", "event_count", cluster.alias("cluster_id")
            )
        cluster = next_cluster


def _build_tenant_features(
    deliveries: DataFrame, min_events: int
) -> tuple[DataFrame, list[str]]:
    """Return features for tenants with at least `min_events` events, and the share column names, top type first."""
    events = deduplicate_events(deliveries, "tenant_id", "event_type")
    counts = materialize(
        events.groupBy(tenant_or_default().alias("tenant_id"), "event_type").agg(
            F.count("*").alias("event_count")
        )
    )
    type_counts = {
        f"share_{rank}": F.sum(
            F.when(F.col("event_type") == name, F.col("event_count")).otherwise(0)
        )
        for rank, (name,) in enumerate(get_top_types(counts).collect())
    }
    total = F.sum("event_count")
    features = counts.groupBy("tenant_id").agg(
        total.alias("event_count"),
        *((type_count / total).alias(name) for name, type_count in type_counts.items()),
    )
    return materialize(features.filter(F.col("event_count") >= min_events)), list(
        type_counts
    )


def _assign_initial_clusters(rank: Column, n_tenants: int, n_clusters: int) -> Column:
    """Split ranks 1 to `n_tenants` into clusters whose sizes differ by at most one, larger clusters first."""
    base_size, remainder = divmod(n_tenants, n_clusters)
    upper_bounds = (
        index * base_size + min(index, remainder) for index in range(1, n_clusters)
    )
    return sum(((rank > bound).cast("int") for bound in upper_bounds), F.lit(0))


def _compute_centroids(
    features: DataFrame, share_cols: list[str], cluster: Column, prev_cluster: Column
) -> tuple[dict[int, list], int]:
    """Return each cluster's centroid and the number of tenants whose `cluster` differs from `prev_cluster`."""
    rows = (
        features.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, share_cols)).alias("mean"),
            F.count_if(F.col("cluster") != prev_cluster).alias("moved"),
        )
        .collect()
    )
    return {row.cluster: row.mean for row in rows}, sum(row.moved for row in rows)


def _nearest_centroid(share_cols: list[str], centroids: dict[int, list]) -> Column:
    """Return the ID of the cluster with the nearest centroid.

    Squared distances are truncated to 12 decimal places so that tied assignments cannot oscillate indefinitely.
    """

    def squared_distance(centroid: list) -> Column:
        squared_diffs = F.zip_with(
            F.array(*share_cols), F.lit(centroid), lambda x, y: (x - y) * (x - y)
        )
        return F.floor(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x) * 1e12
        )

    candidates = (
        F.struct(squared_distance(centroid), F.lit(cluster_id).alias("number"))
        for cluster_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["number"]
