"""Jobs that train and apply models on traffic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.models import attempts, forecast, tenant_anomalies, tenant_clusters
from minutebook.sources.tables import read_table, read_tables


def forecast_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily seasonality and forecast hourly counts of the top event types for a held-out day."""
    return forecast.forecast_hourly(read_table(spark, data_dir, "event_deliveries"))


def predict_settled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model late-arriving events and predict the final counts of incomplete hours."""
    return forecast.predict_final_counts(
        read_table(spark, data_dir, "event_deliveries")
    )


def batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed and per-event cost of a store transaction, for tuning the batch size."""
    return attempts.fit_cost_model(
        *read_tables(spark, data_dir, "batch_attempts", "event_deliveries")
    )


def batch_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of each attempt on a held-out day from its batch size and previous attempts."""
    return attempts.predict_failure_risk(
        *read_tables(spark, data_dir, "batch_attempts", "event_deliveries")
    )


def tenant_traffic_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = tenant_clusters.CLUSTERS
) -> DataFrame:
    """Cluster tenants by event type distribution to identify the service's workload profiles."""
    return tenant_clusters.cluster_tenants(
        read_table(spark, data_dir, "event_deliveries"), clusters
    )


def tenant_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per tenant from volume, event type mix, lateness and duplicates."""
    return tenant_anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "event_deliveries")
    )
