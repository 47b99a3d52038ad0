"""Dashboard queries over the stored rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.lag import lag_state
from minutebook.operators import dashboard, offsets
from minutebook.plans.defaults import COUNTER_GROUP, LIVE_TOPIC, STORE_COPIED_AT
from minutebook.session import new_work_dir
from minutebook.sources.dataset import Dataset, Table
from minutebook.sources.tables import read_table


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's total event count, total value and number of rollups."""
    return dashboard.totals(read_table(spark, data_dir, "stored_rollups"))


def timeseries(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = STORE_COPIED_AT,
    minutes: int = dashboard.TIMESERIES_MINUTES,
) -> DataFrame:
    """Return the per-type rollups for the last `minutes` minutes, oldest first."""
    return dashboard.timeseries(
        read_table(spark, data_dir, "stored_rollups"), now, minutes
    )


def top_types(
    spark: SparkSession, data_dir: str, *, limit: int = dashboard.TOP_TYPES
) -> DataFrame:
    """Return the most frequent event types of all time, with each count relative to that of the top type."""
    return dashboard.get_top_types(read_table(spark, data_dir, "stored_rollups"), limit)


def events_per_minute(
    spark: SparkSession, data_dir: str, *, now: datetime = STORE_COPIED_AT
) -> DataFrame:
    """Return events per minute across all types, distinguishing the in-progress minute from completed ones."""
    return dashboard.trend(read_table(spark, data_dir, "stored_rollups"), now)


def recent_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = STORE_COPIED_AT,
    limit: int = dashboard.RECENT_ROWS,
) -> DataFrame:
    """Return the latest completed minutes, newest first."""
    return dashboard.recent_minutes(
        read_table(spark, data_dir, "stored_rollups"), now, limit
    )


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = STORE_COPIED_AT,
    group: str = COUNTER_GROUP,
    topic: str = LIVE_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Write totals, lag, top types and the last half hour as one JSON document, and return the stored snapshot."""
    stored_rollups = read_table(spark, data_dir, "stored_rollups")
    snapshot = dashboard.snapshot(
        stored_rollups, _lag_at(spark, data_dir, now, group, topic), now
    )
    table = Table("snapshot", snapshot.schema.toDDL(), file_format="json")
    stored_snapshot = Dataset(spark, output or new_work_dir(spark, "snapshot")).replace(
        table, snapshot
    )
    return stored_snapshot.select(
        "totals.*", "lag", "top", F.col("buckets").alias("recent")
    )


def dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = STORE_COPIED_AT,
    group: str = COUNTER_GROUP,
    topic: str = LIVE_TOPIC,
) -> DataFrame:
    """Return the dashboard's summary metrics as one row: totals, current and completed minutes, and lag."""
    tiles = dashboard.tiles(read_table(spark, data_dir, "stored_rollups"), now)
    with_lag = tiles.withColumn("lag", _lag_at(spark, data_dir, now, group, topic))
    return with_lag.withColumn("lag_state", lag_state(F.col("lag")))


def _lag_at(
    spark: SparkSession, data_dir: str, now: datetime, group: str, topic: str
) -> Column:
    probes = read_table(spark, data_dir, "offset_probes").filter(
        F.col("probed_at") <= F.lit(now)
    )
    commits = read_table(spark, data_dir, "offset_commits").filter(
        F.col("committed_at") <= F.lit(now)
    )
    return offsets.total_lag(probes, commits, group, topic)
