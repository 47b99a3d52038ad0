"""Per-tenant sessionization of deliveries, used to detect inactive producers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import floor_div
from minutebook.functions.times import to_micros, micros_between
from minutebook.functions.wire import tenant_or_default
from minutebook.sources.dataset import Commit, Table
from minutebook.streaming.runner import StreamJob

PARTIAL_SESSIONS = Table(
    "spell_parts",
    "tenant_id string, first_at timestamp, last_at timestamp, deliveries bigint",
)


class TenantActivity(StreamJob):
    """Sessionizes deliveries by arrival time. An inactivity gap longer than `silence` starts a new session.

    Each batch appends partial sessions, and those within the gap are merged on compaction or read. No watermark is
    used, so a row is counted however far out of order it arrives, even if it bridges two sessions.
    """

    def __init__(self, spark: SparkSession, path: str, silence: timedelta):
        super().__init__(spark, path)
        self.silence_us = to_micros(silence)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(tenant_or_default().alias("tenant_id"), "arrived_at")

    def write_batch(self, commit: Commit, batch: DataFrame) -> None:
        # A bucket as wide as the session gap cannot span two sessions, so hot tenants can be pre-aggregated map-side.
        time_bucket = floor_div(F.unix_micros("arrived_at"), self.silence_us + 1)
        partial_sessions = batch.groupBy("tenant_id", time_bucket).agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            F.count("*").alias("deliveries"),
        )
        commit.append(PARTIAL_SESSIONS, self._joined(partial_sessions))

    def tidy(self) -> None:
        self.merge_recent(PARTIAL_SESSIONS, self._joined)

    def spells(self) -> DataFrame:
        """Return all sessions, including open ones. `fell_silent` flags those timed out as of the latest arrival."""
        partial_sessions = self.read(PARTIAL_SESSIONS)
        gap_us = micros_between(
            "last_at", partial_sessions.agg(F.max("last_at")).scalar()
        )
        return self._joined(partial_sessions).withColumn(
            "fell_silent", gap_us > self.silence_us
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("tenant_id").orderBy("first_at")
        gap_us = micros_between(
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            "first_at",
        )
        return (
            partial_sessions.withColumn("begins", gap_us > self.silence_us)
            .withColumn("spell", F.count_if("begins").over(window))
            .groupBy("tenant_id", "spell")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("deliveries").alias("deliveries"),
            )
            .drop("spell")
        )
