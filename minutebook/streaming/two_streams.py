"""Jobs that join two time-ordered streams which may advance at different rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.times import to_micros
from minutebook.session import run_concurrently
from minutebook.sources.dataset import Commit, Snapshot, Table
from minutebook.streaming.runner import RunMode, StreamJob

MIN_TIMESTAMP_US = -(2**63)
MAX_TIMESTAMP_US = 2**63 - 1
IDLE_ALLOWANCE = timedelta(minutes=5)


class TwoStreamJob(StreamJob):
    """Finalizes results up to a job-managed watermark: the minimum of the two streams' latest timestamps.

    Both streams are complete before the watermark, so final results are independent of batch boundaries. Unlike
    Spark's watermarked stream-stream join, this job can also flush the remaining results when the streams end.

    An idle stream is often the very failure to report, so a stream with no new rows is assumed to lag the other
    by at most `idle_allowance`. Older rows that it delivers later do not change finalized results.
    """

    # Buffered rows up to the watermark that later results still need. They are prepended to every batch.
    waiting: Table

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        idle_allowance: timedelta | None = IDLE_ALLOWANCE,
    ):
        super().__init__(spark, path)
        self.idle_allowance = idle_allowance
        # Rows past the watermark are written once and read by time range, so a lagging stream causes no rewrites.
        self.ahead = Table("ahead", f"{self.waiting.schema}, at_us bigint")

    @staticmethod
    def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
        """Union two streams, tagging each row with its `side`. Both must have a timestamp column named `at`."""
        left = left.withColumn("side", F.lit(0))
        right = right.withColumn("side", F.lit(1))
        return left.unionByName(right, allowMissingColumns=True)

    def settle(self, commit: Commit, df: DataFrame, watermark_us: Column) -> None:
        """Write the results that are final at this watermark."""
        raise NotImplementedError

    def still_needed(self, df: DataFrame, watermark_us: Column) -> DataFrame:
        """Return the rows to retain in the `waiting` table."""
        raise NotImplementedError

    def run(self, stream: DataFrame, mode: RunMode | None = None) -> None:
        super().run(stream, mode)
        commit = self.begin()
        watermarks = self._clocks(commit, {})
        is_drained = mode is None or not mode.stop.is_set()
        if is_drained and watermarks != commit.base.notes.get("clocks_us", watermarks):
            self._advance(commit, min(watermarks))
            commit.publish()

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        watermarks = self._clocks(
            commit,
            dict(batch_df.groupBy("side").agg(F.max(F.unix_micros("at"))).collect()),
        )
        self._advance(commit, min(watermarks), batch_df.drop("side"))

    def finish(self) -> None:
        """Finalize all pending results. Call only after both streams have ended permanently."""
        with self.commit() as commit:
            self._advance(commit, MAX_TIMESTAMP_US)

    def unsettled(self) -> DataFrame:
        """Return the input rows still buffered for later results."""
        return self._held_up_to(self.latest(), MAX_TIMESTAMP_US)

    def _held_up_to(self, state: Snapshot, watermark_us: int) -> DataFrame:
        in_range = (
            F.col("at_us") > state.notes.get("horizon_us", MIN_TIMESTAMP_US)
        ) & (F.col("at_us") <= watermark_us)
        return state.read(self.waiting).unionByName(
            state.read(self.ahead).filter(in_range).drop("at_us")
        )

    def _clocks(self, commit: Commit, max_ts_by_side: dict[int, int]) -> list[int]:
        """Record and return the per-stream watermarks, given the maximum timestamp of each stream with new rows."""
        previous_watermarks = commit.base.notes.get(
            "clocks_us", [MIN_TIMESTAMP_US, MIN_TIMESTAMP_US]
        )
        watermarks = [
            max(ts, max_ts_by_side.get(side, ts))
            for side, ts in enumerate(previous_watermarks)
        ]
        if self.idle_allowance is not None:
            idle_floor = max(watermarks) - to_micros(self.idle_allowance)
            watermarks = [
                ts if side in max_ts_by_side else max(ts, idle_floor)
                for side, ts in enumerate(watermarks)
            ]
        commit.notes["clocks_us"] = watermarks
        return watermarks

    def _advance(
        self, commit: Commit, watermark_us: int, batch_df: DataFrame | None = None
    ) -> None:
        ready_df, writes = self._held_up_to(commit.base, watermark_us), []
        end_us_by_part = dict(
            zip(
                commit.base.parts_of(self.ahead),
                commit.base.notes.get("ahead_until_us", []),
            )
        )
        commit.clear(
            self.ahead,
            [part for part, end_us in end_us_by_part.items() if end_us <= watermark_us],
        )
        ahead_until_us = [
            end_us for end_us in end_us_by_part.values() if end_us > watermark_us
        ]
        if batch_df is not None:
            ready_df = ready_df.unionByName(
                batch_df.filter(F.unix_micros("at") <= watermark_us)
            )
            ahead_df = batch_df.withColumn("at_us", F.unix_micros("at")).filter(
                F.col("at_us") > watermark_us
            )
            writes.append(lambda: commit.append(self.ahead, ahead_df))
            ahead_until_us.append(max(commit.notes["clocks_us"]))
        commit.notes |= {"horizon_us": watermark_us, "ahead_until_us": ahead_until_us}
        run_concurrently(
            self.spark,
            lambda: self.settle(commit, ready_df, F.lit(watermark_us)),
            lambda: commit.replace(
                self.waiting, self.still_needed(ready_df, F.lit(watermark_us))
            ),
            *writes,
        )
