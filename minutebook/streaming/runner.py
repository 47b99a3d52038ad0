"""Streaming query execution with bounded retries, graceful shutdown and idempotent batch writes."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutebook.session import scratch_tables, set_defaults
from minutebook.sources.dataset import Commit, Dataset

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], object]

# State can grow to hold every event ID, so use RocksDB with changelog checkpointing.
# Disable row count tracking, which would cost a read before every write.
# Merge sessions within each partition first to shrink hot keys before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
STOP_POLL_S = 0.2
MAX_RETRY_BACKOFF_S = 60.0


@dataclass(frozen=True)
class RunMode:
    """Trigger and retry settings. By default, a stream processes all available data and terminates.

    With `interval_s`, it triggers at that interval until `stop` is set. A failing batch gets `max_attempts`
    total attempts before its error is raised. The backoff doubles from `retry_pause_s`, capped at one minute.
    """

    interval_s: float | None = None
    max_attempts: int = 3
    retry_pause_s: float = 0.0
    stop: threading.Event = field(default_factory=threading.Event)

    def pause_after(self, attempts: int) -> float:
        """Return the backoff in seconds after the given number of failed attempts at a batch."""
        return min(self.retry_pause_s * 2 ** min(attempts - 1, 32), MAX_RETRY_BACKOFF_S)

    @contextmanager
    def stopping_on_error(self) -> Iterator[None]:
        """Signal all streams sharing this mode to stop if the block raises."""
        try:
            yield
        except BaseException:
            self.stop.set()
            raise


def consume(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    mode: RunMode | None = None,
    output_mode: str = "append",
) -> int:
    """Run `handler` on each micro-batch and return the number of failed attempts that were retried.

    Spark commits a batch to `checkpoint` only after the handler returns. After a failure or stop, the uncommitted
    batch is therefore replayed with the same rows and batch ID before any later batch.
    """
    mode = mode or RunMode()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode.stop.is_set():
            raise InterruptedError(
                f"stopping before batch {batch_id}, which the next run will take"
            )
        with scratch_tables(batch_df.sparkSession):
            handler(batch_df, batch_id)

    set_defaults(stream.sparkSession, STREAM_DEFAULTS)
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if mode.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(mode.interval_s * 1000)} milliseconds"
        )

    failures = attempts = 0
    while not mode.stop.is_set():
        query = writer.start(checkpointLocation=checkpoint)
        try:
            _run_until_done(query, mode.stop)
            break
        except StreamingQueryException:
            if mode.stop.is_set():
                break
            is_same_batch = query.lastProgress is None
            failures, attempts = failures + 1, attempts + 1 if is_same_batch else 1
            if attempts >= mode.max_attempts:
                raise
            logger.warning(
                "attempt %d of %d at a batch of %s failed",
                attempts,
                mode.max_attempts,
                checkpoint,
            )
            mode.stop.wait(mode.pause_after(attempts))
    return failures


def get_query_id(spark: SparkSession) -> str:
    """Return the streaming query ID from within a batch handler. The ID changes if the checkpoint is lost."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class StreamJob(Dataset):
    """Base class for streaming jobs that keep their output tables and checkpoint in one directory.

    Each batch is written in a single commit that records its batch ID, so a replayed batch writes nothing.
    """

    output_mode = "append"
    may_start_over = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""
        raise NotImplementedError

    def tidy(self) -> None:
        """Run table maintenance between batches."""

    def run(self, stream: DataFrame, mode: RunMode | None = None) -> None:
        """Process `stream`, resuming from the job's checkpoint."""
        consume(
            self.prepare(stream),
            self._handle,
            (self.root / "progress").path,
            mode,
            self.output_mode,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = self.begin()
        query_id = get_query_id(self.spark)
        last_query_id, last_batch_id = commit.base.notes.get(
            "last_batch", (query_id, -1)
        )
        if last_query_id != query_id and not self.may_start_over:
            raise RuntimeError(
                f"the progress of {self.root.path} was lost; starting over would repeat its output"
            )
        if last_query_id == query_id and last_batch_id >= batch_id:
            # The output is already committed, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        self.write_batch(commit, batch_df)
        commit.notes["last_batch"] = (query_id, batch_id)
        commit.publish()
        self.tidy()


def _run_until_done(query: StreamingQuery, stop: threading.Event) -> None:
    """Wait for the query to terminate. If `stop` is set, let the in-flight batch finish and commit first."""
    try:
        while not query.awaitTermination(STOP_POLL_S):
            if stop.is_set() and not query.status["isTriggerActive"]:
                return
    finally:
        query.stop()
