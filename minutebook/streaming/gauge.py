"""Periodically publish a running counter's metrics: backlog, throughput, failures and batch durations."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.lag import lag_state
from minutebook.operators.metrics import duration_counters
from minutebook.sources.dataset import Dataset
from minutebook.sources.feeds import FileFeed
from minutebook.sources.location import Location
from minutebook.streaming.runner import BatchHandler, get_query_id

logger = logging.getLogger(__name__)

# Takes the number of messages read so far and returns the number still pending.
BacklogProvider = Callable[[int], int]

GAUGE_SAMPLE_SCHEMA = (
    "taken_at timestamp, log_messages bigint, messages_read bigint, backlog bigint, messages_per_s double, "
    "batches bigint, batch_failures bigint, last_batch_s double, mean_batch_s double"
)
# Maximum fraction of wall-clock time spent recounting the rows in a log directory.
RECOUNT_FRACTION = 0.05


class LagGauge:
    """Reports metrics for a counter whose batch handler is wrapped with `timed`.

    Progress, failures and durations are committed under `path`, separately from the store, so they survive both
    restarts and store outages. Each sample is written atomically as one small JSON file.
    """

    def __init__(self, spark: SparkSession, path: str, backlog: BacklogProvider):
        self.records = Dataset(spark, path)
        self.backlog = backlog

    def timed(self, handler: BatchHandler) -> BatchHandler:
        """Wrap `handler` to record metrics for every attempt. It must return the batch's message count."""

        def timed_handler(batch_df: DataFrame, batch_id: int) -> None:
            start_time, message_count = time.monotonic(), None
            try:
                message_count = handler(batch_df, batch_id)
            finally:
                with never_failing(f"record batch {batch_id}"):
                    self._record_attempt(
                        batch_id, message_count, time.monotonic() - start_time
                    )

        return timed_handler

    @contextmanager
    def ticking(self, interval_s: float = 1.0) -> Iterator[None]:
        """Publish samples periodically while the context is active."""
        with repeating(
            self.records.spark, "take a reading", self.publish_reading, interval_s
        ):
            yield

    def publish_reading(self) -> None:
        """Publish one sample. Throughput is taken from the latest batch."""
        snapshot = self.records.latest()
        messages_read = snapshot.notes.get("messages_read", 0)
        batch_count = snapshot.notes.get("batches", 0)
        backlog = max(0, self.backlog(messages_read))
        now = datetime.now(timezone.utc)
        sample = {
            "taken_at": now.isoformat(),
            "log_messages": messages_read + backlog,
            "messages_read": messages_read,
            "backlog": backlog,
            "messages_per_s": snapshot.notes.get("messages_per_s", 0.0),
            "batches": batch_count,
            "batch_failures": snapshot.counters.get("batch_failures", 0),
            "last_batch_s": snapshot.notes.get("last_batch_s"),
            "mean_batch_s": (
                snapshot.notes["busy_s"] / batch_count if batch_count else None
            ),
        }
        timestamped_location(self._readings, now, "json").publish_text(
            json.dumps(sample)
        )

    def readings(self) -> DataFrame:
        """Return all samples so far, each with the dashboard's lag state for its backlog."""
        samples_df = self.records.spark.read.schema(GAUGE_SAMPLE_SCHEMA).json(
            self._readings.path, recursiveFileLookup=True
        )
        return samples_df.withColumn("state", lag_state(F.col("backlog")))

    @property
    def _readings(self) -> Location:
        return self.records.root / "readings"

    def _record_attempt(
        self, batch_id: int, message_count: int | None, duration_s: float
    ) -> None:
        query_id = get_query_id(self.records.spark)
        with self.records.commit() as commit:
            commit.counters.update(duration_counters("batch_apply", duration_s))
            previous_metrics = (
                commit.base.notes
                if commit.base.notes.get("progress") == query_id
                else {}
            )
            if message_count is None:
                commit.counters["batch_failures"] += 1
            elif batch_id > previous_metrics.get("last_batch", -1):
                commit.notes = {
                    "progress": query_id,
                    "last_batch": batch_id,
                    "messages_read": previous_metrics.get("messages_read", 0)
                    + message_count,
                    "batches": previous_metrics.get("batches", 0) + 1,
                    "busy_s": previous_metrics.get("busy_s", 0) + duration_s,
                    "last_batch_s": duration_s,
                    "messages_per_s": message_count / duration_s,
                }


class FolderBacklog:
    """Backlog provider for a log stored as a directory of files.

    Each call checks the directory's modification time. Only if it has changed does Spark recount the rows from the
    file footers. Recounts are throttled to a small fraction of wall-clock time.
    """

    def __init__(self, spark: SparkSession, log: FileFeed):
        self._spark, self._log = spark, log
        self._modified = None
        self._messages = 0
        self._not_before = 0.0

    def __call__(self, messages_read: int) -> int:
        start_time = time.monotonic()
        modified_time = Location(self._spark, self._log.path).modified()
        if modified_time != self._modified and start_time >= self._not_before:
            self._modified, self._messages = (
                modified_time,
                self._log.read(self._spark).count(),
            )
            self._not_before = (
                start_time + (time.monotonic() - start_time) / RECOUNT_FRACTION
            )
        return self._messages - messages_read


def broker_backlog(spark: SparkSession, topic: str) -> BacklogProvider:
    """Return a backlog provider for the session's Kafka stream of `topic`, using its latest reported offsets."""

    def get_backlog(_: int) -> int:
        reports = (query.lastProgress for query in spark.streams.active)
        sources = [
            source
            for report in reports
            if report
            for source in report.sources
            if "Kafka" in source.description
        ]
        if not sources:
            raise LookupError(f"no batch of {topic} has been reported yet")
        latest_offsets, consumed_offsets = (
            json.loads(text)[topic]
            for text in (sources[0].latestOffset, sources[0].endOffset)
        )
        return sum(
            max(0, offset - consumed_offsets.get(partition, 0))
            for partition, offset in latest_offsets.items()
        )

    return get_backlog


def timestamped_location(
    base_dir: Location, timestamp: datetime, extension: str
) -> Location:
    """Return a file location named after `timestamp`, in one subdirectory per day."""
    return base_dir / f"{timestamp:%Y-%m-%d/%H%M%S-%f}.{extension}"


@contextmanager
def repeating(
    spark: SparkSession, action: str, task: Callable[[], object], interval_s: float
) -> Iterator[None]:
    """Run `task` on entry, every `interval_s` seconds in the background, and on exit. Failures are only logged."""
    stop_event = threading.Event()

    def run_once() -> None:
        with never_failing(action):
            task()

    def run_until_stopped() -> None:
        while not stop_event.wait(interval_s):
            run_once()

    run_once()
    thread = InheritableThread(run_until_stopped, session=spark, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        run_once()


@contextmanager
def never_failing(action: str) -> Iterator[None]:
    """Log and suppress exceptions so that a reporting failure does not stop the counter."""
    try:
        yield
    except Exception:
        logger.exception("could not %s; counting goes on", action)
