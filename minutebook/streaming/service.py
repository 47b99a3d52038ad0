"""End-to-end service: validate requests, append them to a durable log and aggregate the log into the store."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.operators import dashboard, metrics
from minutebook.operators.skew import ensure_min_parallelism
from minutebook.session import run_concurrently
from minutebook.sources.dataset import Commit, Dataset, Snapshot, Table
from minutebook.sources.event_log import INTAKE_POSITION, IntakeLog
from minutebook.sources.feeds import FileFeed
from minutebook.sources.location import Location
from minutebook.sources.store import Store, rollup_rows
from minutebook.sources.tables import SCHEMAS
from minutebook.streaming.counter import LogCounter, HandlerWrapper, get_rows_read
from minutebook.streaming.gauge import (
    LagGauge,
    timestamped_location,
    never_failing,
    repeating,
)
from minutebook.streaming.runner import RunMode, StreamJob

# Interval between counter runs while ingestion is draining a large request backlog.
CATCH_UP_EVERY_S = 30.0
EVENTS_PER_BATCH = 50_000_000
# Batches are limited by segment count. Many segments are only partly full, so a batch must span several.
MAX_EVENTS_PER_SEGMENT = 250_000
MIN_SEGMENTS_PER_BATCH = 8
READER_NAME = "intake"


class Ingest(StreamJob, IntakeLog):
    """Ingestion stage that streams raw requests into an `IntakeLog` and records batch durations in `timings`."""

    # Republished events keep their IDs, so the counter deduplicates them.
    may_start_over = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_events: int | None = None,
        timings: Dataset | None = None,
    ):
        super().__init__(spark, path, segment_events)
        self.timings = timings

    def write_batch(self, commit: Commit, batch_df: DataFrame) -> None:
        start_time = time.monotonic()
        self.write_requests(
            commit,
            batch_df if self.segment_events else ensure_min_parallelism(batch_df),
        )
        if self.timings:
            with never_failing(
                "record an ingest duration"
            ), self.timings.commit() as timings_commit:
                timings_commit.counters.update(
                    metrics.duration_counters("ingest", time.monotonic() - start_time)
                )


def ingest_files(
    spark: SparkSession,
    requests: str,
    log: str,
    files_per_batch: int | None = None,
    mode: RunMode | None = None,
) -> IntakeLog:
    """Ingest the Parquet request files at `requests` into the log at `log`. Reruns process only new files."""
    job = Ingest(spark, log)
    job.run(
        FileFeed(requests, SCHEMAS["ingest_requests"], files_per_batch).stream(spark),
        mode,
    )
    return job


def count_intake(
    log: IntakeLog,
    store: Store,
    batch_size: int | None = None,
    mode: RunMode | None = None,
    wrap_handler: HandlerWrapper | None = None,
) -> None:
    """Run the counting stage: aggregate `log` into `store` in batches of at most `batch_size` events."""
    LogCounter(store, INTAKE_POSITION).run(
        log.stream(batch_size), READER_NAME, mode, wrap_handler
    )


@dataclass(frozen=True)
class ServiceSettings:
    """Service configuration. Input is read from `requests`; the log, store and reports are written under `root`.

    Each ingestion batch reads `files_per_batch` request files, and each counter batch at most `batch_size` events.
    If `snapshot_every_s` is set, a dashboard snapshot is written at that interval.
    """

    requests: str
    root: str
    files_per_batch: int | None = None
    batch_size: int = EVENTS_PER_BATCH
    snapshot_every_s: float | None = None


class Service:
    """Runs the ingestion and counting stages. Lag, metrics and snapshots are readable even when it is stopped."""

    def __init__(self, spark: SparkSession, settings: ServiceSettings):
        self.spark, self.settings = spark, settings
        self.store = Store(spark, f"{settings.root}/store")
        self.gauge = LagGauge(spark, f"{settings.root}/attempts", lambda _: self.lag())
        segment_events = min(
            max(settings.batch_size // MIN_SEGMENTS_PER_BATCH, 1),
            MAX_EVENTS_PER_SEGMENT,
        )
        self.log = Ingest(
            spark,
            f"{settings.root}/log",
            segment_events,
            Dataset(spark, f"{settings.root}/timings"),
        )
        self._last_metrics: tuple[str, Location] | None = None

    def run(self, mode: RunMode | None = None) -> None:
        """Run both stages concurrently until all requests are counted or `mode.stop` is set.

        If one stage fails permanently, the other stops after its current batch and the error is raised.
        """
        mode, ingest_done = mode or RunMode(), threading.Event()

        def run_ingest() -> None:
            try:
                with mode.stopping_on_error():
                    self.ingest(mode)
            finally:
                ingest_done.set()

        def run_counter() -> None:
            with mode.stopping_on_error():
                while mode.interval_s is None and not ingest_done.wait(
                    CATCH_UP_EVERY_S
                ):
                    self.count(mode)
                self.count(mode)

        with self.reporting():
            run_concurrently(self.spark, run_ingest, run_counter)

    def ingest(self, mode: RunMode | None = None) -> None:
        """Run only the ingestion stage, which does not depend on the store."""
        request_feed = FileFeed(
            self.settings.requests,
            SCHEMAS["ingest_requests"],
            self.settings.files_per_batch,
        )
        self.log.run(request_feed.stream(self.spark), mode)

    def count(self, mode: RunMode | None = None) -> None:
        """Run only the counting stage."""
        count_intake(
            self.log, self.store, self.settings.batch_size, mode, self.gauge.timed
        )

    @contextmanager
    def reporting(self) -> Iterator[None]:
        """While the block runs, publish metrics every second and snapshots at the configured interval, if any."""
        with ExitStack() as timers:
            timers.enter_context(
                repeating(self.spark, "publish the metrics", self.publish_metrics, 1.0)
            )
            if interval_s := self.settings.snapshot_every_s:
                timers.enter_context(
                    repeating(
                        self.spark,
                        "publish a snapshot",
                        self.publish_snapshot,
                        interval_s,
                    )
                )
            yield

    def lag(self, store_snapshot: Snapshot | None = None) -> int:
        """Return the number of published events, including duplicates, not yet consumed into the store."""
        consumed = get_rows_read(store_snapshot or self.store.latest(), READER_NAME)
        return self.log.latest().counters.get("events_ingested", 0) - consumed

    def metrics(self) -> str:
        """Return the counters, lag and duration histograms in Prometheus text format. Reads only manifests."""
        store_snapshot = self.store.latest()
        attempt_counters = self.gauge.records.latest().counters
        consumed = get_rows_read(store_snapshot, READER_NAME)
        lag = self.lag(store_snapshot)
        processed = store_snapshot.counters.get("events_processed", 0)
        metric_values = {
            "events_ingested": consumed + lag,
            "events_processed": processed,
            "events_duplicate": max(consumed - processed, 0),
            "batch_failures": attempt_counters.get("batch_failures", 0),
            "consumer_lag": lag,
        }
        return metrics.format_prometheus_text(
            metric_values, attempt_counters | self.log.timings.latest().counters
        )

    def publish_metrics(self) -> Location:
        """Write the metrics to a new file if they have changed, and return the latest file."""
        text = self.metrics()
        if self._last_metrics is None or self._last_metrics[0] != text:
            file = timestamped_location(
                Location(self.spark, self.settings.root) / "metrics",
                datetime.now(timezone.utc),
                "prom",
            )
            file.publish_text(text)
            self._last_metrics = text, file
        return self._last_metrics[1]

    def snapshot(self, now: datetime | None = None) -> DataFrame:
        """Build the dashboard snapshot at `now` (default: current time). Totals and lag use one store version."""
        store_snapshot = self.store.latest()
        lag = F.lit(self.lag(store_snapshot)).cast("long")
        return dashboard.snapshot(
            rollup_rows(store_snapshot), lag, now or datetime.now(timezone.utc)
        )

    def publish_snapshot(self, now: datetime | None = None) -> DataFrame:
        """Write the dashboard snapshot as a single JSON document and return the written data."""
        snapshot_df = self.snapshot(now)
        table = Table("snapshot", snapshot_df.schema.toDDL(), file_format="json")
        return Dataset(self.spark, f"{self.settings.root}/snapshots").replace(
            table, snapshot_df
        )


def run_service(
    spark: SparkSession, settings: ServiceSettings, mode: RunMode | None = None
) -> Store:
    """Run a `Service` and return its store."""
    service = Service(spark, settings)
    service.run(mode)
    return service.store
