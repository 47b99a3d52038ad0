"""Entry points that run each streaming job to completion over an ordered replay of its input table.

Rerunning a job with the same `output` resumes from its checkpoint, or fails if the input table has changed. To run
a job on live data, use its class in `minutebook.streaming` with a `FileFeed` or a Kafka stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.decode import MESSAGE_KEY
from minutebook.operators.dedupe import CONTENT_FIELDS, COUNTED_FIELDS
from minutebook.operators.offsets import COMMIT_ORDER
from minutebook.operators.producers import REQUEST_ORDER
from minutebook.session import run_concurrently, new_work_dir
from minutebook.sources.dataset import Dataset
from minutebook.sources.event_log import BROKER_ORDER
from minutebook.sources.feeds import FileFeed, replay
from minutebook.sources.store import Store
from minutebook.sources.tables import SCHEMAS, read_table, table_path
from minutebook.streaming.activity import TenantActivity
from minutebook.streaming.change_feed import ChangePublisher, Subscriber
from minutebook.streaming.counter import EventCounter, LogCounter
from minutebook.streaming.dedupe import (
    FirstDeliveries,
    RetentionDedupe,
    seed_with_claims,
)
from minutebook.streaming.gauge import FolderBacklog, LagGauge
from minutebook.streaming.lag_alerts import LagAlerts
from minutebook.streaming.live_dashboard import LiveDashboard
from minutebook.streaming.overdue import OverdueDeliveries
from minutebook.streaming.service import ServiceSettings, run_service
from minutebook.streaming.windows import ClosedMinutes, SlidingCounts

DELIVERY_ORDER = ("seq",)
ARRIVAL_ORDER = ("arrived_at", "seq")


def aggregate_log_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Consume the log and aggregate each event exactly once into the stored minute rollups."""
    return _count_log(spark, data_dir, output, strict).store.rollups()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the log and return the poison messages that were dead-lettered to avoid blocking the stream."""
    return (
        _count_log(spark, data_dir, output, strict=False)
        .dead_letters()
        .select(*MESSAGE_KEY, "reason", "payload")
    )


def count_service_end_to_end(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream requests through validation and the log into the store, and return the resulting rollups."""
    root = output or new_work_dir(spark, "service")
    requests = _replay_table(spark, data_dir, root, "ingest_requests", REQUEST_ORDER)
    return run_service(
        spark, ServiceSettings(requests.path, root, requests.files_per_batch)
    ).rollups()


def dashboard_live_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the dashboard tiles after every micro-batch and return the latest snapshot."""
    root = output or new_work_dir(spark, "dashboard")
    dashboard = LiveDashboard(
        Store(spark, f"{root}/store"), Dataset(spark, f"{root}/snapshots")
    )
    deliveries = _stream_deliveries(
        spark, data_dir, root, DELIVERY_ORDER, "event_id", *COUNTED_FIELDS, "arrived_at"
    )
    dashboard.run(deliveries, "deliveries")
    return dashboard.current()


def stream_own_lag_gauge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the log while publishing the counter's backlog, throughput and batch durations every second."""
    root = output or new_work_dir(spark, "counter")
    log_feed = _replay_table(spark, data_dir, root, "log_messages", BROKER_ORDER)
    gauge = LagGauge(spark, f"{root}/gauge", FolderBacklog(spark, log_feed))
    with gauge.ticking():
        LogCounter(Store(spark, f"{root}/store")).run(
            log_feed.stream(spark), "log", wrap=gauge.timed
        )
    return gauge.readings()


def stream_batch_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the delivery stream and return the store's audit log of per-batch counts and durations."""
    root = output or new_work_dir(spark, "counter")
    store = Store(spark, f"{root}/store")
    deliveries = _stream_deliveries(
        spark, data_dir, root, DELIVERY_ORDER, "event_id", *COUNTED_FIELDS
    )
    EventCounter(store).run(deliveries, "deliveries")
    return store.batch_audit()


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate deliveries for downstream consumers, seeding the state with the store's existing claims."""
    job = FirstDeliveries(spark, output or new_work_dir(spark, "first-deliveries"))
    claims = FileFeed(
        table_path(data_dir, "processed_events"), SCHEMAS["processed_events"]
    )
    deliveries = _stream_deliveries(
        spark, data_dir, job.root.path, DELIVERY_ORDER, "event_id", *CONTENT_FIELDS
    )
    job.run(seed_with_claims(deliveries, claims.stream(spark)))
    return job.events()


def stream_dedupe_with_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    retention_minutes: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate deliveries with bounded state, evicting each id after its retention period."""
    job = RetentionDedupe(
        spark,
        output or new_work_dir(spark, "dedupe"),
        timedelta(minutes=retention_minutes),
    )
    job.run(
        _stream_deliveries(spark, data_dir, job.root.path, ARRIVAL_ORDER, "event_id")
    )
    return job.emitted()


def stream_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    allowance_minutes: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Emit each minute's final rollups once after the allowed lateness, routing later events to a side output."""
    job = ClosedMinutes(
        spark,
        output or new_work_dir(spark, "closed-minutes"),
        timedelta(minutes=allowance_minutes),
    )
    job.run(
        _stream_deliveries(
            spark, data_dir, job.root.path, ARRIVAL_ORDER, "event_id", *CONTENT_FIELDS
        )
    )
    return job.rollups()


def stream_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Compute counts and sums per event type over sliding windows with a one-minute slide."""
    job = SlidingCounts(
        spark, output or new_work_dir(spark, "sliding-counts"), window_minutes
    )
    job.run(
        _stream_deliveries(
            spark, data_dir, job.root.path, DELIVERY_ORDER, "event_id", *COUNTED_FIELDS
        )
    )
    return job.windows()


def stream_tenant_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    silence_minutes: int = 15,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each tenant's deliveries to detect inactive producers."""
    job = TenantActivity(
        spark,
        output or new_work_dir(spark, "activity"),
        timedelta(minutes=silence_minutes),
    )
    job.run(
        _stream_deliveries(spark, data_dir, job.root.path, ARRIVAL_ORDER, "tenant_id")
    )
    return job.spells()


def stream_rollup_change_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a rollup change feed and return the replica that a subscriber builds from the feed alone."""
    root = output or new_work_dir(spark, "change-feed")
    publisher = ChangePublisher(spark, f"{root}/publisher")
    subscriber = Subscriber(spark, f"{root}/subscriber")
    publisher.run(
        _stream_deliveries(
            spark, data_dir, root, DELIVERY_ORDER, "event_id", *COUNTED_FIELDS
        )
    )
    subscriber.run(publisher.feed())
    return subscriber.rollups()


def stream_lag_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Monitor offset probes and commits, and alert when a consumer group's lag on a partition changes state."""
    job = LagAlerts(
        spark, output or new_work_dir(spark, "lag-alerts"), idle_allowance=None
    )
    replay_input = partial(_replay_table, spark, data_dir, job.root.path)
    probes, commits = run_concurrently(
        spark,
        partial(replay_input, "offset_probes", ("probed_at", "topic", "partition_id")),
        partial(replay_input, "offset_commits", COMMIT_ORDER),
    )
    job.run(job.signals(probes.stream(spark), commits.stream(spark)))
    job.finish()
    return job.alerts()


def stream_overdue_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    patience_seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Match deliveries to batch attempts and report those not acknowledged within `patience_seconds`."""
    ack_timeout = timedelta(seconds=patience_seconds)
    job = OverdueDeliveries(
        spark,
        output or new_work_dir(spark, "overdue"),
        ack_timeout,
        idle_allowance=None,
    )
    replay_input = partial(_replay_table, spark, data_dir, job.root.path)
    deliveries, attempts = run_concurrently(
        spark,
        partial(replay_input, "event_deliveries", ARRIVAL_ORDER, "batch_id"),
        partial(
            replay_input,
            "batch_attempts",
            ("started_at", "attempt_id"),
            "batch_id",
            "outcome",
        ),
    )
    job.run(job.signals(deliveries.stream(spark), attempts.stream(spark)))
    job.finish()
    return job.deliveries()


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    root: str,
    table: str,
    order: Sequence[str],
    *only: str,
) -> FileFeed:
    """Replay a table in `order`. If `only` is given, select just those columns and the ordering columns."""
    df = read_table(spark, data_dir, table)
    return replay(
        df.select(*order, *only) if only else df, order, f"{root}/input/{table}"
    )


def _stream_deliveries(
    spark: SparkSession, data_dir: str, root: str, order: Sequence[str], *only: str
) -> DataFrame:
    return _replay_table(
        spark, data_dir, root, "event_deliveries", order, *only
    ).stream(spark)


def _count_log(
    spark: SparkSession, data_dir: str, output: str | None, strict: bool
) -> LogCounter:
    root = output or new_work_dir(spark, "counter")
    counter = LogCounter(Store(spark, f"{root}/store"), strict=strict)
    log_feed = _replay_table(spark, data_dir, root, "log_messages", BROKER_ORDER)
    counter.run(log_feed.stream(spark), "log")
    return counter
