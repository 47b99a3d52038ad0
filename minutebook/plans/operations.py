"""Operational jobs: service reporting, outage recovery, consumer group takeover and dead-letter redrive."""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.aggregates import alias_columns, sum_or_zero
from minutebook.functions.lag import lag_state
from minutebook.functions.times import EPOCH
from minutebook.operators import dashboard, ingest, metrics, offsets
from minutebook.operators.batches import BATCH_SIZE
from minutebook.operators.producers import REQUEST_ORDER
from minutebook.plans.defaults import COUNTER_GROUP, STORE_COPIED_AT
from minutebook.session import materialize, new_work_dir
from minutebook.sources.event_log import BROKER_ORDER
from minutebook.sources.feeds import replay
from minutebook.sources.store import Store
from minutebook.sources.tables import read_for_parsing, read_table, read_tables
from minutebook.streaming.counter import LogCounter
from minutebook.streaming.exactness import UnavailableStore
from minutebook.streaming.gauge import LagGauge
from minutebook.streaming.redrive import redrive, get_rollups_with_redrive_counts
from minutebook.streaming.runner import RunMode
from minutebook.streaming.service import EVENTS_PER_BATCH, Service, ServiceSettings
from minutebook.streaming.takeover import TakeoverCounter


def service_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    behind_minutes: int = 15,
    output: str | None = None,
) -> DataFrame:
    """Return dashboard snapshots from the service's store and log, while the counter lags and after it catches up."""
    root = output or new_work_dir(spark, "service")
    requests = read_table(spark, data_dir, "ingest_requests")
    now = EPOCH + timedelta(
        microseconds=requests.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    )
    is_early = F.col("received_at") < F.lit(now - timedelta(minutes=behind_minutes))
    early_feed = replay(requests.filter(is_early), REQUEST_ORDER, f"{root}/input/early")
    service = Service(
        spark,
        ServiceSettings(
            f"{root}/input/{{early,late}}", root, early_feed.files_per_batch
        ),
    )
    service.run()

    replay(requests.filter(~is_early), REQUEST_ORDER, f"{root}/input/late", batches=1)
    service.ingest()
    snapshots = {"behind": service.publish_snapshot(now)}
    service.count()
    snapshots["drained"] = service.publish_snapshot(now)
    state = lag_state(F.col("lag")).alias("state")
    recent = F.col("buckets").alias("recent")
    return _union_by_phase(snapshots).select(
        "phase", "totals.*", "lag", state, "top", recent
    )


def service_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the metrics that the service publishes after ingestion, after a failure stops it, and after a restart."""
    service = _create_service(spark, data_dir, output)
    metrics_files = {}
    with service.reporting():
        service.ingest()
    metrics_files["published"] = service.publish_metrics()

    service.store = UnavailableStore(service.store, failures=1)
    with service.reporting(), suppress(StreamingQueryException):
        service.count(RunMode(max_attempts=1))
    metrics_files["failed"] = service.publish_metrics()

    restarted_service = Service(spark, service.settings)
    restarted_service.run()
    metrics_files["drained"] = restarted_service.publish_metrics()
    return _union_by_phase(
        {
            phase: metrics.parse_prometheus_text(spark.read.text(file.path))
            for phase, file in metrics_files.items()
        }
    )


def service_outage_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    failures: int = 4,
    max_attempts: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Ingest all requests during a store outage, retry until it recovers, and drain in about eight bounded batches."""
    validated_df = ingest.validate_requests(
        read_for_parsing(spark, data_dir, "ingest_requests")
    )
    batch_size = max(
        BATCH_SIZE,
        math.ceil(
            validated_df.agg(sum_or_zero(ingest.accepted_count())).first()[0] / 8
        ),
    )
    service = _create_service(spark, data_dir, output, batch_size)
    lags = [0]
    service.store = UnavailableStore(
        service.store, failures, on_failure=lambda: lags.append(service.lag())
    )
    with service.reporting():
        service.ingest()
        service.count(RunMode(max_attempts=max_attempts, retry_pause_s=0.05))

    stats = {
        "published": service.log.latest().counters.get("events_ingested", 0),
        "batch_size": service.settings.batch_size,
        "failed_attempts": service.gauge.records.latest().counters.get(
            "batch_failures", 0
        ),
        "outage_lag": lags[-1],
    }
    audit_df = service.store.batch_audit()
    return dashboard.totals(service.store.rollups()).select(
        *alias_columns(
            {name: F.lit(value).cast("long") for name, value in stats.items()}
        ),
        audit_df.agg(F.count("*")).scalar().alias("batches"),
        audit_df.agg(F.coalesce(F.max("received"), F.lit(0)))
        .scalar()
        .alias("largest_batch"),
        "*",
    )


def take_over_consumer_group(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = COUNTER_GROUP,
    copied_at: datetime = STORE_COPIED_AT,
    output: str | None = None,
) -> DataFrame:
    """Resume from a consumer group's copied store and committed offsets, and report progress and lag per partition."""
    root = output or new_work_dir(spark, "takeover")
    log = read_table(spark, data_dir, "log_messages")
    counter = TakeoverCounter(Store(spark, f"{root}/store"))
    if not counter.has_taken_over():
        claims, rollups, commits = read_tables(
            spark, data_dir, "processed_events", "stored_rollups", "offset_commits"
        )
        is_prior_group_commit = (F.col("consumer_group") == group) & (
            F.col("committed_at") <= F.lit(copied_at)
        )
        counter.take_over(claims, rollups, log, commits.filter(is_prior_group_commit))
    end_offsets = materialize(
        offsets.get_end_offsets(read_table(spark, data_dir, "offset_probes"))
    )
    backlog_feed = replay(
        counter.unread(log), BROKER_ORDER, f"{root}/input/log_messages"
    )
    gauge = LagGauge(spark, f"{root}/gauge", lambda _: counter.lag(end_offsets))
    with gauge.ticking():
        counter.run(backlog_feed.stream(spark), "log", wrap=gauge.timed)
    return counter.report(end_offsets)


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process the log, redrive its corrected dead letters, and return the rollups with the redriven event counts."""
    root = output or new_work_dir(spark, "counter")
    store = Store(spark, f"{root}/store")
    log_feed = replay(
        read_table(spark, data_dir, "log_messages"),
        BROKER_ORDER,
        f"{root}/input/log_messages",
    )
    LogCounter(store).run(log_feed.stream(spark), "log")
    redrive(store, read_table(spark, data_dir, "dead_letter_fixes"))
    return get_rollups_with_redrive_counts(store)


def _create_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    batch_size: int = EVENTS_PER_BATCH,
) -> Service:
    root = output or new_work_dir(spark, "service")
    requests = replay(
        read_table(spark, data_dir, "ingest_requests"),
        REQUEST_ORDER,
        f"{root}/input/ingest_requests",
    )
    return Service(
        spark,
        ServiceSettings(requests.path, root, requests.files_per_batch, batch_size),
    )


def _union_by_phase(dfs_by_phase: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(phase).alias("phase"), "*")
        for phase, df in dfs_by_phase.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
