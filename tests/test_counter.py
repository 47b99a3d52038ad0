"""Tests for the streaming counter and the service that runs it. All malformed payloads in this file are synthetic."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from minutebook.plans.sql import render_sql
from minutebook.plans.streams import (
    count_service_end_to_end,
    stream_batch_audit,
    stream_own_lag_gauge,
)
from minutebook.sources import store as store_module
from minutebook.sources.store import Store
from minutebook.streaming.counter import EventCounter, LogCounter, get_rows_read
from minutebook.streaming.exactness import UnavailableStore, FlakyHandler
from minutebook.streaming.gauge import FolderBacklog, LagGauge, broker_backlog
from minutebook.streaming.runner import RunMode, consume
from minutebook.streaming.service import ServiceSettings, run_service
from tests.comparison import assert_matches_sql
from tests.rows import (
    FileStreamSource,
    at,
    bucket,
    deliveries,
    make_delivery,
    collect_dicts,
    message,
    payload,
    read_rows,
    request,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def log(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "log_messages")


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture
def claim_reads(monkeypatch) -> list[int]:
    """Record the store version each time a batch reads the claims table."""
    versions = []
    original = store_module._claims_to_check

    def record_claim_read(snapshot, events_df):
        versions.append(snapshot.version)
        return original(snapshot, events_df)

    monkeypatch.setattr(store_module, "_claims_to_check", record_claim_read)
    return versions


def test_micro_batches_skip_claim_reads_across_seeding_restarts_expiry_and_resets(
    spark, tmp_path, store, claim_reads
):
    source = FileStreamSource(spark, tmp_path, "event_deliveries")

    def run_counter(*batches: str) -> int:
        for event_ids in batches:
            source.add(*(make_delivery(1, event_id) for event_id in event_ids))
        EventCounter(store).run(source.stream(), "inbox")
        return collect_tuples(store.rollups(), "event_count")[0][0]

    store.apply(deliveries(spark, make_delivery(1, "a")))
    assert run_counter("abb", "bc") == 3
    assert run_counter("acd") == 4
    store.apply(deliveries(spark, make_delivery(1, "e")))
    store.compact()
    assert run_counter("def") == 6
    store.expire_claims(at(days=99_999))
    assert run_counter("ae", "a") == 8 and get_rows_read(store.latest(), "inbox") == 14
    store.reset()
    assert get_rows_read(store.latest(), "inbox") == 0 and run_counter() == 6
    assert len(claim_reads) == 2


def test_running_counter_detects_external_write(spark, tmp_path, store, claim_reads):
    def with_external_write(handler):
        def handle_batch(batch_df, batch_id):
            if batch_id == 1:
                store.apply(
                    deliveries(spark, make_delivery(9, "b"), make_delivery(9, "c"))
                )
            handler(batch_df, batch_id)

        return handle_batch

    source = (
        FileStreamSource(spark, tmp_path, "event_deliveries")
        .add(make_delivery(1, "a"))
        .add(make_delivery(2, "b"))
        .add(make_delivery(3, "c"))
    )
    EventCounter(store).run(source.stream(), "inbox", wrap=with_external_write)
    assert (
        collect_tuples(store.rollups()) == [(bucket(0), "view", 3, 3.0)]
        and len(claim_reads) == 3
    )


def test_poison_message_is_dead_lettered_once_across_restarts_and_checkpoint_loss(
    log, store
):
    poison_message = message(1, payload("b", occurredAt="garbage"))
    counter = LogCounter(store)
    log.add(
        message(0, payload("a", value=2)),
        poison_message,
        poison_message,
        message(2, None),
    )
    log.add(
        poison_message,
        message(3, payload("b", value=3)),
        message(4, payload("a", value=100)),
    )
    assert (
        counter.run(
            log.stream(), "first", wrap=partial(FlakyHandler, after_write=True, nth=2)
        )
        == 1
    )
    assert get_rows_read(store.latest(), "first") == 7
    counter.run(log.stream(), "anew")
    assert collect_tuples(store.rollups()) == [(bucket(0), "view", 2, 5.0)]
    assert collect_tuples(
        counter.dead_letters(), "log_offset", "reason", "payload"
    ) == [(1, "bad_time", poison_message["payload"])]


def test_strict_counter_fails_on_poison_message_after_max_attempts(
    log, store, progress
):
    log.add(message(0, payload("a"))).add(
        message(1, payload("b")), message(2, "{")
    ).add(message(3, payload("c")))
    attempts = []

    def handle_strict_batch(batch_df, batch_id):
        attempts.append(batch_id)
        LogCounter(store, strict=True)(batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="unusable payloads"):
        consume(log.stream(), handle_strict_batch, progress, RunMode(max_attempts=2))
    assert attempts == [0, 1, 1]
    assert collect_tuples(store.claims(), "event_id") == [("a",)]

    consume(log.stream(), LogCounter(store), progress)
    assert collect_tuples(store.rollups()) == [(bucket(0), "view", 3, 3.0)]


def test_graceful_stop_finishes_current_batch_and_next_run_resumes(log, progress):
    log.add(message(0, None)).add(message(1, None)).add(message(2, None))
    mode, seen_offsets = RunMode(), []

    def record_and_stop(batch_df, _):
        seen_offsets.extend(row.log_offset for row in batch_df.collect())
        mode.stop.set()

    assert consume(log.stream(), record_and_stop, progress, mode) == 0
    assert seen_offsets == [0]
    consume(log.stream(), record_and_stop, progress)
    assert seen_offsets == [0, 1, 2]


def test_batch_audit_accounts_for_every_delivery(spark, awkward_dir):
    remaining = sorted(
        read_rows(awkward_dir, "event_deliveries"), key=lambda row: row["seq"]
    )
    audit_rows = collect_tuples(stream_batch_audit(spark, awkward_dir))
    seen_ids = set()
    assert len(audit_rows) >= 3
    for _, received, inserted, duplicates, seconds in audit_rows:
        event_ids, remaining = {
            row["event_id"] for row in remaining[:received]
        }, remaining[received:]
        assert (inserted, inserted + duplicates) == (
            len(event_ids - seen_ids),
            received,
        ) and seconds > 0
        seen_ids |= event_ids
    assert not remaining


def test_service_deduplicates_retried_request_across_runs(spark, tmp_path):
    retried_event = {"eventId": "stable-key", "type": "checkout", "value": 9}
    requests = FileStreamSource(spark, tmp_path, "ingest_requests").add(
        request(1, retried_event), request(2, {"type": "view"})
    )
    settings = ServiceSettings(
        requests.feed.path, str(tmp_path / "service"), files_per_batch=1
    )
    run_service(spark, settings)
    requests.add(
        request(3, retried_event | {"value": 1}),
        request(4, {"type": "view"}),
        request(5, [{"type": "lost"}, {}]),
    )
    store = run_service(spark, settings)
    assert collect_tuples(store.rollups()) == [
        (bucket(0), "checkout", 1, 9.0),
        (bucket(0), "view", 2, 2.0),
    ]


def test_concurrent_ingestion_and_counting_match_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("minutebook.streaming.service.CATCH_UP_EVERY_S", 0.1)
    result_df = count_service_end_to_end(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, render_sql("count_service_end_to_end"))


def test_stage_failure_terminates_service(spark, tmp_path):
    settings = ServiceSettings(str(tmp_path / "no such folder"), str(tmp_path))
    with pytest.raises(AnalysisException, match="no such folder"):
        run_service(spark, settings, RunMode(interval_s=0.2))


def test_service_runs_until_stopped(spark, tmp_path):
    requests = FileStreamSource(spark, tmp_path, "ingest_requests")
    mode = RunMode(interval_s=0.2)
    settings = ServiceSettings(requests.feed.path, str(tmp_path))
    store = Store(spark, str(tmp_path / "store"))
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        service_future = pool.submit(run_service, spark, settings, mode)
        try:
            for request_id in (1, 2):
                requests.add(request(request_id, {"type": "view"}))
                while store.latest().counters.get("events_processed") != request_id:
                    assert not service_future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            mode.stop.set()
    assert collect_tuples(service_future.result().rollups()) == [
        (bucket(0), "view", 2, 2.0)
    ]


def test_gauge_tracks_backlog_and_persists_failure_count_across_restarts(
    spark, tmp_path, log, store
):
    def run_with_gauge(target_store: Store) -> LagGauge:
        gauge = LagGauge(spark, str(tmp_path / "gauge"), FolderBacklog(spark, log.feed))
        with gauge.ticking(interval_s=0.2):
            LogCounter(target_store).run(log.stream(), "log", wrap=gauge.timed)
        return gauge

    log.add(*(message(offset, payload("a") if offset else None) for offset in range(5)))
    run_with_gauge(UnavailableStore(store, failures=1))
    log.add(message(5, None), message(6, "{"))
    readings = collect_dicts(run_with_gauge(store).readings().orderBy("taken_at"))
    assert (readings[0]["batch_failures"], readings[-1]["batch_failures"]) == (0, 1)
    distinct_states = list(
        dict.fromkeys(
            (row["log_messages"], row["backlog"], row["batches"], row["state"])
            for row in readings
        )
    )
    assert distinct_states == [
        (5, 5, 0, "catching up"),
        (5, 0, 1, "caught up"),
        (7, 2, 1, "catching up"),
        (7, 0, 2, "caught up"),
    ]
    assert (
        readings[-1]["last_batch_s"] > 0
        and max(row["messages_per_s"] for row in readings) > 0
    )


def test_gauge_job_reports_backlog_decreasing_to_zero(spark, awkward_dir):
    backlogs = [
        row["backlog"]
        for row in collect_dicts(
            stream_own_lag_gauge(spark, awkward_dir).orderBy("taken_at")
        )
    ]
    assert backlogs == sorted(backlogs, reverse=True)
    assert (backlogs[0], backlogs[-1]) == (
        len(read_rows(awkward_dir, "log_messages")),
        0,
    )


def test_broker_backlog_is_computed_from_query_progress():
    # Mock a progress report in the format used by Spark's Kafka source.
    offsets = {
        "latestOffset": '{"usage": {"0": 10, "1": 5, "2": 7}}',
        "endOffset": '{"usage": {"0": 4, "1": 6}}',
    }
    report = SimpleNamespace(
        sources=[SimpleNamespace(description="KafkaV2[Subscribe[usage]]", **offsets)]
    )
    queries = [SimpleNamespace(lastProgress=None), SimpleNamespace(lastProgress=report)]
    assert (
        broker_backlog(
            SimpleNamespace(streams=SimpleNamespace(active=queries)), "usage"
        )(0)
        == 13
    )


def test_gauge_failure_does_not_stop_counter(spark, tmp_path, log, store):
    gauge = LagGauge(spark, str(tmp_path / "gauge"), lambda rows_read: 1 // 0)
    with gauge.ticking(interval_s=0.2):
        assert (
            LogCounter(store).run(
                log.add(message(0, payload("a"))).stream(), "log", wrap=gauge.timed
            )
            == 0
        )
    assert store.claims().count() == 1
