"""Tests for service reports, outages, takeovers and redrives. The malformed payloads are synthetic test data."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from minutebook.plans import operations
from minutebook.plans.sql import render_sql
from minutebook.sources.store import Store
from minutebook.streaming.counter import LogCounter
from minutebook.streaming.exactness import UnavailableStore, FlakyHandler
from minutebook.streaming.redrive import redrive, get_rollups_with_redrive_counts
from minutebook.streaming.runner import RunMode
from minutebook.streaming.service import Service, ServiceSettings
from minutebook.streaming.takeover import TakeoverCounter
from tests.comparison import connect
from tests.rows import (
    FileStreamSource,
    at,
    bucket,
    collect_dicts,
    frame,
    message,
    payload,
    request,
    collect_tuples,
)


def get_published_and_counted_totals(data_dir: str) -> tuple:
    connection = connect(data_dir)
    rollups = connection.sql(render_sql("count_service_end_to_end"))
    [totals] = rollups.aggregate(
        "coalesce(sum(event_count), 0), coalesce(sum(total), 0), count(*)"
    ).fetchall()
    return len(connection.sql(render_sql("accepted_events")).fetchall()), *totals


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_metrics_remain_accurate_across_failure_and_restart(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_count, event_count, _, _ = get_published_and_counted_totals(data_dir)
    failures = int(published_count > 0)
    drained, failed, ingested = collect_tuples(
        operations.service_metrics(spark, data_dir)
    )
    assert ingested == (
        "published",
        published_count,
        0,
        0,
        published_count,
        0,
        [0] * 10,
    )
    assert (
        failed[:-1] == ("failed", published_count, 0, 0, published_count, failures)
        and failed[-1][-1] == failures
    )
    assert drained[:-1] == (
        "drained",
        published_count,
        event_count,
        published_count - event_count,
        0,
        failures,
    )
    assert drained[-1] == sorted(drained[-1]) and drained[-1][-1] == 2 * failures


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_service_recovers_from_outage_in_bounded_batches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_count, event_count, total_value, bucket_count = (
        get_published_and_counted_totals(data_dir)
    )
    [row] = collect_dicts(operations.service_outage_recovery(spark, data_dir))
    assert (
        row["largest_batch"] <= row["batch_size"]
        and row.pop("batches") * row.pop("largest_batch") >= published_count
    )
    assert row == {
        "published": published_count,
        "batch_size": max(500, math.ceil(published_count / 8)),
        "failed_attempts": 4 if published_count else 0,
        "outage_lag": published_count,
        "events": event_count,
        "value": pytest.approx(total_value),
        "buckets": bucket_count,
    }


def test_backlog_drains_in_multiple_batches_and_drops_conflicting_duplicates(
    spark, tmp_path
):
    def make_duplicate_request(request_id: int, *values: int) -> dict:
        return request(
            request_id,
            [{"eventId": "stuck", "type": "buy", "value": value} for value in values],
        )

    requests = FileStreamSource(spark, tmp_path, "ingest_requests").add(
        make_duplicate_request(2, *range(20, 26)),
        make_duplicate_request(1, *range(7, 19)),
    )
    requests.add(make_duplicate_request(3, 30, 31))
    service = Service(
        spark, ServiceSettings(requests.feed.path, str(tmp_path), 1, batch_size=8)
    )
    service.ingest()
    service.store = UnavailableStore(service.store, failures=2)
    with pytest.raises(StreamingQueryException, match="is down"):
        service.count(RunMode(max_attempts=2))
    assert service.lag() == 20 and service.store.latest().version == 0

    service.count()
    assert collect_tuples(service.store.batch_audit(), "version", "received") == [
        (1, 8),
        (2, 8),
        (3, 4),
    ]
    assert (
        collect_tuples(service.store.rollups()) == [(bucket(0), "buy", 1, 7.0)]
        and service.lag() == 0
    )


def test_exponential_backoff_is_capped_at_one_minute():
    assert [
        RunMode(retry_pause_s=1.0).pause_after(attempts)
        for attempts in (1, 2, 3, 7, 5000)
    ] == [1, 2, 4, 60, 60]


def test_redrive_keeps_dead_letters_open_until_fixed_without_double_counting(
    spark, tmp_path
):
    def make_fix(fix_id: int, offset: int, fixed_payload: str | None) -> dict:
        return message(offset, fixed_payload, fix_id=fix_id, submitted_at=at())

    store = Store(spark, str(tmp_path))
    messages = [
        message(0, payload("a")),
        *(message(offset, "{") for offset in range(1, 6)),
    ]
    LogCounter(store)(frame(spark, "log_messages", messages), 0)
    fixes = [
        make_fix(1, 1, payload("a")),
        make_fix(2, 3, payload("b", value=9)),
        make_fix(3, 2, payload("b", value=2)),
    ]
    fixes += [
        make_fix(4, 4, payload("c")),
        make_fix(5, 4, None),
        make_fix(6, 0, payload("usable already")),
    ]
    for _ in range(2):
        outcomes = collect_tuples(
            redrive(store, frame(spark, "dead_letter_fixes", fixes)),
            "log_offset",
            "outcome",
        )
        assert outcomes == [
            (1, "duplicate"),
            (2, "counted"),
            (3, "duplicate"),
            (4, "open"),
            (5, "open"),
        ]
    later_fixes = [
        make_fix(7, 4, payload("c", value=4)),
        make_fix(8, 2, payload("too late")),
    ]
    redrive(store, frame(spark, "dead_letter_fixes", later_fixes))
    assert collect_tuples(get_rollups_with_redrive_counts(store)) == [
        (bucket(0), "view", 3, 7.0, 2)
    ]


def test_takeover_report_is_unchanged_after_crash_and_checkpoint_loss(spark, tmp_path):
    log = FileStreamSource(spark, tmp_path, "log_messages").add(
        message(5, payload("theirs")), message(6, payload("a", value=2))
    )
    log.add(message(7, None), message(8, "{"), message(11, payload("a")))
    commit = {
        "consumer_group": "old",
        "topic": "usage.live",
        "partition_id": 0,
        "committed_offset": 5,
    }
    counter = TakeoverCounter(Store(spark, str(tmp_path / "store")))
    claims_df = frame(spark, "processed_events", [{"event_id": "theirs"}])
    rollups_df = frame(spark, "stored_rollups", [])
    counter.take_over(
        claims_df,
        rollups_df,
        log.feed.read(spark),
        frame(spark, "offset_commits", [commit]),
    )
    end_offsets_df = frame(spark, "offset_probes", [commit | {"end_offset": 20}])
    for reader in ("first", "anew"):
        assert (
            counter.run(
                log.stream(),
                reader,
                wrap=partial(FlakyHandler, after_write=True, nth=2),
            )
            == 1
        )
        assert collect_tuples(counter.report(end_offsets_df)) == [
            ("usage.live", 0, 5, 12, 1, 2.0, 2, 2, 15, 8)
        ]
