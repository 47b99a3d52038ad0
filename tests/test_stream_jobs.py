"""Restart and recovery tests for each streaming job, including a crash immediately after a commit."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from minutebook.streaming.activity import TenantActivity
from minutebook.streaming.dedupe import (
    FirstDeliveries,
    RetentionDedupe,
    seed_with_claims,
)
from minutebook.streaming.lag_alerts import LagAlerts
from minutebook.streaming.overdue import OverdueDeliveries
from minutebook.streaming.runner import StreamJob
from minutebook.streaming.service import Ingest
from minutebook.streaming.windows import CLOSED_MINUTES, ClosedMinutes, SlidingCounts
from tests.rows import (
    FileStreamSource,
    at,
    bucket,
    make_delivery,
    request,
    collect_tuples,
)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "event_deliveries")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def run_with_crash(job: StreamJob, stream_df) -> None:
    """Run a job whose first micro-batch is committed but not checkpointed, forcing a replay."""
    pending_errors = [OSError("killed after the commit")]

    def crash_once() -> None:
        if pending_errors:
            raise pending_errors.pop()

    job.tidy = crash_once
    job.run(stream_df)
    assert not pending_errors


def test_ingest_publishes_replayed_batch_exactly_once(spark, tmp_path, folder):
    requests = FileStreamSource(spark, tmp_path, "ingest_requests").add(
        request(1, {"type": "view"}), request(2, [])
    )
    job = Ingest(spark, folder)
    run_with_crash(job, requests.stream())
    assert (job.messages().count(), job.rejected().count()) == (1, 1)


def test_first_deliveries_deduplicates_against_claimed_and_emitted_ids(
    spark, tmp_path, inbox, folder
):
    claims = FileStreamSource(spark, tmp_path, "processed_events").add(
        {"event_id": "claimed", "shard_id": 1}
    )
    inbox.add(
        make_delivery(2, "a", value=2.0),
        make_delivery(1, "a", value=None),
        make_delivery(3, "claimed"),
    )
    run_with_crash(
        FirstDeliveries(spark, folder),
        seed_with_claims(inbox.stream(), claims.stream()),
    )
    inbox.add(make_delivery(4, "a"), make_delivery(5, "claimed"), make_delivery(6, "b"))
    job = FirstDeliveries(spark, folder)
    job.run(seed_with_claims(inbox.stream(), claims.stream()))
    assert collect_tuples(job.events(), "event_id", "seq", "value") == [
        ("a", 1, None),
        ("b", 6, 1.0),
    ]


def test_job_with_lost_checkpoint_fails_without_duplicating_output(
    spark, inbox, folder
):
    FirstDeliveries(spark, folder).run(inbox.add(make_delivery(1, "a")).stream())
    restored_dir = shutil.copytree(
        folder, f"{folder}-restored", ignore=shutil.ignore_patterns("progress")
    )
    job = FirstDeliveries(spark, restored_dir)
    with pytest.raises(StreamingQueryException, match="was lost"):
        job.run(inbox.stream())
    assert job.events().count() == 1


def test_retention_expires_ids_and_is_not_extended_by_duplicates(spark, inbox, folder):
    job = RetentionDedupe(spark, folder, timedelta(hours=1))
    run_with_crash(
        job,
        inbox.add(
            make_delivery(1, "a"),
            make_delivery(2, "gone"),
            make_delivery(3, "a", arrived_at=at(60)),
        ).stream(),
    )
    inbox.add(
        make_delivery(4, "a", arrived_at=at(60)),
        make_delivery(5, "a", arrived_at=at(60, microseconds=1)),
    )
    job.run(inbox.stream())
    assert collect_tuples(job.emitted(), "seq", "claim_no") == [(1, 1), (2, 1), (5, 2)]
    assert collect_tuples(job.held_ids()) == [("a",)]


def test_minute_rollup_is_appended_once_when_window_closes(spark, inbox, folder):
    job = ClosedMinutes(spark, folder, timedelta(minutes=10))
    run_with_crash(
        job,
        inbox.add(
            make_delivery(1, "a"), make_delivery(2, "ahead", occurred_at=at(days=999))
        ).stream(),
    )
    assert job.rollups().isEmpty()

    inbox.add(
        make_delivery(3, "b", arrived_at=at(11, microseconds=-1)),
        make_delivery(4, "a", arrived_at=at(11)),
    )
    inbox.add(
        make_delivery(5, "late", arrived_at=at(11)),
        make_delivery(6, "late", occurred_at=at(5), arrived_at=at(30)),
    )
    job.run(inbox.stream())
    assert collect_tuples(job.rollups()) == [(bucket(0), "view", 2, 2.0)]
    assert job.latest().added(CLOSED_MINUTES).isEmpty()
    assert collect_tuples(job.late_events(), "seq") == [(5,)]


def test_event_is_counted_once_per_sliding_window(spark, inbox, folder):
    job = SlidingCounts(spark, folder, minutes=2)
    run_with_crash(job, inbox.add(make_delivery(1, "a")).stream())
    job.run(
        inbox.add(
            make_delivery(2, "a", occurred_at=at(50)),
            make_delivery(3, "b", occurred_at=at(1.5)),
        ).stream()
    )
    assert collect_tuples(job.windows(), "window_start", "event_count") == [
        (at(-1), 1),
        (at(0), 2),
        (at(1), 1),
    ]


def test_open_session_survives_restart(spark, inbox, folder):
    job = TenantActivity(spark, folder, timedelta(minutes=15))
    run_with_crash(
        job,
        inbox.add(
            make_delivery(1, "a"),
            make_delivery(2, "b", tenant_id=None, arrived_at=at(15)),
        ).stream(),
    )
    inbox.add(
        make_delivery(3, "a", arrived_at=at(15)),
        make_delivery(4, "a", arrived_at=at(30, microseconds=1)),
    )
    job.run(inbox.stream())
    assert collect_tuples(job.spells()) == [
        ("acme", at(0), at(15), 2, True),
        ("acme", at(30, microseconds=1), at(30, microseconds=1), 1, False),
        ("demo", at(15), at(15), 1, True),
    ]


def test_out_of_order_row_is_counted_and_can_merge_two_sessions(spark, inbox, folder):
    job = TenantActivity(spark, folder, timedelta(minutes=15))
    inbox.add(make_delivery(1, "a"), make_delivery(2, "b", arrived_at=at(30))).add(
        make_delivery(3, "c", arrived_at=at(90))
    )
    job.run(
        inbox.add(
            make_delivery(4, "d", arrived_at=at(15)),
            make_delivery(5, "e", tenant_id="late"),
        ).stream()
    )
    assert collect_tuples(job.spells()) == [
        ("acme", at(0), at(30), 3, True),
        ("acme", at(90), at(90), 1, False),
        ("late", at(0), at(0), 1, True),
    ]


def test_stalled_consumer_group_triggers_alert_while_commit_stream_is_idle(
    spark, tmp_path, folder
):
    key_fields = {"consumer_group": "g", "topic": "usage.live", "partition_id": 0}
    commits = FileStreamSource(spark, tmp_path, "offset_commits")
    commits.add(
        key_fields | {"commit_id": 1, "committed_at": at(), "committed_offset": 0}
    )
    probes = FileStreamSource(spark, tmp_path, "offset_probes")
    probes.add(
        *(
            key_fields | {"probed_at": at(minute), "end_offset": 1000 * minute}
            for minute in range(61)
        )
    )
    job = LagAlerts(spark, folder, idle_allowance=timedelta(minutes=5))
    job.run(job.signals(probes.stream(), commits.stream()))
    assert collect_tuples(job.alerts(), "lag", "state") == [
        (0, "caught up"),
        (1000, "catching up"),
        (5000, "falling behind"),
    ]
    assert job.unsettled().count() == 1 + 6


def test_overdue_deliveries_are_reported_while_attempt_stream_is_idle(
    spark, tmp_path, inbox, folder
):
    inbox.add(
        *(
            make_delivery(minute, "a", arrived_at=at(minute))
            for minute in (0, 30, 55, 60)
        )
    )
    job = OverdueDeliveries(spark, folder, timedelta(seconds=60))
    job.run(
        job.signals(
            inbox.stream(), FileStreamSource(spark, tmp_path, "batch_attempts").stream()
        )
    )
    assert collect_tuples(job.deliveries(), "seq") == [(0,), (30,)] and collect_tuples(
        job.unsettled(), "seq"
    ) == [(55,), (60,)]


def test_rows_ahead_of_lagging_stream_are_buffered_once_and_evicted_when_finalized(
    spark, tmp_path, inbox, folder
):
    attempts = FileStreamSource(spark, tmp_path, "batch_attempts")
    for index, minute in enumerate([0, 1, 150]):
        inbox.add(make_delivery(index, "a", arrived_at=at(100 * (index + 1))))
        attempts.add(
            {
                "attempt_id": index,
                "batch_id": 1,
                "started_at": at(minute),
                "outcome": "ok",
            }
        )
    job = OverdueDeliveries(spark, folder, timedelta(seconds=60), idle_allowance=None)
    job.run(job.signals(inbox.stream(), attempts.stream()))
    assert collect_tuples(job.deliveries(), "seq") == [(0,)]
    assert [part.version for part in job.latest().parts_of(job.ahead)] == [2, 3]
    job.finish()
    assert (
        job.deliveries().count() == 3
        and job.unsettled().isEmpty()
        and not job.latest().parts_of(job.ahead)
    )


def test_lag_alerts_wait_for_all_rows_with_same_timestamp(spark, tmp_path, folder):
    key_fields = {"consumer_group": "g", "topic": "usage.live", "partition_id": 0}

    def make_probe(minute, end_offset):
        return key_fields | {"probed_at": at(minute), "end_offset": end_offset}

    def make_commit(commit_id, minute, offset):
        return key_fields | {
            "commit_id": commit_id,
            "committed_at": at(minute),
            "committed_offset": offset,
        }

    probes = FileStreamSource(spark, tmp_path, "offset_probes").add(
        make_probe(0, 9), make_probe(1, 10), make_probe(2, None), make_probe(3, 11)
    )
    commits = FileStreamSource(spark, tmp_path, "offset_commits").add(
        make_commit(1, 1, 10), make_commit(2, 3, 10)
    )
    job = LagAlerts(spark, folder)
    run_with_crash(job, job.signals(probes.stream(), commits.stream()))
    assert collect_tuples(job.alerts(), "probed_at", "state", "previous_state") == [
        (at(1), "caught up", None)
    ]

    probes.add(make_probe(3, 5020), make_probe(4, 9000))
    commits.add(make_commit(3, 3, 20))
    job.run(job.signals(probes.stream(), commits.stream()))
    job.finish()
    alerts = collect_tuples(job.alerts(), "probed_at", "lag", "state")
    assert alerts == [(at(1), 0, "caught up"), (at(3), 5000, "falling behind")]


def test_overdue_delivery_is_reported_once_and_only_after_deadline(
    spark, tmp_path, inbox, folder
):
    def make_attempt(attempt_id, batch_id, seconds, outcome):
        return {
            "attempt_id": attempt_id,
            "batch_id": batch_id,
            "started_at": at(seconds=seconds),
            "outcome": outcome,
        }

    attempts = FileStreamSource(spark, tmp_path, "batch_attempts")
    attempts.add(
        make_attempt(1, 1, 0, "failed_after_commit"),
        make_attempt(2, 1, 61, "ok"),
        make_attempt(3, 2, 90, "failed_before_commit"),
    )
    arrival_times = {1: at(), 2: at(seconds=30), 3: at(seconds=95)}
    inbox.add(
        *(
            make_delivery(batch_id, "a", batch_id=batch_id, arrived_at=arrived_at)
            for batch_id, arrived_at in arrival_times.items()
        )
    )
    job = OverdueDeliveries(spark, folder, timedelta(seconds=60))
    run_with_crash(job, job.signals(inbox.stream(), attempts.stream()))
    assert collect_tuples(job.deliveries(), "seq", "failed_attempts") == [(1, 1)]

    job.run(
        job.signals(inbox.stream(), attempts.add(make_attempt(4, 2, 90, "ok")).stream())
    )
    job.finish()
    assert collect_tuples(job.deliveries(), "seq", "failed_attempts") == [
        (1, 1),
        (3, 0),
    ]
