"""Report tests on small datasets with hand-computed results, covering ties, nulls and boundary values.

The malformed payloads and error messages are synthetic.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

import pytest

from minutebook.plans import counting, intake, learning, log, monitoring, timelines
from tests.rows import (
    at,
    bucket,
    make_delivery,
    message,
    payload,
    request,
    collect_tuples,
    write_tables,
)

SECOND_US = 1_000_000
LIVE_TOPIC = "usage.live"


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_job(
        job: Callable, tables: dict[str, list[dict]], **options: object
    ) -> list[tuple]:
        return collect_tuples(
            job(spark, write_tables(tmp_path / job.__name__, **tables), **options)
        )

    return run_job


def make_offset_probe(partition: int, minute: int, end_offset: int | None) -> dict:
    return {
        "topic": LIVE_TOPIC,
        "partition_id": partition,
        "probed_at": at(minute),
        "end_offset": end_offset,
    }


def commit(
    commit_id: int,
    minute: int,
    offset: int,
    partition: int = 0,
    group: str = "g",
    topic: str = LIVE_TOPIC,
) -> dict:
    key_fields = {"consumer_group": group, "topic": topic, "partition_id": partition}
    return key_fields | {
        "commit_id": commit_id,
        "committed_at": at(minute),
        "committed_offset": offset,
    }


def attempt(
    attempt_id: int, batch_id: int, second: int, outcome: str = "ok", **fields: object
) -> dict:
    return dict(
        attempt_id=attempt_id,
        batch_id=batch_id,
        started_at=at(seconds=second),
        outcome=outcome,
        **fields,
    )


def make_claim(event_id: str, shard_id: int = 0) -> dict:
    return {"event_id": event_id, "shard_id": shard_id}


def make_rollup(
    shard_id: int, minute: int, event_count: int, event_type: str = "view"
) -> dict:
    return dict(
        shard_id=shard_id,
        bucket=bucket(minute),
        event_type=event_type,
        event_count=event_count,
        total=1.0,
    )


def test_lag_uses_latest_commit_and_latest_successful_probe(run):
    tables = {
        "offset_probes": [
            make_offset_probe(0, 1, 90),
            make_offset_probe(0, 1, 100),
            make_offset_probe(0, 2, None),
            make_offset_probe(1, 0, 7),
            make_offset_probe(2, 0, 4933),
        ],
        "offset_commits": [
            *(
                commit(9, 0, 95),
                commit(1, 1, 80),
                commit(2, 1, 40),
                commit(3, 1, -1, partition=1),
            ),
            *(
                commit(4, 1, 101, group="ahead"),
                commit(5, 1, 3, group="ahead", topic="unpolled"),
            ),
        ],
    }
    assert [(row[0], *row[2:]) for row in run(monitoring.consumer_lag, tables)] == [
        ("ahead", 0, 100, 101, 0),
        ("ahead", 1, 7, None, 7),
        ("ahead", 2, 4933, None, 4933),
        ("g", 0, 100, 40, 60),
        ("g", 1, 7, -1, 7),
        ("g", 2, 4933, None, 4933),
    ]
    assert run(monitoring.consumer_lag_state, tables) == [
        ("ahead", "unpolled", 0, 0, "caught up"),
        ("ahead", LIVE_TOPIC, 3, 4940, "catching up"),
        ("g", LIVE_TOPIC, 3, 5000, "falling behind"),
    ]


def test_lag_history_forward_fills_end_offset_on_failed_probe(run):
    probes = [
        make_offset_probe(0, 0, None),
        make_offset_probe(0, 1, 10),
        make_offset_probe(0, 2, 20),
        make_offset_probe(0, 3, None),
    ]
    commits = [commit(1, 2, 5), commit(2, 3, 25)]
    actual = run(
        monitoring.lag_history, {"offset_probes": probes, "offset_commits": commits}
    )
    assert [row[3:] for row in actual] == [
        (at(1), 10, None, 10),
        (at(2), 20, 5, 15),
        (at(3), 20, 25, 0),
    ]


def test_rewind_ends_when_previous_offset_is_reached(run):
    commits = [
        commit(minute, minute, offset)
        for minute, offset in enumerate([50, -1, 20, 49, 50, 50, 10])
    ]
    actual = run(monitoring.offset_rewinds, {"offset_commits": commits})
    assert [(row[0], *row[5:]) for row in actual] == [
        (2, 50, 30, at(4)),
        (6, 50, 40, None),
    ]


def test_backlog_starts_at_committed_offset_and_deduplicates_messages(run):
    messages = [message(4, "x"), message(5, "é"), message(5, "é"), message(9, None)]
    commits = [
        commit(1, 0, 5),
        commit(2, 0, 10, group="done"),
        commit(3, 0, 99, partition=1, group="new"),
    ]
    actual = run(
        monitoring.pending_backlog,
        {"log_messages": messages, "offset_commits": commits},
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        ("done", 0, 0, None, None),
        ("g", 2, 2, at(seconds=5), 4 * SECOND_US),
        ("new", 3, 3, at(seconds=4), 5 * SECOND_US),
    ]


def test_interleaved_batches_skip_already_claimed_ids(run):
    delivery_specs = [
        (1, "a", 2),
        (2, "a", 1),
        (3, "b", 1),
        (4, "b", 1),
        (5, "old", 2),
        (6, "old", 2),
        (7, "A", 2),
    ]
    tables = {
        "event_deliveries": [
            make_delivery(seq, event_id, batch_id=batch_id)
            for seq, event_id, batch_id in delivery_specs
        ],
        "processed_events": [make_claim("old", 3)],
    }
    assert run(counting.batch_apply_results, tables) == [
        (1, 3, 1, 2, 1, 1),
        (2, 4, 2, 2, 1, 1),
    ]
    assert run(counting.already_claimed_deliveries, tables) == [
        (5, 2, "old", 3, None),
        (6, 2, "old", 3, None),
    ]


def test_metrics_count_deliveries_once_per_committed_attempt(run):
    tables = {
        "ingest_requests": [
            request(1, [{"type": "a"}] * 3),
            request(2, [{"type": "a"}, {}]),
            request(3, None),
        ],
        "event_deliveries": [
            make_delivery(1, "a"),
            make_delivery(2, "a"),
            make_delivery(3, "b"),
            make_delivery(4, "c", batch_id=2),
        ],
        "batch_attempts": [
            attempt(1, 1, 2, "failed_after_commit", error_text="lost reply"),
            attempt(2, 1, 7),
            attempt(3, 2, 9, "failed_before_commit"),
        ],
        "offset_probes": [make_offset_probe(0, 0, 12)],
        "offset_commits": [commit(1, 0, 5, group="rollup-main"), commit(2, 0, 12)],
    }
    assert dict(run(monitoring.metrics_counters, tables)) == {
        "events_ingested": 3,
        "events_processed": 2,
        "events_duplicate": 4,
        "batch_failures": 2,
        "consumer_lag": 7,
    }
    assert run(monitoring.batch_retry_report, tables) == [
        (1, 2, 1, 2, 3, at(seconds=2), 5 * SECOND_US, "lost reply"),
        (2, 1, 1, 0, 1, at(seconds=9), None, None),
    ]
    assert run(monitoring.counting_latency, tables) == [
        (at(), 3, 1, *[2 * SECOND_US] * 3)
    ]


def test_batch_cost_model_ignores_failed_and_untimed_attempts(run):
    deliveries = [
        make_delivery(seq, "a", batch_id=batch_id)
        for seq, batch_id in enumerate([1, 2, 2, 2])
    ]
    attempts = [
        attempt(1, 1, 0, duration_s=0.75),
        attempt(2, 2, 0, duration_s=1.25),
        attempt(3, 2, 0),
    ]
    attempts.append(attempt(4, 2, 0, "failed_before_commit", duration_s=30.0))
    [linear_fit] = run(
        learning.batch_cost_model,
        {"event_deliveries": deliveries, "batch_attempts": attempts},
    )
    assert linear_fit == pytest.approx((2, 0.5, 0.25, 1.0))


def test_reports_handle_conflicting_and_cross_tenant_duplicates(run):
    deliveries = [
        make_delivery(1, "a"),
        make_delivery(2, "a"),
        make_delivery(3, "a", tenant_id=None, value=None),
    ]
    deliveries += [
        make_delivery(4, "b", tenant_id=None, event_type="buy"),
        make_delivery(5, "c", tenant_id="demo", value=None),
    ]
    tables = {"event_deliveries": deliveries}
    assert run(counting.conflicting_repeats, tables) == [
        ("a", 1, 3, 2, 1, ["tenant_id", "value"])
    ]
    assert run(counting.tenant_duplicate_report, tables) == [
        ("acme", 2, 1, 1, 0, 0.5),
        ("demo", 3, 2, 0, 1, 1 / 3),
    ]
    assert run(counting.tenant_daily_usage, tables) == [
        ("acme", date(2026, 3, 2), 1, 1.0, 1, 1, 1, "view"),
        ("demo", date(2026, 3, 2), 2, 1.0, 2, 1, 2, "buy"),
    ]


def test_rollups_as_of_cutoff_is_inclusive(run):
    deliveries = [
        make_delivery(1, "a", arrived_at=at(5)),
        make_delivery(2, "b", arrived_at=at(5, microseconds=1)),
    ]
    deliveries += [
        make_delivery(3, "b"),
        make_delivery(4, "c", occurred_at=at(1), arrived_at=at(6)),
    ]
    assert run(
        counting.rollups_as_of, {"event_deliveries": deliveries}, as_of=at(5)
    ) == [(bucket(0), "view", 1, 1.0, 2)]


def test_intake_reports_rejections_unknown_keys_and_suspected_retries(run):
    misspelled_body = '{"type": "a", "eventID": null, "eventID": {"nested": 1}}'
    requests = [
        request(1, misspelled_body),
        request(301, misspelled_body),
        request(602, misspelled_body),
    ]
    requests += [
        request(2, [{"type": "a", "unseen": 1}, {}, 7], producer="sdk"),
        request(3, "{", producer="sdk"),
    ]
    tables = {"ingest_requests": requests}
    assert run(intake.rejections_by_producer, tables) == [
        (date(2026, 3, 2), "sdk", 2, 2, 1.0, 2, 1),
        (date(2026, 3, 2), "unknown", 3, 0, 0.0, 0, 0),
    ]
    assert run(intake.unknown_key_profile, tables) == [
        ("eventID", 3, 3, 3, at(seconds=1), at(seconds=602))
    ]
    assert run(intake.idless_retry_suspects, tables) == [(301, 1, 300 * SECOND_US, 1)]


def test_partition_health_reports_offset_gaps_duplicates_and_skew(run):
    messages = [message(offset, "é") for offset in (3, 3, 5, 9)] + [
        message(0, None, partition_id=1)
    ]
    assert run(log.log_partition_health, {"log_messages": messages}) == [
        (LIVE_TOPIC, 0, 3, 9, 3, 1, 2, 4, 3, 6, 1.5),
        (LIVE_TOPIC, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0.5),
    ]


def test_poison_message_blocks_batch_and_loses_only_ids_without_valid_copy(run):
    payloads = [
        payload("a"),
        None,
        payload("b"),
        payload("a", value="1"),
        payload("lost", value="1"),
        payload("c"),
    ]
    messages = [
        message(offset, raw_payload, msg_key=key)
        for offset, (raw_payload, key) in enumerate(zip(payloads, "aabaaC"))
    ]
    tables = {
        "log_messages": [
            *messages,
            message(0, payload("b"), msg_key="b", partition_id=1),
        ]
    }
    assert run(log.log_poison_stall, tables, batch_size=2) == [
        (LIVE_TOPIC, 0, 2, 3, 2, 1, 2),
        (LIVE_TOPIC, 1, 0, None, None, 1, 0),
    ]
    assert run(log.log_poison_losses, tables) == [("bad_value", 2, 0, 1, 1)]
    assert run(log.log_key_placement_audit, tables) == [
        (LIVE_TOPIC, "b", 2, 2, 0),
        (LIVE_TOPIC, "c", 1, 1, 1),
    ]


def test_time_series_reports_handle_gaps_and_late_events(run):
    minutes_by_event_id = {"a": (0, 0), "b": (0, 1), "c": (0, 2), "d": (2, 2)}
    deliveries = [
        make_delivery(
            seq, event_id, occurred_at=at(event_minute), arrived_at=at(arrival_minute)
        )
        for seq, (event_id, (event_minute, arrival_minute)) in enumerate(
            minutes_by_event_id.items()
        )
    ]
    tables = {
        "event_deliveries": [
            *deliveries,
            make_delivery(8, "e", event_type="buy", value=None),
            make_delivery(9, "d"),
        ]
    }
    assert [row[2:] for row in run(timelines.gap_filled_series, tables, types=1)] == [
        (3, 3.0),
        (0, 1.5),
        (1, 4 / 3),
    ]
    assert run(timelines.running_totals, tables) == [
        ("buy", at(0), 1, 1, 0.0, 4),
        ("view", at(0), 3, 3, 3.0, 4),
        ("view", at(2), 1, 4, 4.0, 5),
    ]
    assert run(timelines.late_bucket_revisions, tables) == [
        (at(0), "view", at(1), 1, 1, 1.0, 1, 2),
        (at(0), "view", at(2), 2, 1, 1.0, 2, 3),
    ]


def test_hourly_top_types_breaks_ties_by_name_and_compares_only_to_preceding_hour(run):
    indexed_events = enumerate([(0, "b"), (0, "a"), (1, "b"), (3, "b")])
    deliveries = [
        make_delivery(seq, str(seq), event_type=event_type, occurred_at=at(60 * hour))
        for seq, (hour, event_type) in indexed_events
    ]
    assert run(
        timelines.hourly_top_types, {"event_deliveries": deliveries}, limit=1
    ) == [
        (at(0), "a", 1, 1, 0.5, None, 0),
        (at(60), "b", 1, 1, 1.0, 2, 1),
        (at(180), "b", 1, 1, 1.0, None, 0),
    ]


def test_spike_must_exceed_five_deviations_in_completed_window(run):
    events = (
        [("first", 0)]
        + [("five", 120)] * 5
        + [("six", 120)] * 6
        + [("unfinished", 130)] * 9
    )
    deliveries = [
        make_delivery(
            seq,
            str(seq),
            event_type=event_type,
            occurred_at=at(minute),
            arrived_at=at(minute),
        )
        for seq, (event_type, minute) in enumerate(events)
    ]
    assert run(timelines.count_spikes, {"event_deliveries": deliveries}) == [
        ("six", at(120), 6, 0.0, 0.0, "spike")
    ]


def test_lateness_percentiles_keep_microsecond_precision_for_far_future_events(run):
    clock_skew = timedelta(days=7000 * 365)
    deliveries = [
        make_delivery(seq, str(seq), occurred_at=at(microseconds=seq) + clock_skew)
        for seq in range(40)
    ]
    max_lateness_us = -(clock_skew // timedelta(microseconds=1))
    actual = run(timelines.lateness_percentiles, {"event_deliveries": deliveries})
    assert actual == [
        (
            "acme",
            40,
            40,
            max_lateness_us - 20,
            max_lateness_us - 2,
            max_lateness_us,
            max_lateness_us,
        )
    ]


def test_allowed_lateness_is_exclusive_and_retention_is_inclusive(run):
    deliveries = [
        make_delivery(1, "a", occurred_at=at(days=999), arrived_at=at(2)),
        make_delivery(2, "b", arrived_at=at(11)),
    ]
    tables = {
        "event_deliveries": [*deliveries, make_delivery(3, "a", arrived_at=at(12))]
    }
    assert run(timelines.lateness_allowance_loss, tables)[:3] == [
        (0, 1, 0.5, 1),
        (1, 1, 0.5, 1),
        (5, 0, 0.0, 0),
    ]
    assert run(timelines.retention_window_risk, tables)[:2] == [
        (1, 1, 1, 1),
        (10, 0, 0, 2),
    ]
