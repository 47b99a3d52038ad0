from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from minutebook.plans.intake import ingest_to_log
from minutebook.plans.log import publish_events
from minutebook.plans.sql import render_sql
from minutebook.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.rows import (
    deliveries,
    collect_dicts,
    read_rows,
    request,
    collect_tuples,
    write_tables,
)

PUBLISHED_FIELDS = f"""
    SELECT request_id, event_index, sent_id, coalesce(sent_tenant, 'demo') AS tenant_id, event_type,
           coalesce(sent_value, 1) AS "value",
           coalesce(sent_time, strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS occurred_at
    FROM ({render_sql("accepted_events")})
"""


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_ingest_publishes_accepted_events_with_defaults(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = ingest_to_log(spark, data_dir)
    assert_matches_sql(
        published_df.drop("event_id", "log_partition"), data_dir, PUBLISHED_FIELDS
    )

    rows = collect_dicts(published_df)
    id_counts = Counter(row["event_id"] for row in rows)
    assert all(
        row["event_id"] == row["sent_id"] for row in rows if row["sent_id"] is not None
    )
    assert all(
        id_counts[row["event_id"]] == 1 for row in rows if row["sent_id"] is None
    )
    assert len({(row["event_id"], row["log_partition"]) for row in rows}) == len(
        id_counts
    )
    assert {row["log_partition"] for row in rows} <= {0, 1, 2}


def test_ingest_is_idempotent_and_generates_deterministic_ids(spark, tmp_path):
    requests_without_ids = [request(1, [{"type": "a"}] * 2), request(2, {"type": "a"})]
    data_dir = write_tables(tmp_path / "in", ingest_requests=requests_without_ids)
    first_run = collect_tuples(
        ingest_to_log(spark, data_dir, output=str(tmp_path / "log"))
    )
    assert len(first_run) == 3
    assert (
        collect_tuples(ingest_to_log(spark, data_dir, output=str(tmp_path / "log")))
        == first_run
    )
    assert (
        collect_tuples(
            ingest_to_log(spark, data_dir, output=str(tmp_path / "other log"))
        )
        == first_run
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_events_round_trip_without_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_events = sorted(
        read_rows(data_dir, "event_deliveries"), key=lambda row: row["seq"]
    )
    offsets_by_partition = defaultdict(list)
    partition_by_key = {}
    for event, row in zip(
        source_events,
        collect_dicts(publish_events(spark, data_dir).orderBy("seq")),
        strict=True,
    ):
        occurred_at = event["occurred_at"].replace(
            microsecond=event["occurred_at"].microsecond // 1000 * 1000
        )
        expected_values = [
            event["event_id"],
            event["tenant_id"],
            event["event_type"],
            event["value"],
        ]
        assert [
            row[name] for name in ("msg_key", "tenant_id", "event_type", "value")
        ] == expected_values
        assert row["occurred_at"] == occurred_at
        iso_timestamp = occurred_at.isoformat(timespec="milliseconds").replace(
            "+00:00", "Z"
        )
        payload_keys = ["eventId", "tenantId", "type", "value", "occurredAt"]
        assert json.loads(row["payload"]) == dict(
            zip(payload_keys, [*expected_values, iso_timestamp])
        )
        assert (
            partition_by_key.setdefault(row["msg_key"], row["log_partition"])
            == row["log_partition"]
        )
        offsets_by_partition[row["log_partition"]].append(row["log_offset"])
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        list(partition_by_key.values()).count(partition) >= len(partition_by_key) / 4
        for partition in range(3)
    )
