from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minutebook.operators import dashboard, metrics
from minutebook.operators.rollups import fold
from minutebook.plans import maintenance
from minutebook.sources import store as store_module
from minutebook.sources.store import CLAIMS, ROLLUP_DELTAS, ROLLUPS, ApplyResult, Store
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    bucket,
    deliveries,
    make_delivery,
    frame,
    read_rows,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def totals(store: Store) -> tuple:
    return tuple(dashboard.totals(store.rollups()).first())


def test_events_are_bucketed_by_event_time_minute(spark, store):
    rows = [
        make_delivery(
            1, "1", event_type="a", value=2.0, occurred_at=at(15, seconds=10)
        ),
        make_delivery(
            2,
            "2",
            event_type="a",
            value=3.0,
            occurred_at=at(15, seconds=59.999),
            arrived_at=at(9 * MINUTES_PER_DAY),
        ),
        make_delivery(3, "3", event_type="a", value=5.0, occurred_at=at(16)),
        make_delivery(
            4, "4", event_type="b", value=None, occurred_at=at(15, seconds=20)
        ),
    ]
    assert store.apply(deliveries(spark, *rows)) == ApplyResult(
        inserted=4, duplicates=0
    )
    assert collect_tuples(store.rollups()) == [
        (bucket(15), "a", 2, 5.0),
        (bucket(15), "b", 1, 0.0),
        (bucket(16), "a", 1, 5.0),
    ]


def test_deduplication_keeps_first_delivery_within_and_across_batches_and_tenants(
    spark, store
):
    duplicates = [
        make_delivery(3, "a", value=30.0),
        make_delivery(1, "a", value=10.0),
        make_delivery(2, "a", value=20.0),
    ]
    assert store.apply(deliveries(spark, *duplicates)) == ApplyResult(1, 2)
    assert store.apply(
        deliveries(spark, make_delivery(4, "a", tenant_id="other"))
    ) == ApplyResult(0, 1)
    assert store.apply(deliveries(spark)) == ApplyResult(0, 0)
    assert totals(store) == (1, 10.0, 1)
    assert collect_tuples(store.batch_audit().drop("duration_s")) == [
        (1, 3, 1, 2),
        (2, 1, 0, 1),
        (3, 0, 0, 0),
    ]
    histogram_df = metrics.build_cumulative_histogram(
        store.batch_audit(), "batch_apply", ["0", "+Inf"]
    )
    assert collect_tuples(histogram_df, "cumulative_count") == [(0,), (3,)]


def test_failed_batch_commits_nothing_and_can_be_retried(spark, store, monkeypatch):
    store.apply(deliveries(spark, make_delivery(1, "a")))
    batch_df = deliveries(spark, make_delivery(2, "b"), make_delivery(3, "c"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            store_module,
            "fold",
            lambda claims_df: fold(claims_df).filter(
                F.raise_error("disk full").isNull()
            ),
        )
        store.apply(batch_df)
    assert totals(store) == (1, 1.0, 1) and store.claims().count() == 1
    assert store.apply(batch_df) == ApplyResult(2, 0)


@pytest.mark.parametrize("broadcast_up_to", [2, 3])
def test_apply_result_is_same_with_and_without_broadcast(
    spark, store, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(store_module, "MIN_CLAIMS_FOR_BROADCAST", 1)
    monkeypatch.setattr(store_module, "MAX_BROADCAST_EVENTS", broadcast_up_to)
    store.apply(deliveries(spark, make_delivery(1, "a"), make_delivery(2, "b")))
    assert store.apply(
        deliveries(
            spark, make_delivery(3, "b"), make_delivery(4, "b"), make_delivery(5, "c")
        )
    ) == ApplyResult(1, 2)


def test_reset_clears_claims_and_rollups(spark, store):
    batch_df = deliveries(spark, make_delivery(1, "a"))
    store.apply(batch_df)
    store.reset()
    assert totals(store) == (0, 0.0, 0) and store.latest().counters == {}
    assert store.apply(batch_df) == ApplyResult(1, 0)


def test_compaction_and_repair_rewrite_only_affected_day_partitions(spark, store):
    store.apply(
        deliveries(
            spark,
            make_delivery(1, "a"),
            make_delivery(2, "b", occurred_at=at(MINUTES_PER_DAY)),
        )
    )
    store.compact()
    first_day_partition = store.latest().parts_of(ROLLUPS)[0]
    store.apply(
        deliveries(
            spark,
            make_delivery(3, "c", occurred_at=at(MINUTES_PER_DAY)),
            make_delivery(4, "d", occurred_at=at(MINUTES_PER_DAY + 5)),
        )
    )
    store.compact()
    state = store.latest()
    assert (
        len(state.parts_of(CLAIMS)),
        state.parts_of(ROLLUP_DELTAS),
        state.counters["claims"],
    ) == (1, [], 4)
    assert collect_tuples(store.rollups(since=at(1))) == [
        (bucket(MINUTES_PER_DAY), "view", 2, 2.0),
        (bucket(MINUTES_PER_DAY + 5), "view", 1, 1.0),
    ]

    correction_df = fold(
        deliveries(
            spark,
            make_delivery(5, "e", occurred_at=at(MINUTES_PER_DAY + 1)),
            make_delivery(6, "outside"),
        )
    )
    store.replace_range(at(MINUTES_PER_DAY), at(MINUTES_PER_DAY + 5), correction_df)
    assert collect_tuples(store.rollups(), "bucket", "event_count") == [
        (bucket(minute), 1) for minute in (0, MINUTES_PER_DAY + 1, MINUTES_PER_DAY + 5)
    ]
    assert first_day_partition in store.latest().parts_of(ROLLUPS)
    assert store.latest().parts_of(CLAIMS) == state.parts_of(CLAIMS)


def test_expired_event_id_is_counted_again(spark, store):
    claim_times = {"old": at(-1), "new": at(), "undated": None}
    store.load(
        frame(
            spark,
            "processed_events",
            (
                {"event_id": event_id, "claimed_at": claim_times[event_id]}
                for event_id in claim_times
            ),
        )
    )
    store.expire_claims(at())
    batch_df = deliveries(
        spark,
        make_delivery(1, "old"),
        make_delivery(2, "new"),
        make_delivery(3, "undated"),
    )
    assert store.apply(batch_df) == ApplyResult(1, 2)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.backfill_events_table,
        maintenance.recompute_rollup_range,
        maintenance.merge_rollups,
    ],
)
def test_maintenance_job_is_idempotent(spark, awkward_dir, store, job):
    first_run = collect_tuples(job(spark, awkward_dir, output=store.root.path))
    assert_same_rows(
        collect_tuples(job(spark, awkward_dir, output=store.root.path)), first_run
    )


def test_reapplying_same_deliveries_inserts_nothing(spark, awkward_dir, store):
    first_run = collect_tuples(
        maintenance.apply_batches_to_store(spark, awkward_dir, output=store.root.path)
    )
    second_run = collect_tuples(
        maintenance.apply_batches_to_store(spark, awkward_dir, output=store.root.path)
    )
    assert_same_rows(second_run, [(*row[:-1], 0) for row in first_run])
    assert maintenance.claim_new_events(
        spark, awkward_dir, output=store.root.path
    ).isEmpty()
    all_event_ids = {
        row["event_id"]
        for table in ("processed_events", "event_deliveries")
        for row in read_rows(awkward_dir, table)
    }
    assert collect_tuples(store.claims(), "event_id") == [
        (event_id,) for event_id in sorted(all_event_ids)
    ]


def test_expire_claims_is_idempotent(spark, awkward_dir, store):
    first_run, second_run = (
        collect_tuples(
            maintenance.expire_claims(spark, awkward_dir, output=store.root.path),
            "shard_id",
            "kept",
            "expired",
        )
        for _ in range(2)
    )
    assert all(expired_count for _, _, expired_count in first_run)
    assert second_run == [
        (shard_id, retained_count, 0) for shard_id, retained_count, _ in first_run
    ]


def test_backfill_stores_rejected_rows_and_partitions_rollups_by_day(
    spark, awkward_dir, store
):
    backfilled_df = maintenance.backfill_events_table(
        spark, awkward_dir, output=store.root.path
    )
    days = {
        bucket_key[:10] for (bucket_key,) in collect_tuples(backfilled_df, "bucket")
    }
    assert {part.value for part in store.latest().parts_of(ROLLUPS)} == days
    reasons = {
        reason
        for (reason,) in collect_tuples(store.read(maintenance.REJECTED_ROWS), "reason")
    }
    assert reasons == {"bad_time", "bad_type", "bad_value"}
