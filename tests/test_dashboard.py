from __future__ import annotations

import json

import pytest

from minutebook.operators import dashboard
from minutebook.plans.serving import dashboard_snapshot
from tests.rows import at, bucket, frame, collect_tuples


def rollups(spark, *rows: tuple[int, str, int]):
    records = [
        {
            "bucket": bucket(minute),
            "event_type": event_type,
            "event_count": count,
            "total": 1.0,
        }
        for minute, event_type, count in rows
    ]
    return frame(spark, "stored_rollups", records)


def test_timeseries_is_sorted_and_excludes_partial_first_minute(spark):
    rollups_df = rollups(spark, (90, "a", 1), (1, "b", 1), (0, "a", 1), (1, "a", 1))

    def get_timeseries_keys(now):
        return [
            (row.bucket, row.event_type)
            for row in dashboard.timeseries(rollups_df, now).collect()
        ]

    later_keys = [(bucket(1), "a"), (bucket(1), "b"), (bucket(90), "a")]
    assert get_timeseries_keys(at(60)) == [(bucket(0), "a"), *later_keys]
    assert get_timeseries_keys(at(60, microseconds=1)) == later_keys


def test_top_types_break_ties_by_name(spark):
    rollups_df = rollups(spark, (0, "b", 2), (0, "c", 3), (1, "c", 1), (0, "a", 2))
    assert dashboard.get_top_types(rollups_df, 2).collect() == [
        (1, "c", 4, 2.0, 100.0),
        (2, "a", 2, 1.0, 50.0),
    ]
    assert dashboard.get_top_types(rollups_df, 0).isEmpty()


def test_single_minute_is_both_current_and_completed(spark):
    rollups_df = rollups(spark, (5, "a", 2), (5, "b", 3), (-60, "a", 9))
    assert collect_tuples(dashboard.trend(rollups_df, at(20))) == [
        (bucket(5), 5, True, True)
    ]
    assert collect_tuples(dashboard.recent_minutes(rollups_df, at(20))) == [
        (1, bucket(5), 5)
    ]
    assert collect_tuples(dashboard.tiles(rollups_df, at(20))) == [
        (14, 3.0, 3, "a", bucket(5), 5, 5, 5)
    ]


def test_rejects_invalid_limits_and_naive_datetimes(spark):
    rollups_df = rollups(spark)
    with pytest.raises(ValueError, match="limit"):
        dashboard.get_top_types(rollups_df, -1)
    with pytest.raises(ValueError, match="minutes"):
        dashboard.timeseries(rollups_df, at(), float("nan"))
    with pytest.raises(ValueError, match="time zone"):
        dashboard.timeseries(rollups_df, at().replace(tzinfo=None))


def test_snapshot_is_written_as_single_json_document(spark, empty_dir, tmp_path):
    dashboard_snapshot(spark, empty_dir, output=str(tmp_path / "snapshot"))
    [snapshot_file] = (tmp_path / "snapshot").rglob("part-*.json")
    expected = {
        "totals": {"events": 0, "value": 0, "buckets": 0},
        "lag": 0,
        "top": [],
        "buckets": [],
    }
    assert json.loads(snapshot_file.read_text()) == expected
