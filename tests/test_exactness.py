from __future__ import annotations

import math
from functools import partial

import pytest
from minutebook.operators.rollups import fold
from minutebook.sources.location import Location
from minutebook.sources.store import Store
from minutebook.sources.tables import read_table
from minutebook.streaming import exactness
from minutebook.streaming.exactness import FlakyHandler
from minutebook.streaming.group import Consumer, drain_as_group, split_into_shards
from tests.rows import at, deliveries, make_delivery, collect_tuples, write_tables


@pytest.fixture
def three_events_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        event_deliveries=[make_delivery(seq, f"e{seq}") for seq in range(3)],
    )


def test_large_scenario_is_cleaned_up_before_next_starts_unless_path_is_given(
    spark, tmp_path, monkeypatch
):
    scenario_dirs = []
    existing_dir_counts = []
    original_run_scenario = exactness._run_scenario

    def spy_run_scenario(scenario, expected, path):
        scenario_dirs.append(Location(spark, path))
        outcome = original_run_scenario(scenario, expected, path)
        existing_dir_counts.append(
            sum(scenario_dir.exists() for scenario_dir in scenario_dirs)
        )
        return outcome

    monkeypatch.setattr(exactness, "MAX_EVENTS_SIDE_BY_SIDE", 1)
    monkeypatch.setattr(exactness, "_run_scenario", spy_run_scenario)
    events_df = deliveries(spark, make_delivery(1, "a"))
    outcomes_df = exactness.run_scenarios(events_df, scenarios=exactness.SCENARIOS[:2])
    assert existing_dir_counts == [1, 1] and not any(
        scenario_dir.exists() for scenario_dir in scenario_dirs
    )
    assert collect_tuples(outcomes_df, "scenario", "published", "passed") == [
        ("clean", 1, True),
        ("redelivered", 3, True),
    ]
    assert all(
        spark.conf.get(name, None) is None for name in exactness.SCENARIO_DEFAULTS
    )

    exactness.run_scenarios(events_df, str(tmp_path), exactness.SCENARIOS[:1])
    assert collect_tuples(
        Store(spark, str(tmp_path / "clean" / "store")).claims(), "event_id"
    ) == [("a",)]


def test_consumer_group_raises_when_all_consumers_fail(spark, tmp_path):
    feeds = split_into_shards(
        deliveries(spark, make_delivery(1, "a")), 2, str(tmp_path / "log")
    )
    failing_consumer = Consumer("a", partial(FlakyHandler, after_write=False, nth=1))
    with pytest.raises(RuntimeError, match="every consumer has failed"):
        drain_as_group(Store(spark, str(tmp_path / "store")), feeds, [failing_consumer])
