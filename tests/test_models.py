"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from minutebook.models import tenant_anomalies
from minutebook.plans import learning
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    make_delivery,
    collect_dicts,
    first_deliveries,
    read_rows,
    get_tenant_id,
    collect_tuples,
    write_tables,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
JOBS = [
    learning.forecast_hourly_counts,
    learning.predict_settled_counts,
    learning.batch_failure_risk,
    learning.tenant_traffic_clusters,
    learning.tenant_anomaly_scores,
]


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def get_training_cutoff(rows: list[dict]) -> datetime:
    return truncate_to_hour(max(row["arrived_at"] for row in rows)) - DAY


def get_top_event_types(events: list[dict]) -> list[tuple[str, int]]:
    return sorted(
        Counter(row["event_type"] for row in events).items(),
        key=lambda pair: (-pair[1], pair[0]),
    )[:8]


@pytest.fixture(scope="module")
def traffic(large_dir) -> list[dict]:
    return read_rows(large_dir, "event_deliveries")


def test_forecast_outperforms_mean_baseline(spark, large_dir, traffic):
    events = first_deliveries(traffic)
    cutoff = get_training_cutoff(traffic)
    training_hours = (
        cutoff - truncate_to_hour(min(row["arrived_at"] for row in traffic))
    ) / HOUR
    hourly_means = {
        event_type: count / training_hours
        for event_type, count in get_top_event_types(
            [row for row in events if row["arrived_at"] < cutoff]
        )
    }
    actual_counts = Counter(
        (row["event_type"], truncate_to_hour(row["arrived_at"])) for row in events
    )
    forecast_keys = sorted(
        (event_type, cutoff + step * HOUR)
        for event_type in hourly_means
        for step in range(24)
    )

    predictions = collect_tuples(learning.forecast_hourly_counts(spark, large_dir))
    assert [row[:3] for row in predictions] == [
        (*key, actual_counts[key]) for key in forecast_keys
    ]
    absolute_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in predictions
    )
    assert absolute_error <= 0.9 * sum(
        abs(actual - hourly_means[event_type])
        for event_type, _, actual, _ in predictions
    )


def test_predicted_settled_counts_outperform_observed_count_baseline(
    spark, large_dir, traffic
):
    cutoff = get_training_cutoff(traffic)
    observed_counts = Counter()
    settled_counts = Counter()
    for row in first_deliveries(traffic):
        hour = truncate_to_hour(row["occurred_at"])
        observed_counts[hour] += row["arrived_at"] < cutoff
        settled_counts[hour] += row["arrived_at"] < hour + HOUR + DAY
    hours = [cutoff - step * HOUR for step in range(24, 0, -1)]

    predictions = collect_tuples(learning.predict_settled_counts(spark, large_dir))
    assert [row[:3] for row in predictions] == [
        (hour, observed_counts[hour], settled_counts[hour]) for hour in hours
    ]
    assert all(predicted >= observed for _, observed, _, predicted in predictions)
    absolute_error = sum(
        abs(settled - predicted) for _, _, settled, predicted in predictions
    )
    assert absolute_error <= 0.8 * sum(
        settled - observed for _, observed, settled, _ in predictions
    )


@pytest.mark.parametrize(
    ("job", "held_out"), [(JOBS[0], "actual"), (JOBS[1], "settled")]
)
def test_arrivals_after_cutoff_do_not_affect_predictions(
    spark, sample_dir, tmp_path, job, held_out
):
    rows = read_rows(sample_dir, "event_deliveries")
    cutoff = get_training_cutoff(rows)
    overrides = {"event_type": "newcomer", "occurred_at": cutoff - HOUR}
    modified_rows = [
        row | overrides if row["arrived_at"] >= cutoff else row for row in rows
    ]
    modified_dir = write_tables(tmp_path, event_deliveries=modified_rows)
    assert_same_rows(
        collect_tuples(job(spark, modified_dir).drop(held_out)),
        collect_tuples(job(spark, sample_dir).drop(held_out)),
    )


def test_failure_risk_outperforms_failure_rate_baseline(spark, large_dir):
    attempts = read_rows(large_dir, "batch_attempts")
    cutoff = max(row["started_at"] for row in attempts) - DAY
    failure_rate = np.mean(
        [row["outcome"] != "ok" for row in attempts if row["started_at"] < cutoff]
    )
    held_out = sorted(
        (row["attempt_id"], row["outcome"] != "ok")
        for row in attempts
        if row["started_at"] >= cutoff
    )

    predictions = collect_tuples(learning.batch_failure_risk(spark, large_dir))
    assert [row[:2] for row in predictions] == held_out
    assert sum((risk - failed) ** 2 for _, failed, risk in predictions) <= 0.95 * sum(
        (failure_rate - f) ** 2 for _, f in held_out
    )


def test_failure_risk_does_not_depend_on_current_or_future_outcomes(
    spark, awkward_dir, tmp_path
):
    attempts = read_rows(awkward_dir, "batch_attempts")
    cutoff = sorted(row["started_at"] for row in attempts)[-20]
    for row in attempts:
        if row["started_at"] >= cutoff:
            row["outcome"] = "failed_before_commit" if row["outcome"] == "ok" else "ok"
    delivery_rows = read_rows(awkward_dir, "event_deliveries")
    modified_dir = write_tables(
        tmp_path, batch_attempts=attempts, event_deliveries=delivery_rows
    )
    unaffected_ids = {
        row["attempt_id"] for row in attempts if row["started_at"] <= cutoff
    }
    original_risks, modified_risks = (
        [
            row
            for row in collect_tuples(
                learning.batch_failure_risk(spark, data_dir).drop("failed")
            )
            if row[0] in unaffected_ids
        ]
        for data_dir in (awkward_dir, modified_dir)
    )
    assert original_risks and all(0 <= risk <= 1 for _, risk in original_risks)
    assert_same_rows(modified_risks, original_risks)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_converge_and_are_no_worse_than_top_type_quartiles(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    events = first_deliveries(read_rows(data_dir, "event_deliveries"))
    top_types = [event_type for event_type, _ in get_top_event_types(events)]
    type_counts_by_tenant = defaultdict(Counter)
    for row in events:
        type_counts_by_tenant[get_tenant_id(row)][row["event_type"]] += 1

    assignments = collect_tuples(learning.tenant_traffic_clusters(spark, data_dir))
    assert [row[:2] for row in assignments] == sorted(
        (tenant, counts.total())
        for tenant, counts in type_counts_by_tenant.items()
        if counts.total() >= 20
    )
    features = np.array(
        [
            [
                type_counts_by_tenant[tenant][event_type] / event_count
                for event_type in top_types
            ]
            for tenant, event_count, _ in assignments
        ]
    )
    labels = np.array([cluster for _, _, cluster in assignments])
    assert set(labels) <= {0, 1, 2, 3}
    distances = {
        label: ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assigned_distances = np.array(
        [distances[label][index] for index, label in enumerate(labels)]
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12)
        >= 0.95
    )
    quartiles = np.array_split(features[np.argsort(features[:, 0], kind="stable")], 4)
    assert (
        assigned_distances.sum()
        <= sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
        )
        + 1e-12
    )


def test_injected_anomalies_are_flagged_with_correct_reasons(spark, tmp_path):
    rng, rows = Random(5), []
    injected_anomalies = {
        ("a", 10): "surge",
        ("b", 30): "silence",
        ("a", 40): "mix",
        ("c", 50): "lateness",
        ("b", 60): "repeat",
    }
    for hour in range(72):
        for tenant in "abc":
            anomaly = injected_anomalies.get((tenant, hour))
            for _ in range(
                {"surge": 300, "silence": 0}.get(anomaly, rng.randint(45, 55))
            ):
                is_late, is_duplicate = (
                    anomaly == name or rng.random() < 0.05
                    for name in ("lateness", "repeat")
                )
                fields = {
                    "tenant_id": tenant,
                    "event_type": (
                        "refund"
                        if anomaly == "mix"
                        else rng.choice(["view", "view", "buy"])
                    ),
                    "arrived_at": at(hours=hour),
                    "occurred_at": at(hours=hour - is_late),
                }
                rows.append(
                    make_delivery(
                        len(rows), "again" if is_duplicate else str(len(rows)), **fields
                    )
                )

    scores = collect_dicts(
        learning.tenant_anomaly_scores(
            spark, write_tables(tmp_path, event_deliveries=rows)
        )
    )
    assert len(scores) == 3 * 72
    assert {
        (row["tenant_id"], row["hour"]): row["reason"]
        for row in scores
        if row["is_anomaly"]
    } == {
        (tenant, at(hours=hour)): (
            "volume" if anomaly in ("surge", "silence") else anomaly
        )
        for (tenant, hour), anomaly in injected_anomalies.items()
    }


def test_long_inactivity_collapses_to_one_row_after_first_day(spark, tmp_path):
    rows = [make_delivery(seq, str(seq), tenant_id=f"t{seq % 10}") for seq in range(30)]
    rows.append(make_delivery(30, "ahead", tenant_id="t0", arrived_at=at(days=365)))
    scores = collect_dicts(
        learning.tenant_anomaly_scores(
            spark, write_tables(tmp_path, event_deliveries=rows)
        )
    )
    assert len(scores) == 10 * 25 + 1 and sum(row["hours"] for row in scores) == 10 * (
        365 * 24 + 1
    )


def test_collapsing_inactive_hours_does_not_change_scores(spark, tmp_path, monkeypatch):
    arrivals = [
        ("steady", hour) for hour in range(150) for _ in range(1 + hour % 24 // 4)
    ]
    arrivals += [("paused", hour) for hour in (*range(10), 140) for _ in range(30)]
    rows = [
        make_delivery(seq, str(seq), tenant_id=tenant, arrived_at=at(hours=hour))
        for seq, (tenant, hour) in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, event_deliveries=rows)
    columns = ("expected_deliveries", "volume_score", "score")

    def compute_scores() -> dict[tuple, float]:
        score_rows = collect_dicts(learning.tenant_anomaly_scores(spark, data_dir))
        return {
            (row["tenant_id"], row["hour"], column): row[column]
            for row in score_rows
            for column in columns
        }

    collapsed_scores = compute_scores()
    monkeypatch.setattr(tenant_anomalies, "SILENT_HOURS_LISTED", 1_000)
    full_scores = compute_scores()
    assert len(collapsed_scores) < len(
        full_scores
    ) and collapsed_scores == pytest.approx(
        {key: full_scores[key] for key in collapsed_scores}
    )


@pytest.mark.parametrize("failures", [1, 9])
def test_failure_risk_model_is_fitted_with_few_failures(spark, tmp_path, failures):
    attempts = [
        {"attempt_id": i, "batch_id": i, "started_at": at(hours=i), "outcome": "ok"}
        for i in range(60)
    ]
    for attempt in attempts[:failures]:
        attempt["outcome"] = "failed_before_commit"
    delivery_rows = [
        make_delivery(batch_id, "a", batch_id=batch_id)
        for batch_id in (*range(failures), 59)
    ]
    data_dir = write_tables(
        tmp_path, batch_attempts=attempts, event_deliveries=delivery_rows
    )
    *other_risks, failure_like_batch_risk = (
        risk
        for _, _, risk in collect_tuples(learning.batch_failure_risk(spark, data_dir))
    )
    assert failure_like_batch_risk > 5 * max(other_risks)


@pytest.mark.parametrize("job", JOBS)
def test_models_return_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, job
):
    values = [value for row in collect_tuples(job(spark, awkward_dir)) for value in row]
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
    assert job(spark, empty_dir).isEmpty()
