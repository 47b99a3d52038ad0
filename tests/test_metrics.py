from __future__ import annotations

import pytest

from minutebook.plans.monitoring import metrics_exposition
from minutebook.plans.sql import render_sql
from tests.comparison import connect
from tests.rows import collect_tuples


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_prometheus_exposition_matches_counters_and_histograms(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection, expected = connect(data_dir), {}
    for metric, metric_value in connection.sql(
        render_sql("metrics_counters")
    ).fetchall():
        expected[
            f"minutebook_{metric}" + ("" if metric == "consumer_lag" else "_total")
        ] = metric_value
    for metric, upper_bound, count, observations, total_seconds in connection.sql(
        render_sql("duration_histograms")
    ).fetchall():
        family = f"minutebook_{metric}_duration_seconds"
        expected[f'{family}_bucket{{le="{upper_bound}"}}'] = count
        expected |= {f"{family}_count": observations, f"{family}_sum": total_seconds}

    families = {
        family: text.splitlines()
        for family, text in collect_tuples(metrics_exposition(spark, data_dir))
    }
    samples = dict(line.split() for lines in families.values() for line in lines[1:])
    assert {name: float(value) for name, value in samples.items()} == pytest.approx(
        expected, abs=1e-6
    )
    assert all(
        lines[0].startswith(f"# TYPE {family} ") for family, lines in families.items()
    )
    assert 'le="+Inf"' in families["minutebook_ingest_duration_seconds"][-3]
