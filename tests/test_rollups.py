from __future__ import annotations

from decimal import Decimal

import pytest

from minutebook.operators import rollups, trends
from tests.rows import at, deliveries, make_delivery, collect_tuples


def test_decimal_totals_skip_null_and_out_of_range_values_and_preserve_precision(spark):
    values = [0.1, 0.2, 0.0000005, -0.0000025, 999999999999999.9, 1e15, -1e300, None]
    events_df = deliveries(
        spark,
        *(
            make_delivery(seq, str(seq), value=value)
            for seq, value in enumerate(values)
        ),
    )
    totals = collect_tuples(
        rollups.compute_decimal_totals(events_df), "event_count", "skipped", "total"
    )
    assert totals == [(8, 3, Decimal("1000000000000000.199998"))]


@pytest.mark.parametrize("memory", [0.5, 0.9, 0.999])
def test_smoothed_rates_match_per_minute_ewma(spark, memory):
    active_minutes = {step * step for step in range(120)}
    rate, expected = 0.0, []
    for minute in range(max(active_minutes) + 1):
        rate = memory * rate + (1 - memory) * (minute in active_minutes)
        expected += [rate] * (minute in active_minutes)
    events_df = deliveries(
        spark,
        *(
            make_delivery(minute, str(minute), occurred_at=at(minute))
            for minute in active_minutes
        ),
    )
    actual = [
        rate
        for _, rate in collect_tuples(
            trends.compute_smoothed_rates(events_df, memory), "minute", "rate"
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-12)
