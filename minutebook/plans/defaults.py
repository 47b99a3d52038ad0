"""Default job parameters. Job results never depend on the wall clock, so reruns are reproducible."""

from __future__ import annotations

from datetime import datetime, timezone

# When `processed_events` and `stored_rollups` were copied from the store.
STORE_COPIED_AT = datetime(2026, 3, 2, 15, 20, 30, tzinfo=timezone.utc)

# The point in time that `rollups_as_of` queries, and the range that `recompute_rollup_range` repairs.
AS_OF_TIME = datetime(2026, 3, 5, 12, 0, 30, tzinfo=timezone.utc)
REPAIR_START = datetime(2026, 3, 2, 6, tzinfo=timezone.utc)
REPAIR_END = datetime(2026, 3, 2, 14, tzinfo=timezone.utc)

# The counter's consumer group, and the topic whose lag the dashboard shows.
COUNTER_GROUP = "rollup-main"
LIVE_TOPIC = "usage.live"
