"""Column expressions for per-partition consumer lag and its status label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAG_WARNING_THRESHOLD = 5000


def read_position(committed_offset: Column | str = "committed_offset") -> Column:
    """Return the next offset to read. A null or negative committed offset means nothing has been consumed."""
    return F.greatest(committed_offset, F.lit(0).cast("long"))


def consumer_lag(
    end_offset: str = "end_offset", committed_offset: str = "committed_offset"
) -> Column:
    """Return the number of unconsumed messages, clamped to 0 because a commit may be newer than the last poll."""
    return F.greatest(F.col(end_offset) - read_position(committed_offset), F.lit(0))


def lag_state(lag: Column) -> Column:
    """Map consumer lag to its dashboard status label."""
    return (
        F.when(lag == 0, "caught up")
        .when(lag < LAG_WARNING_THRESHOLD, "catching up")
        .otherwise("falling behind")
    )
