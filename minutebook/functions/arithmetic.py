"""Exact integer division and a finiteness check for doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact floor division. Using `/` would cast to double and lose precision above 2^53."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact ceiling division."""
    return -floor_div(-value, divisor)


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")
