"""Optimizer barriers that prevent repeated evaluation of expensive expressions.

Spark pushes filters below projections by inlining the projected expressions, so a filter on parsed JSON would
parse it twice. Expressions are not inlined through a generator, even one that yields exactly one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that it is evaluated only once."""
    return F.explode(F.array(value))


def evaluate_fields_once(struct: Column) -> Column:
    """Evaluate `struct` once and expand its fields into separate columns."""
    return F.inline(F.array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
