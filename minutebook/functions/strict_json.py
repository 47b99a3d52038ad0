"""Strict JSON parsing using Spark's VARIANT type.

`from_json` is unsuitable for validation: it coerces 5 to "5", parses "NaN" as a number and cannot distinguish a
missing key from a null. A variant preserves the JSON types. In this module, SQL null means "missing" and a variant
null means JSON `null`.

Input is treated as invalid JSON if it exceeds any of Spark's three parser limits: 998 levels of nesting within an
event, 1,000 digits in a number or 50,000 characters in a key. Strings are stored as UTF-8, so an escaped unpaired
surrogate becomes `?`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import is_finite

JSON_WHITE_SPACE = " \t\r\n"
WRAPPED_VALUE_PATH = "$[0]"


def parse_with_sentinel(text: Column) -> Column:
    """Parse `text` wrapped in the array `[text, hash of text]`. The parsed value is at `WRAPPED_VALUE_PATH`.

    Spark's parser ignores trailing content after the first value. The hash acts as a sentinel: it is the second
    element only if the first value spans the entire text, which `is_single_json_value` checks.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def is_single_json_value(parsed: Column, text: Column) -> Column:
    """Check whether `text`, parsed by `parse_with_sentinel`, is exactly one strict JSON value. Never returns null."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the JSON text starts with `bracket`. Much cheaper than inferring a large value's schema."""
    return F.btrim(text, F.lit(JSON_WHITE_SPACE)).startswith(bracket)


def string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def finite_number_or_null(value: Column) -> Column:
    """Return a JSON number that is finite as a double, or null for anything else, including strings like "12"."""
    number = F.try_variant_get(value, "$", "double")
    return F.when(
        is_finite(number) & ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        number,
    )
