"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from minutebook.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and tolerating floating-point summation error."""
    actual = result_df.toArrow()
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            field.type.id == expected_field.type.id
        ), f"{field.name}: {field.type} is not {expected_field.type}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _values(row: Any) -> list:
    return list(row.values() if isinstance(row, dict) else row)


def _sort_key(row: Any) -> list:
    return [
        (value is None, str(value))
        for value in _values(row)
        if not isinstance(value, float)
    ]


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (float, int)):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, (dict, list, tuple)) and isinstance(
        theirs, (dict, list, tuple)
    ):
        return len(ours) == len(theirs) and all(
            map(_values_match, _values(ours), _values(theirs))
        )
    return ours == theirs
