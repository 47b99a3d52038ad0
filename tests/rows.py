"""Helpers for building small test tables."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from minutebook.sources.feeds import FileFeed
from minutebook.sources.tables import SCHEMAS

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from START (10:00 UTC on the test date)."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def bucket(minutes: int) -> str:
    return f"{at(minutes):%Y-%m-%dT%H:%M}:00.000Z"


def make_delivery(seq: int, event_id: str, **fields: object) -> dict:
    defaults = {"batch_id": 1, "tenant_id": "acme", "event_type": "view", "value": 1.0}
    return (
        {"seq": seq, "event_id": event_id, "occurred_at": at(), "arrived_at": at()}
        | defaults
        | fields
    )


def request(request_id: int, body: object, **fields: object) -> dict:
    """Build an ingest request row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "received_at": at(seconds=request_id),
        "body": text,
    } | fields


def payload(event_id: str, **fields: object) -> str:
    return json.dumps(
        {
            "eventId": event_id,
            "type": "view",
            "value": 1,
            "occurredAt": "2026-03-02T10:00:30Z",
        }
        | fields
    )


def message(offset: int, text: str | None, **fields: object) -> dict:
    metadata = {
        "topic": "usage.live",
        "partition_id": 0,
        "log_offset": offset,
        "appended_at": at(seconds=offset),
    }
    return metadata | {"payload": text} | fields


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, "event_deliveries", rows)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def first_deliveries(rows: Iterable[dict]) -> list[dict]:
    """Deduplicate by event_id in plain Python, keeping the row with the lowest seq."""
    return list(
        {
            row["event_id"]: row for row in sorted(rows, key=lambda row: -row["seq"])
        }.values()
    )


def get_tenant_id(row: dict) -> str:
    return "demo" if row["tenant_id"] is None else row["tenant_id"]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class FileStreamSource:
    """A directory-backed test source that streams each added file as one micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: Path, table_name: str):
        self.spark = spark
        self.table = table_name
        self.folder = base_dir / table_name
        self.folder.mkdir()
        self.feed = FileFeed(str(self.folder), SCHEMAS[table_name], files_per_batch=1)
        self._files = 0

    def add(self, *rows: dict) -> FileStreamSource:
        self._files += 1
        temp_path = self.folder / f".{self._files}"
        pq.write_table(arrow_table(self.table, rows), temp_path)
        os.utime(temp_path, (0, START.timestamp() + self._files))
        temp_path.rename(self.folder / f"{self._files}.parquet")
        return self

    def stream(self) -> DataFrame:
        return self.feed.stream(self.spark)
