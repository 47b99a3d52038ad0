"""Apply vectorized functions to a DataFrame's text in size-bounded chunks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebook.session import set_defaults, new_work_dir
from minutebook.sources.location import Location

Columns = Mapping[str, Any]

# Small enough that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# The executor and its workers hold several off-heap copies of each batch, so lower Spark's 64 MB default.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_ARCHIVE_NAME = "minutebook-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def annotate(
    frame: DataFrame,
    compute: Callable[..., Columns],
    fields: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in the DDL schema `fields` by applying `compute` to chunks of `inputs` (default: `text`).

    `compute` receives one list per input, and the first input must be the text. Only the inputs are sent to Python,
    so Spark can still prune the other columns.
    """
    schema, arrow_schema = _prepare_arrow_task(frame.sparkSession, fields)

    def process_batch(rows: pa.Array) -> pa.Array:
        chunks = _iter_chunks([pa.RecordBatch.from_struct_array(rows)], chunk_bytes)
        return pa.concat_arrays(
            [
                _to_batch(compute(*chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in each downstream filter.
    compute_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    udf_args = (
        column.alias(f"input{index}")
        for index, column in enumerate(inputs or [F.col("text")])
    )
    result_col = unique_column_name(frame)
    result_df = frame.withColumn(result_col, compute_udf(F.struct(*udf_args)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_chunks(
    frame: DataFrame,
    compute: Callable[[Iterator[tuple[list, ...]]], Iterable[Columns]],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each partition's chunks to rows with schema `fields`. A chunk has one list per column, text first."""
    schema, arrow_schema = _prepare_arrow_task(frame.sparkSession, fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_batch(columns, arrow_schema)
            for columns in compute(_iter_chunks(batches, chunk_bytes))
        )
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, schema)


def flat_map_chunks(
    frame: DataFrame,
    compute: Callable[..., Columns],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_chunks`, but for a stateless function that takes the column lists of a single chunk."""
    return map_chunks(
        frame, lambda chunks: (compute(*chunk) for chunk in chunks), fields, chunk_bytes
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    compute: Callable[[list[dict]], Iterable[tuple]],
    fields: str,
) -> DataFrame:
    """Map each group's rows to tuples with schema `fields`. The caller must ensure that groups are small.

    Each Arrow batch holds many groups, avoiding the batch-per-group overhead of `applyInArrow`.
    """
    schema, arrow_schema = _prepare_arrow_task(frame.sparkSession, fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        output_rows: list[tuple] = []
        for _, group in groupby(
            (row for batch_slice in slices for row in batch_slice.to_pylist()),
            itemgetter(*keys),
        ):
            output_rows += compute(list(group))
            if len(output_rows) >= 10_000:
                yield _to_batch(
                    rows_to_columns(output_rows, *schema.names), arrow_schema
                )
                output_rows = []
        yield _to_batch(rows_to_columns(output_rows, *schema.names), arrow_schema)

    return (
        frame.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def rows_to_columns(rows: Sequence[tuple], *names: str) -> Columns:
    """Transpose row tuples into a mapping of column name to values."""
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def chunk_bounds(
    sizes: Sequence[int] | np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into (start, end) ranges that exceed `limit` by less than their last row. Minimum row size is 256."""
    weights = np.maximum(sizes, 256)
    chunk_ids = (np.cumsum(weights) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def unique_column_name(frame: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `frame`."""
    existing_names = {name.lower() for name in frame.columns}
    return next(
        name
        for index in range(len(existing_names) + 1)
        if (name := f"_work{index}") not in existing_names
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[list, ...]]:
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        for start, end in chunk_bounds(sizes, chunk_bytes):
            texts, *other_columns = batch.slice(start, end - start).columns
            yield texts.fill_null("").to_pylist(), *(
                column.to_pylist() for column in other_columns
            )


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_arrow_task(
    spark: SparkSession, fields: str
) -> tuple[StructType, pa.Schema]:
    with _SHIP_PACKAGE_LOCK:
        _ship_package(spark)
    set_defaults(spark, ARROW_DEFAULTS)
    schema = StructType.fromDDL(fields)
    return schema, to_arrow_schema(schema)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    target = Location(spark, new_work_dir(spark, "code")) / _ARCHIVE_NAME
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
