"""File-based streaming sources: a directory of incoming files, or an ordered replay of a table."""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.session import run_concurrently, configure, parallelism
from minutebook.sources.location import Location

# Replay sizing limits: number of micro-batches, rows per file, and files per task in each micro-batch.
MIN_REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 3_000
MAX_ROWS_PER_FILE = 5_000_000
MAX_FILES_PER_TASK = 2

# By default, Spark ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"

MAX_MTIME_THREADS = 16
FILES_PER_MTIME_THREAD = 4


@dataclass(frozen=True)
class FileFeed:
    """A Parquet source read from the beginning, oldest file first, at most `files_per_batch` files per batch."""

    path: str
    schema: StructType | str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the feed's current contents as a batch DataFrame."""
        return configure(spark).read.schema(self.schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = (
            configure(spark)
            .readStream.schema(self.schema)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not Location(spark, self.path).is_file():
            return reader.parquet(self.path)
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, name = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def replay(
    df: DataFrame, order: Sequence[str], path: str, batches: int = MIN_REPLAY_BATCHES
) -> FileFeed:
    """Write `df` to `path` as a feed that streams in `order`, in at least `batches` bounded micro-batches.

    A single range shuffle gives each file a contiguous key range, and modification times are set in that order.
    Rows within a batch are unsorted, so consumers break ties by the `order` columns. Existing files at `path` are
    reused if they hold the same rows, so a restarted job resumes over them. Raises `ValueError` if the rows differ.
    """
    files = _write_ordered_files(df, order, path, None, batches)
    return FileFeed(path, df.schema, _files_per_batch(df, len(files), batches))


def replay_by_shard(
    df: DataFrame, order: Sequence[str], path: str, shard_col: str
) -> dict[str, FileFeed]:
    """Like `replay`, but return a separate feed for each value of `shard_col`."""
    file_counts = Counter(
        file.path.split("/")[-2]
        for file in _write_ordered_files(df, order, path, shard_col)
    )
    schema = df.drop(shard_col).schema
    return {
        subdir.removeprefix(f"{shard_col}="): FileFeed(
            f"{path}/{subdir}", schema, _files_per_batch(df, num_files)
        )
        for subdir, num_files in sorted(file_counts.items())
    }


def set_sequential_mtimes(
    spark: SparkSession, files: Sequence[Location], start_epoch_second: int
) -> None:
    """Set modification times one second apart. Runs concurrently because each file needs its own file system call."""
    num_threads = min(MAX_MTIME_THREADS, math.ceil(len(files) / FILES_PER_MTIME_THREAD))

    def set_mtimes(start: int) -> None:
        for index in range(start, len(files), num_threads):
            files[index].set_modified(start_epoch_second + index)

    run_concurrently(
        spark, *(partial(set_mtimes, start) for start in range(num_threads))
    )


def _write_ordered_files(
    df: DataFrame,
    order: Sequence[str],
    path: str,
    partition_by: str | None,
    batches: int = MIN_REPLAY_BATCHES,
) -> list[Location]:
    target = Location(df.sparkSession, path)
    if not target.exists():
        staging = Location(target.spark, f"{path.rstrip('/')}-{uuid.uuid4().hex}")
        partitioned_df = df.repartitionByRange(_target_file_count(df, batches), *order)
        partitioned_df.write.parquet(staging.path, partitionBy=partition_by)
        files = _list_ordered_files(staging, df.schema)
        set_sequential_mtimes(target.spark, files, int(time.time()) - len(files))
        staging.move_if_vacant(target)
    elif _compute_checksum(df) != _compute_checksum(
        FileFeed(path, df.schema).read(target.spark)
    ):
        raise ValueError(
            f"the input has changed since it was laid out at {path}; run the job into a new folder"
        )
    return _list_ordered_files(target, df.schema)


def _compute_checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38)"))
        ).first()
    )


def _target_file_count(df: DataFrame, batches: int) -> int:
    rows_per_batch = df.count() / batches
    files_for_parallelism = min(
        parallelism(df.sparkSession), int(rows_per_batch / MIN_ROWS_PER_FILE)
    )
    return batches * max(
        1, files_for_parallelism, math.ceil(rows_per_batch / MAX_ROWS_PER_FILE)
    )


def _list_ordered_files(directory: Location, schema: StructType) -> list[Location]:
    """List the files written by a single job, sorted by the task number in their names."""
    uris = directory.spark.read.schema(schema).parquet(directory.path).inputFiles()
    files = (Location.from_uri(directory.spark, uri) for uri in uris)
    return sorted(files, key=lambda file: (int(file.name.split("-")[1]), file.name))


def _files_per_batch(
    df: DataFrame, num_files: int, batches: int = MIN_REPLAY_BATCHES
) -> int:
    return max(
        1, min(num_files // batches, MAX_FILES_PER_TASK * parallelism(df.sparkSession))
    )
