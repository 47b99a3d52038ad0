"""Spark session setup, required configuration and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Time buckets use UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only to sessions that `build_session` creates.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied to local sessions. Spark's default checkpoint file manager is much slower at renaming files on local disk.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session for this library. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("minutebook").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Called by every reader in this library."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if _is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        set_defaults(
            spark, LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": str(cores)}
        )
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Like `set_defaults`, but unset the applied settings on exit."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    set_defaults(spark, missing_settings)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="minutebook-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for a job with no explicit output path."""
    return f"{shared_root(spark).rstrip('/')}/minutebook/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a table in the shared directory and read it back, so the result survives executor loss.

    Unlike `checkpoint()`, a table supports column pruning and has accurate size statistics. A checkpoint inherits
    its plan's size estimate, which grows across iterative joins until query planning alone takes minutes.
    """
    return _write_scratch(frame, _scratch_paths.get())


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, deleted when the enclosing `scratch_tables` block exits."""
    path = new_work_dir(spark, purpose)
    cleanup_paths = _scratch_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that `materialize` creates inside the block and delete them on exit.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    parent_paths = _scratch_paths.get()
    cleanup_paths = []
    token = _scratch_paths.set(cleanup_paths)
    try:
        yield lambda frame: _write_scratch(frame, parent_paths)
    finally:
        _scratch_paths.reset(token)
        for scratch_path in cleanup_paths:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_path)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _write_scratch(frame: DataFrame, owner: list[str] | None) -> DataFrame:
    path = new_work_dir(frame.sparkSession, "scratch")
    frame.write.parquet(path)
    if owner is not None:
        owner.append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
