"""Helpers for session setup, truncating lineage on shared scratch storage, and running Spark jobs concurrently."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sinks.files import NO_SUCCESS_MARKER, TemporaryFolder

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams run the same plans in every micro-batch, so cache the generated code and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregate allocates at least one memory page, and the default is far too large for a small batch.
    "spark.buffer.pageSize": "4m",
}

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for running jobs. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that aren't already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's per-row helpers with the tasks that call them, so executors needn't install the library."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use otherwise idle cores, and return their results.

    The actions inherit the caller's job group and scratch scope. Any exception is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the application's folder under ``spark.checkpoint.dir``, which must be set except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the enclosing scratch scope or the application exits."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark), label)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they don't accumulate in a long-running job."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back, so the result survives executor loss.

    Unlike ``checkpoint()``, this gives downstream steps size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, partition_by: str, label: str
) -> DataFrame:
    """Like :func:`materialize`, but partition by a column so that filters on it benefit from partition pruning.

    The column should have only a few distinct values, so each task can keep one writer open per value and skip the
    sort. This relies on a session-level setting, so no other partitioned write may run in the session at the same
    time; a stream's micro-batches have their own session. An empty string partition value is read back as null.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        rows.write.options(**NO_SUCCESS_MARKER).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate lineage. Cheaper than :func:`materialize` inside a loop."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
