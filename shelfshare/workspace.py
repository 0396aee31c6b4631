"""Utilities for persisting intermediate results that survive executor loss, and for running jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfshare.sources.files import StoragePath

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONCURRENT_JOB_PREFIX = "shelfshare-together"
_created_temp_dirs: ContextVar[list[_TempDir]] = ContextVar("made_folders")


class _TempDir(StoragePath):
    """A temporary directory with a random name, so it contains only this run's data."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.location = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfshare-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path under the shared directory."""
    temp_dir = _TempDir(spark, label)
    _created_temp_dirs.get([]).append(temp_dir)
    return temp_dir.location


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that several steps can reuse it without recomputation."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read it back, for steps that need different subsets.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown, and Spark knows its size.
    Upstream shuffle files are no longer needed, so Spark is asked to clean them up immediately.
    """
    spark = rows.sparkSession
    location = create_temp_dir(rows.sparkSession, "table")
    with _enable_shuffle_cleanup(spark):
        rows.write.partitionBy(*partition_by).parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def store_and_clean_up(step: Callable[[], DataFrame]) -> DataFrame:
    """Persist the result of ``step`` with ``store``, then delete the directories it got from ``create_temp_dir``."""
    token = _created_temp_dirs.set(temp_dirs := [])
    try:
        result_df = step()
    finally:
        _created_temp_dirs.reset(token)
    stored_df = store(result_df)
    for temp_dir in temp_dirs:
        temp_dir.remove()
    return stored_df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries in this block, unless the session already configures it.

    The setting is session-wide, so it is left unchanged inside ``run_concurrently``.
    """
    if (
        threading.current_thread().name.startswith(_CONCURRENT_JOB_PREFIX)
        or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(
        max(len(actions), 1), thread_name_prefix=_CONCURRENT_JOB_PREFIX
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
