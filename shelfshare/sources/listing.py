"""Distributed recursive file listing that includes the hidden files Spark's readers skip."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit, lower, substr, substring_index

from shelfshare.sources.files import StoragePath
from shelfshare.sources.task_files import resolve_file_system, reachable
from shelfshare.workspace import store

log = logging.getLogger(__name__)

FOLDERS_PER_TASK = 256
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path``, ``size`` and ``hidden`` flag of every file under ``root``.

    Spark's readers treat files and folders whose names start with ``_`` or ``.`` as hidden. The tree is traversed
    breadth-first, with each level's folders distributed across tasks. Only the folder count is sent to the driver.
    """
    root = StoragePath(spark, root).absolute()
    folders = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    num_folders = 1
    file_dfs = []
    while num_folders:
        num_partitions = max(
            min(num_folders, spark.sparkContext.defaultParallelism),
            num_folders // FOLDERS_PER_TASK,
        )
        partitioned = (
            folders.repartition(num_partitions) if num_folders > 1 else folders
        )
        observation = Observation()
        entries = partitioned.mapInArrow(
            _list_entries, "path string, size bigint, is_folder boolean"
        )
        entries = store(
            entries.observe(observation, count_if("is_folder").alias("folders"))
        )
        folders = entries.filter("is_folder").select("path")
        num_folders = observation.get["folders"]
        file_dfs.append(entries.filter("NOT is_folder"))
    is_hidden = substr("path", lit(len(root) + 1)).rlike("/[_.]")
    return reduce(DataFrame.union, file_dfs).select(
        "path", "size", is_hidden.alias("hidden")
    )


def hidden_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return the ``path`` of each hidden file ending in ``suffix``, excluding macOS ``._`` metadata files."""
    folder = StoragePath(spark, root)
    if reachable(folder.absolute()):
        files = list_files(spark, root).filter("hidden").select("path")
    else:
        log.warning(
            "tasks cannot list %s, so Spark's driver looks for its hidden files", root
        )
        files = spark.createDataFrame(
            [(path,) for path in folder.hidden_files()], "path string"
        )
    file_name = substring_index("path", "/", -1)
    return files.filter(lower(file_name).endswith(suffix) & ~file_name.startswith("._"))


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        file_system, path = resolve_file_system(folder)
        if file_system.get_file_info(path).is_file:
            continue
        for entries in batched(
            file_system.get_file_info(fs.FileSelector(path)), _ENTRIES_PER_BATCH
        ):
            columns = {
                "path": [f"{folder}/{entry.base_name}" for entry in entries],
                "size": pa.array([entry.size for entry in entries], pa.int64()),
                "is_folder": [entry.type == fs.FileType.Directory for entry in entries],
            }
            yield pa.record_batch(columns)
