"""An append-only set of hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash. Each batch is deduplicated against the runs with a
bucketed sort-merge anti join, which never shuffles them, and the remaining rows become a level 0 run. Once a
level has ``fanout`` runs, they are compacted into one run at the next level. As a result, n batches produce
O(log n) runs, and each hash is rewritten O(log n) times.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfshare.workspace import create_temp_dir


class SortedRuns:
    """Rows deduplicated by ``hash`` on shared storage. ``levels`` lists the table names of each level's runs.

    Use as a context manager: the tables are dropped from the catalog on exit. Their files are retained, so
    DataFrames returned by ``add`` remain valid.
    """

    def __init__(self, spark: SparkSession, buckets: int, fanout: int = 2) -> None:
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._buckets = buckets
        self._fanout = fanout
        self._folder = create_temp_dir(spark, "sorted-runs")
        self.levels: list[list[str]] = [[]]

    def __enter__(self) -> SortedRuns:
        return self

    def __exit__(self, *_) -> None:
        for level in self.levels:
            self._retire(level)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose hash is not in any run."""
        batch = batch.repartition(self._buckets, "hash")
        for level in reversed(self.levels):
            for table_name in level:
                batch = batch.join(
                    self._spark.table(table_name).select("hash").hint("merge"),
                    "hash",
                    "left_anti",
                )
        return batch

    def add(self, batch: DataFrame) -> DataFrame:
        """Write the batch's unseen rows as a new run and return them. Hashes must be unique within the batch."""
        self._compact()
        table_name = self._write(self.unseen(batch))
        self.levels[0].append(table_name)
        return self._spark.read.schema(batch.schema).parquet(
            f"{self._folder}/{table_name}"
        )

    def _compact(self) -> None:
        for level_idx, level in enumerate(self.levels):
            if len(level) < self._fanout:
                return
            if level is self.levels[-1]:
                self.levels.append([])
            merged = reduce(self._merge, map(self._spark.table, level))
            self.levels[level_idx + 1].append(self._write(merged))
            self._retire(level)

    def _merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Union two runs with a full outer sort-merge join, which preserves bucketing and avoids a shuffle."""
        joined = left.alias("l").join(right.alias("r").hint("merge"), "hash", "full")
        return joined.selectExpr(
            "hash",
            *(f"coalesce(l.{c}, r.{c}) AS {c}" for c in left.columns if c != "hash"),
        )

    def _write(self, df: DataFrame) -> str:
        table_name = f"run_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._buckets, "hash").sortBy("hash")
        writer.saveAsTable(
            table_name, format="parquet", path=f"{self._folder}/{table_name}"
        )
        return table_name

    def _retire(self, level: list[str]) -> None:
        while level:
            self._spark.sql(f"DROP TABLE {level.pop()}")
