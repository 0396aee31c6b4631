"""Shared streaming components: a landing zone file source and a table sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfshare.sources.inputs import Schema, schema_to_ddl
from shelfshare.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class LandingZone:
    """A directory, including its subdirectories, where fully written Parquet files arrive."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        reader = spark.readStream.schema(schema_to_ddl(schema)).option(
            "recursiveFileLookup", "true"
        )
        # By default, Spark skips files last modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class StreamingTableWriter:
    """Writes a stream to a table by calling ``update`` for each micro-batch.

    The checkpoint is stored in the table's directory, so a restarted stream resumes where it left off.
    Spark may replay the last batch after a restart, so ``update`` must be idempotent.
    """

    rows: DataFrame
    table: KeyedTable
    update: Callable[[DataFrame, int], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``; if omitted, process available files and stop."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self.update)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.table.path}/_progress"
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()
