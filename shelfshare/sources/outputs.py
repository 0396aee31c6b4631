"""Output folder for a job's tables, reports and quarantined rows."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from shelfshare.sources.files import StoragePath
from shelfshare.sources.inputs import CSV_OPTIONS
from shelfshare.sources.task_files import reachable, write_lines
from shelfshare.sources.xlsx import write_spreadsheets
from shelfshare.workspace import create_temp_dir, run_concurrently

log = logging.getLogger(__name__)

REPORT_FORMATS = ("csv", "parquet", "xlsx")
PUBLISHED_MARKER = "_PUBLISHED"
_EDITION_PATTERN = re.compile(r"edition-\d{8}")


class OutputFolder:
    """Named outputs under a common root. Writing to an existing name overwrites only that output.

    Tables are stored as Parquet under ``<root>/<name>``. Spark commits the files after a successful write
    and then adds ``_SUCCESS``.

    Reports may be read while a job runs, so they are versioned rather than overwritten in place. Each run writes
    a new *edition*, ``<root>/reports/edition-<number>``, and commits it with an empty ``_PUBLISHED`` marker. The
    latest edition with that marker is the current one. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, report_format: str = "csv"
    ) -> None:
        if report_format not in REPORT_FORMATS:
            raise ValueError(
                f"report_format must be one of {REPORT_FORMATS}, got {report_format!r}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.report_format = report_format
        self._schemas: dict[str, StructType] = {}
        self._draft: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> OutputFolder:
        """Create a temporary output folder on the cluster's shared storage, for callers that do not specify one."""
        return cls(spark, create_temp_dir(spark, label))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def report_path(self, name: str) -> str:
        """Return a report's path in the open draft edition, or else in the latest published edition containing it.

        For spreadsheets, this is the path of the manifest table that lists their files.
        """
        report = (
            f"{name}.{'files' if self.report_format == 'xlsx' else self.report_format}"
        )
        candidates = (
            edition
            for edition in self._published()
            if StoragePath(self.spark, edition).exists(report)
        )
        if not (edition := self._draft or next(candidates, None)):
            raise FileNotFoundError(
                f"no report {report} has been published in {self.root}"
            )
        return f"{edition}/{report}"

    @contextmanager
    def edition(self, run_id: str | None = None) -> Iterator[str]:
        """Yield the edition's path and, if the block succeeds, atomically publish all reports written in it.

        A run with the same ID as the previous run resumes its edition. Nested blocks share the outer edition.
        """
        if self._draft:
            yield self._draft
            return
        draft = next(iter(self._editions()), None)
        if not (
            draft
            and run_id
            and StoragePath(self.spark, f"{draft}/_RUN").read_text() == run_id
        ):
            draft = self.path(
                f"reports/edition-{int(draft[-8:]) + 1 if draft else 1:08d}"
            )
            StoragePath(self.spark, f"{draft}/_RUN").write_text(run_id or "")
        self._draft = draft
        try:
            yield draft
        finally:
            self._draft = None
        if not StoragePath(self.spark, draft).exists(PUBLISHED_MARKER):
            StoragePath(self.spark, f"{draft}/{PUBLISHED_MARKER}").write_text("")
            log.info("published %s", draft)

    def superseded_editions(self) -> list[str]:
        """Return older editions that hold no current report and can be removed by a retention policy."""
        superseded, seen_reports = [], set()
        for edition in self._editions():
            entries = set(StoragePath(self.spark, edition).children())
            edition_reports = (
                {name for name in entries if "." in name}
                if PUBLISHED_MARKER in entries
                else set()
            )
            if seen_reports and edition_reports <= seen_reports:
                superseded.append(edition)
            seen_reports |= edition_reports
        return superseded

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a Parquet table partitioned by the ``partition_by`` columns."""
        _build_overwrite_writer(rows, partition_by).parquet(self.claim(self.path(name)))
        self._schemas[name] = rows.schema
        log.info("wrote %s", self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run or an earlier one."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def write_report(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a report for users and dashboards as CSV or Parquet, with a header and no row index."""
        if self.report_format == "xlsx":
            raise ValueError("only the four reports of a review can be written as xlsx")
        writer = _build_overwrite_writer(rows, partition_by).format(self.report_format)
        if self.report_format == "csv":
            writer = writer.options(**CSV_OPTIONS)
        self._add_report(name, writer.save)

    def write_report_lines(
        self, name: str, headers: DataFrame, lines: DataFrame
    ) -> None:
        """Write a CSV report whose columns vary by review, as ``review=<review>/part-<part>.csv``.

        Each file contains its ``line`` from ``headers``, followed by those from ``lines``. Spark's CSV writer needs
        a fixed schema, so tasks write the files directly. If they cannot, Spark writes the same lines as ``.txt``.
        """
        keys = ["review", "part"]
        combined = headers.selectExpr(*keys, "0 AS place", "line").union(
            lines.selectExpr(*keys, "1 AS place", "line")
        )
        # Set the partition count explicitly: AQE coalesces by data size, which ignores the cost of opening files.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = (
            combined.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys, "place", "line")
            .drop("place")
        )

        def save(path: str) -> None:
            folder = StoragePath(self.spark, path).absolute()
            remaining = ordered
            if reachable(posixpath.dirname(folder)):
                records = ordered.selectExpr(
                    "printf('review=%s/part-%05d.csv', review, part) AS file",
                    "binary(line)",
                )
                remaining = records.mapInArrow(
                    partial(write_lines, folder), ordered.schema
                )
            else:
                log.warning(
                    "tasks cannot write to %s, so the names of its CSV files end in .txt",
                    path,
                )
            # Even with no rows, this overwrites any previous attempt and adds _SUCCESS once all tasks finish.
            _build_overwrite_writer(remaining, keys).text(path)

        self._add_report(name, save)

    def write_spreadsheets(
        self, name: str, headers: DataFrame, rows: DataFrame
    ) -> None:
        """Write a report using ``xlsx.write_spreadsheets``, with file names relative to the edition folder."""
        with self.edition() as edition:
            manifest = write_spreadsheets(
                headers, rows, StoragePath(self.spark, edition).absolute()
            )
            self._add_report(name, _build_overwrite_writer(manifest, ()).parquet)

    def spreadsheets(self, name: str) -> DataFrame:
        """Return the ``path`` and row count (``rows``) of each spreadsheet in a report."""
        manifest_path = StoragePath(self.spark, self.report_path(name)).absolute()
        manifest = self.spark.read.schema("file string, rows bigint").parquet(
            manifest_path
        )
        return manifest.select(
            concat(lit(f"{posixpath.dirname(manifest_path)}/"), "file").alias("path"),
            "rows",
        )

    def run_once(
        self, step: str, run_id: str | None, action: Callable[[], object]
    ) -> None:
        """Run a job step unless ``run_id`` has already completed it in this folder. Without an ID, always run it.

        The completion marker is cleared before the step and set afterwards, so partial output
        from an interrupted run is never treated as complete.
        """
        marker = StoragePath(self.spark, self.path(f"_steps/{step}"))
        if run_id and marker.read_text() == run_id:
            log.info("step %s is already complete", step)
            return
        marker.write_text("")
        action()
        marker.write_text(run_id or "")

    def claim(self, path: str) -> str:
        """Register a path under the root as an overwritable output. Raise if it exists but is not registered."""
        marker = StoragePath(
            self.spark, self.path(f"_written{path.removeprefix(self.root)}")
        )
        if not marker.exists():
            if StoragePath(self.spark, path).exists():
                raise FileExistsError(
                    f"{path} is not an earlier output of these jobs, so it is not replaced"
                )
            marker.write_text("")
        return path

    def _add_report(self, name: str, save: Callable[[str], None]) -> None:
        with self.edition():
            save(self.claim(self.report_path(name)))
            log.info("wrote %s", self.report_path(name))

    def _editions(self) -> list[str]:
        """Return the paths of all editions, published or not, newest first."""
        names = StoragePath(self.spark, self.path("reports")).children()
        return [
            self.path(f"reports/{name}")
            for name in reversed(names)
            if _EDITION_PATTERN.fullmatch(name)
        ]

    def _published(self) -> Iterator[str]:
        return (
            edition
            for edition in self._editions()
            if StoragePath(self.spark, edition).exists(PUBLISHED_MARKER)
        )


def _build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites all existing partitions, regardless of the session's overwrite mode."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
