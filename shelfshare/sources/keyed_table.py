"""Key lookups and upserts on a Parquet table without scanning or rewriting the whole table."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from shelfshare.operators.joins import join_lookup
from shelfshare.operators.sieve import sieve
from shelfshare.sources.files import StoragePath
from shelfshare.sources.inputs import Schema, schema_to_ddl

# A patch with ``since`` is a compaction of all patches from that version number onwards.
_VERSION_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|patch|fold)(?P<since>\d*)-(?P<label>[\w-]*)\.(?P<buckets>\d+)"
)
BUCKETS_SETTING = "spark.shelfshare.tableBuckets"
DEFAULT_BUCKETS = "16"
# Parquet can skip individual pages using their statistics, so a single-key lookup reads this many rows.
PAGE_ROWS = 128
# Maximum keys per point-lookup read, at eight bytes each on the driver. Larger reads use a filtered scan.
MAX_LOOKUPS = 16_384
# A bucket is rewritten once its patches reach this fraction of its base size.
COMPACTION_RATIO = 0.5
# Number of low bits in a slot that hold the key hash. The higher bits hold the bucket.
_HASH_BITS = 40
# Beyond this many keys, compiling the filter costs more than an additional scan.
_LOOKUPS_PER_SCAN = 512
# Approximate lower bound on the size of a page.
_PAGE_BYTES = 2_048


class _BucketSegment(NamedTuple):
    """The data for one bucket in one table version."""

    version: re.Match[str]
    bucket: int

    @property
    def number(self) -> int:
        return int(self.version["number"])

    @property
    def is_patch(self) -> bool:
        return self.version["kind"] == "patch"


class KeyedTable:
    """A merge-on-read Parquet table stored as a full snapshot followed by patches, each in its own directory.

    A patch holds only the new rows for the keys it replaces, so update cost scales with the change.
    A version is committed once Spark writes its ``_SUCCESS`` marker: interrupted writes are invisible
    and readers keep seeing the last committed state. Concurrent writers are not supported.

    Every version is sorted by *slot*, a hash of the first key column, and written in small pages. Key lookups
    push a slot predicate down to Parquet, which skips all other pages, so lookup cost scales with the result.

    Slots are range-partitioned into *buckets*, one subdirectory each. ``BUCKETS_SETTING`` fixes the bucket count
    at the first write. When a bucket has more than ``max_patches`` patches, the newest are compacted into one.
    Only once they are large is that bucket rewritten in full (a ``fold`` version), independently of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        max_patches: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.max_patches = max_patches
        self._folder = StoragePath(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._completed())

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Initialise the table from ``build_initial_df`` if it does not exist yet."""
        if not self.exists():
            self.overwrite(build_initial_df())

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, empty before the first write. Later updates don't change the result.

        If ``touching`` is given, rows that don't match it on the first key column may be pruned.
        """
        segments = self._parts()
        if not segments or touching is None:
            return self._merge(segments)
        keys = touching.selectExpr(*self._typed(self.key[:1]))
        slots_df = keys.select(self._slot(segments[0].version["buckets"])).distinct()
        slots = [
            slot
            for (slot,) in slots_df.orderBy("_slot").limit(MAX_LOOKUPS + 1).collect()
        ]
        return (
            self._merge(segments, slots)
            if self._pays_to_look_up(len(slots), segments)
            else self._merge(segments, keys=keys)
        )

    def overwrite(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``rows``."""
        self._write("full", label, rows)

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, label: str = ""
    ) -> None:
        """Atomically upsert ``rows``, replacing all existing rows with the same keys.

        ``keys`` may list additional keys to delete. An update with the same non-empty
        ``label`` as the last commit is treated as a replay and skipped.
        """
        latest = next(self._completed(), None)
        if not latest:
            self.overwrite(rows, label)
        elif not label or label != latest["label"]:
            self._write("patch", label, rows, keys)
            self._compact(label)

    def superseded_folders(self) -> list[str]:
        """Return obsolete version directories, in the order that a retention policy should delete them."""
        latest = next(self._completed(), None)
        in_use = {segment.version[0] for segment in self._parts()}
        older_versions = [
            version[0]
            for version in self._versions()
            if latest and version[0] < latest[0]
        ]
        return [f"{self.path}/{name}" for name in older_versions if name not in in_use]

    def _versions(self) -> list[re.Match[str]]:
        """Return all versions, including uncommitted ones, oldest first."""
        names = self._folder.children()
        if any(_VERSION_PATTERN.fullmatch(f"{name}.1") for name in names):
            raise ValueError(
                f"{self.path} was written without buckets; build the table again in a new folder"
            )
        return [match for name in names if (match := _VERSION_PATTERN.fullmatch(name))]

    def _completed(self) -> Iterator[re.Match[str]]:
        """Iterate over committed versions, newest first."""
        return filter(self._succeeded, reversed(self._versions()))

    def _succeeded(self, version: re.Match[str]) -> bool:
        return self._folder.exists(f"{version[0]}/_SUCCESS")

    def _parts(self) -> list[_BucketSegment]:
        """Return each bucket's latest base segment and subsequent patches, newest first."""
        segments, rewritten_buckets, compacted_since = [], set(), float("inf")
        for version in reversed(self._versions()):
            is_compacted = (
                version["kind"] == "patch" and int(version["number"]) >= compacted_since
            )
            if version["since"] and self._succeeded(version):
                compacted_since = min(compacted_since, int(version["since"]))
            if is_compacted or not self._succeeded(version):
                continue
            names = StoragePath(self.spark, f"{self.path}/{version[0]}").children()
            buckets = {
                int(name.removeprefix("_bucket="))
                for name in names
                if name.startswith("_bucket=")
            }
            segments += [
                _BucketSegment(version, bucket)
                for bucket in sorted(buckets - rewritten_buckets)
            ]
            if version["kind"] == "fold":
                rewritten_buckets |= buckets
            if version["kind"] == "full" or len(rewritten_buckets) == int(
                version["buckets"]
            ):
                break
        return segments

    def _pays_to_look_up(self, keys: int, segments: Sequence[_BucketSegment]) -> bool:
        """Return whether point lookups are cheaper than a scan. With more keys than pages, few pages are skipped."""
        if keys > MAX_LOOKUPS:
            return False
        version_paths = {f"{self.path}/{segment.version[0]}" for segment in segments}
        sizes = (
            StoragePath(self.spark, version_path).size()
            for version_path in version_paths
        )
        return keys <= _LOOKUPS_PER_SCAN or keys * _PAGE_BYTES < sum(sizes)

    def _compact(self, label: str) -> None:
        segments = self._parts()
        if not (candidates := self._crowded(segments)):
            return
        sizes = {
            self._path_of(segment): StoragePath(
                self.spark, self._path_of(segment)
            ).size()
            for segment in segments
        }
        excess_bytes = Counter()
        for segment in segments:
            excess_bytes[segment.bucket] += sizes[self._path_of(segment)] * (
                1 if segment.is_patch else -COMPACTION_RATIO
            )
        if to_rewrite := {
            bucket for bucket in candidates if excess_bytes[bucket] >= 0
        } | self._left_behind(segments):
            self._write(
                "fold",
                label,
                self._merge(
                    [segment for segment in segments if segment.bucket in to_rewrite]
                ),
                folded=to_rewrite,
            )
        patches = [
            segment
            for segment in segments
            if segment.is_patch and segment.bucket not in to_rewrite
        ]
        if self._crowded(patches):
            version_sizes = Counter()
            for segment in patches:
                version_sizes[segment.number] += sizes[self._path_of(segment)]
            since = _find_compaction_start(version_sizes)
            tier = [segment for segment in patches if segment.number >= since]
            deleted_keys = (
                self._scan(tier).filter("_removal").select(*self.key).distinct()
            )
            self._write(f"patch{since}", label, self._merge(tier), deleted_keys)

    def _crowded(self, segments: Sequence[_BucketSegment]) -> set[int]:
        patch_counts = Counter(
            segment.bucket for segment in segments if segment.is_patch
        )
        return {
            bucket for bucket, count in patch_counts.items() if count > self.max_patches
        }

    def _left_behind(self, segments: Sequence[_BucketSegment]) -> set[int]:
        """Return cold buckets due for a rewrite, as readers must list every ``fold`` back to the oldest live version."""
        rewrites = [
            int(version["number"])
            for version in self._versions()
            if version["kind"] == "fold"
        ]
        max_lag = (self.max_patches + 1) * int(segments[0].version["buckets"])
        return {
            segment.bucket
            for segment in segments
            if len(rewrites) >= max_lag and segment.number < rewrites[-max_lag]
        }

    def _merge(
        self,
        segments: Sequence[_BucketSegment],
        slots: Sequence[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows in ``segments``. Rows outside ``slots``, and most outside ``keys``, are pruned before any shuffle."""

        def scan(subset: Sequence[_BucketSegment]) -> DataFrame:
            df = self._scan(subset, slots)
            return df if keys is None else sieve(df, keys, self.key[:1])

        def read_data_rows(subset: Sequence[_BucketSegment]) -> DataFrame:
            df = scan(subset).filter("NOT _removal")
            if slots:
                # Legacy files without a slot column are read in full, so filter out their other keys here.
                df = df.withColumn(
                    "_slot",
                    coalesce("_slot", self._slot(segments[0].version["buckets"])),
                )
                df = df.filter(f"_slot IN ({', '.join(map(str, slots))})")
            return df

        if not (patches := [segment for segment in segments if segment.is_patch]):
            return read_data_rows(segments).select(*self.schema)
        patched_keys = (
            scan(patches).groupBy(*self.key).agg(expr("max(_version) AS _newest"))
        )
        if len(self.key) == 1:
            # Single-column keys are small relative to their rows, so a hash join is much cheaper than sort-merge.
            patched_keys = patched_keys.hint("shuffle_hash")
        # Nothing supersedes the latest patch, so its rows skip the join.
        latest = [segment for segment in patches if segment.number == patches[0].number]
        older_df = join_lookup(
            read_data_rows([segment for segment in segments if segment not in latest]),
            patched_keys,
            self.key,
            "left",
        )
        current_df = older_df.filter("_version = coalesce(_newest, _version)")
        return current_df.select(*self.schema).union(
            read_data_rows(latest).select(*self.schema)
        )

    def _scan(
        self, segments: Sequence[_BucketSegment], slots: Sequence[int] | None = None
    ) -> DataFrame:
        if slots is None:
            storage_schema = f"{schema_to_ddl(self.schema)}, _removal boolean, _version bigint, _slot bigint"
            return self.spark.read.schema(storage_schema).parquet(
                *map(self._path_of, segments)
            )
        scans = []
        for batch in batched(slots, _LOOKUPS_PER_SCAN):
            buckets = {slot >> _HASH_BITS for slot in batch}
            predicate = f"_slot IS NULL OR {_build_in_predicate('_slot', batch)}"
            scans.append(
                self._scan(
                    [segment for segment in segments if segment.bucket in buckets]
                ).filter(predicate)
            )
        return reduce(DataFrame.union, scans) if scans else self._scan([])

    def _slot(self, buckets: str) -> Column:
        key_hash = xxhash64(self.key[0])
        bucket_prefix = shiftleft(pmod(key_hash, int(buckets)), _HASH_BITS)
        return (bucket_prefix + shiftrightunsigned(key_hash, 64 - _HASH_BITS)).alias(
            "_slot"
        )

    def _path_of(self, segment: _BucketSegment) -> str:
        return f"{self.path}/{segment.version[0]}/_bucket={segment.bucket}"

    def _write(
        self,
        kind: str,
        label: str,
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        folded: Collection[int] = (),
    ) -> None:
        versions = self._versions()
        next_version = 1 + max(
            (int(version["number"]) for version in versions), default=0
        )
        buckets = (
            versions[0]["buckets"]
            if versions
            else self.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS)
        )
        name = f"{next_version:010d}-{kind}-{label}.{buckets}"
        if not _VERSION_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', got {label!r}"
            )
        df = rows.selectExpr(*self._typed(self.schema), "false AS _removal")
        if deleted_keys is not None:
            tombstones = deleted_keys.selectExpr(
                *self._typed(self.key), "true AS _removal"
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        df = df.select("*", expr(f"{next_version}L AS _version"), self._slot(buckets))
        if folded:
            # A bucket that is now empty still needs a subdirectory to supersede its earlier segments.
            first_slots = lit([bucket << _HASH_BITS for bucket in sorted(folded)])
            tombstones = self.spark.range(1).select(
                explode(first_slots).alias("_slot"), lit(True).alias("_removal")
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        # Overlapping slot ranges would make a lookup read a page per file. Only very large keys are split, by source partition.
        bucketed_df = df.selectExpr(
            "*",
            f"shiftright(_slot, {_HASH_BITS}) AS _bucket",
            "spark_partition_id() AS _from",
        )
        sorted_df = (
            bucketed_df.repartitionByRange("_slot", "_from")
            .drop("_from")
            .sortWithinPartitions("_bucket", "_slot")
        )
        options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        sorted_df.write.partitionBy("_bucket").options(**options).parquet(
            f"{self.path}/{name}"
        )

    def _typed(self, columns: Sequence[str] | Schema) -> list[str]:
        return [f"CAST({name} AS {self.schema[name]}) AS {name}" for name in columns]


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    """Build a binary-search SQL predicate over ascending ``values``. Parquet checks only the min and max of a long IN list."""
    if len(values) <= 8:
        return f"{column} IN ({', '.join(f'{value}L' for value in values)})"
    lower = values[: len(values) // 2]
    upper = values[len(values) // 2 :]
    branches = (
        f"{column} {op} {upper[0]}L AND {_build_in_predicate(column, half)}"
        for op, half in (("<", lower), (">=", upper))
    )
    return f"({' OR '.join(branches)})"


def _find_compaction_start(sizes: Counter[int]) -> int:
    """Return the oldest version to compact: take the newest two, then stop at one larger than all newer ones combined."""
    versions = sorted(sizes, reverse=True)
    count = 2
    while count < len(versions) and sizes[versions[count]] <= sum(
        sizes[version] for version in versions[:count]
    ):
        count += 1
    return versions[:count][-1]
