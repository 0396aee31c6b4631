"""Shuffle billions of small integer records by packing them into a few large rows.

A corpus has about one fingerprint per word. As individual Spark rows they would be many times larger than
the text, so all records from one batch to one bucket are packed into a single compressed binary value.
Records are the columns of an ``int64`` matrix whose first row holds each record's bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from shelfshare.llm.arrays import find_runs
from shelfshare.llm.frames import release_memory, get_shuffle_partitions

PACKED_BATCH_SCHEMA = "station int, fields int, records binary"
BATCH_RECORDS = 2**18
# Maximum number of packed rows per batch, so that they stay large regardless of the bucket count.
MAX_FANOUT = 4096
# Maximum number of logical partitions (``station`` values) that one task processes sequentially.
PARTITIONS_PER_TASK = 16


@dataclass(frozen=True)
class Exchange:
    """Routes records to ``fanout ** hops`` buckets. Each hop shuffles on one base-``fanout`` digit of the bucket id."""

    fanout: int
    hops: int = 1

    @classmethod
    def with_buckets(cls, min_buckets: int) -> Exchange:
        """Create an exchange with at least ``min_buckets`` buckets, using as few hops as possible."""
        hops = max(1, math.ceil(math.log(min_buckets, MAX_FANOUT)))
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fanout**self.hops

    def send(self, records: np.ndarray, origin: int, hop: int = 1) -> pa.RecordBatch:
        """Pack records as ``PACKED_BATCH_SCHEMA``. ``origin`` must be unique per sender and stable across retries."""
        modulus = self.fanout**hop
        partition_ids = (
            records[0] % modulus + origin % self.buckets // modulus * modulus
        ).astype(np.int32)
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts, counts = find_runs(partition_ids[order])
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _compress_records(
                records.take(order[start : start + count], axis=1), compressor
            )
            for start, count in zip(starts, counts)
        ]
        field_counts = np.full(len(starts), len(records), np.int32)
        payloads = pa.array(payloads, pa.binary())
        return pa.record_batch(
            {
                "station": partition_ids[order[starts]],
                "fields": field_counts,
                "records": payloads,
            }
        )

    def receive(
        self,
        packed: DataFrame,
        reducer: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows to their buckets and call ``reducer`` with all records of each bucket."""
        for hop in range(2, self.hops + 1):
            packed = self._relay(packed, hop)

        def reduce_bucket(table: pa.Table) -> pa.Table:
            reduced = reducer(np.hstack(list(_decompress_records(table.to_batches()))))
            release_memory()
            return pa.Table.from_batches([reduced])

        return self._by_station(packed).applyInArrow(reduce_bucket, schema)

    def _relay(self, packed: DataFrame, hop: int) -> DataFrame:
        def repack_partition(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for records in coalesce_batches(_decompress_records(batches)):
                yield self.send(records, key[0].as_py(), hop)

        return self._by_station(packed).applyInArrow(
            repack_partition, PACKED_BATCH_SCHEMA
        )

    def _by_station(self, packed: DataFrame) -> GroupedData:
        """Group by ``station``, assigning groups to tasks round-robin to avoid the skew of hash partitioning.

        The number of tasks scales with the number of buckets.
        """
        n_tasks = max(
            get_shuffle_partitions(packed),
            math.ceil(self.buckets / PARTITIONS_PER_TASK),
        )
        return packed.repartitionById(min(n_tasks, self.buckets), "station").groupBy(
            "station"
        )


def coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record matrices into non-empty batches of about ``BATCH_RECORDS`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= BATCH_RECORDS:
            batch, buffer, count = np.hstack(buffer), [], 0
            yield batch
    if count:
        yield np.hstack(buffer)


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress records after XOR delta encoding and byte shuffling, since adjacent records are usually similar."""
    records[:, 1:] ^= records[:, :-1]
    return compressor.compress(
        records.view(np.uint8).reshape(len(records), -1, 8).swapaxes(1, 2).copy()
    )


def _decompress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for n_fields, payload in zip(
            batch["fields"].to_pylist(), batch["records"].to_pylist()
        ):
            byte_planes = np.frombuffer(
                decompressor.decompress(payload), np.uint8
            ).reshape(n_fields, 8, -1)
            deltas = np.stack(list(byte_planes.swapaxes(0, 1)), axis=-1).view(np.int64)[
                :, :, 0
            ]
            yield np.bitwise_xor.accumulate(deltas, axis=1)
