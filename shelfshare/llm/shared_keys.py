"""Find each text's duplicate fingerprints without generating pairs of texts.

Fingerprints are shuffled into buckets, and those that occur more than once are shuffled back by text id.
A hot key (one that is frequent within a single batch) is already known to be shared: the batch sends only
one placeholder to the key's bucket and spreads its occurrences across all buckets. This avoids skew, so
even a passage found in a third of all texts does not overload any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshare.llm.arrays import mix64, concat_ranges, find_runs
from shelfshare.llm.corpus import Corpus
from shelfshare.llm.exchange import PACKED_BATCH_SCHEMA, Exchange, coalesce_batches
from shelfshare.llm.frames import release_memory, get_shuffle_partitions, iter_slices

# Approximate amount of text whose fingerprints go into one bucket.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# A key is hot if it occurs more than this many times in one batch. Its count is reported as ``HOT_KEY_COUNT``.
HOT_KEY_THRESHOLD = 8
HOT_KEY_COUNT = 2**24
NO_TEXT_ID = -1


class KeyOccurrences(NamedTuple):
    """Fingerprint occurrences. Those with ``NO_TEXT_ID`` are counted but not reported.

    Without ``check``, ``key`` is truncated to its bucket index plus 32 bits, which allows false positives
    but no false negatives. With ``check``, all 128 bits of the two fields must match.
    """

    text_id: np.ndarray
    tag: np.ndarray
    key: np.ndarray
    check: np.ndarray | None = None


def create_exchange(corpus: Corpus) -> Exchange:
    """Create an exchange whose bucket count scales with the corpus to keep bucket sizes bounded."""
    min_buckets = corpus.distinct_bytes // TEXT_BYTES_PER_BUCKET + 1
    return Exchange.with_buckets(
        max(min_buckets, get_shuffle_partitions(corpus.catalogue))
    )


def find_shared_keys(
    texts: DataFrame,
    exchange: Exchange,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    build_output: Callable[..., pa.RecordBatch],
    schema: str,
    with_groups: bool = False,
    sliced_by: str = "text",
) -> DataFrame:
    """Pass shared key occurrences to ``build_output(text_id, tag)``, with all those for a text in the same call.

    ``with_groups`` adds two arguments that are identical for every occurrence of a key: its count, and an
    id for the group of texts containing it. ``sliced_by`` is the column the keys are derived from.
    """

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            extract_keys(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[sliced_by])
        )
        for records in coalesce_batches(
            _assign_buckets(keys, exchange.buckets) for keys in occurrences
        ):
            yield exchange.send(
                _spread_hot_keys(records, exchange.buckets),
                origin=int(records[-1].sum()),
            )
        release_memory()

    def send_matches(records: np.ndarray) -> pa.RecordBatch:
        shared = _select_shared_records(records)[: 4 if with_groups else 2]
        return exchange.send(
            np.vstack([mix64(shared[0]) % exchange.buckets, shared]),
            origin=int(records[0, 0]),
        )

    matches = exchange.receive(
        texts.mapInArrow(send_keys, PACKED_BATCH_SCHEMA),
        send_matches,
        PACKED_BATCH_SCHEMA,
    )
    return exchange.receive(matches, lambda records: build_output(*records[1:]), schema)


def _assign_buckets(keys: KeyOccurrences, n_buckets: int) -> np.ndarray:
    """Build records of bucket, text id, tag, hot key flag and key fields."""
    truncated_key = keys.key % (n_buckets << 32)
    key_fields = [truncated_key] if keys.check is None else [keys.key, keys.check]
    return np.vstack(
        [
            truncated_key >> 32,
            keys.text_id,
            keys.tag,
            np.zeros_like(truncated_key),
            *key_fields,
        ]
    )


def _group_by_key(
    records: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key-sorted indices with run starts and lengths, for at least the keys over ``threshold`` or flagged hot."""
    _, _, _, is_hot, *keys = records
    # Sorting values is much faster than an argsort, so use it to find the few records that need one.
    sorted_keys = np.sort(keys[0])
    is_frequent = np.zeros(2**22, bool)
    is_frequent[
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
        & (len(is_frequent) - 1)
    ] = True
    candidates = np.flatnonzero(
        is_frequent[keys[0] & (len(is_frequent) - 1)] | (is_hot == 1)
    )
    order = candidates[np.lexsort([key[candidates] for key in keys])]
    return order, *find_runs(*(key[order] for key in keys))


def _spread_hot_keys(records: np.ndarray, n_buckets: int) -> np.ndarray:
    bucket, text_id, tag, is_hot, *_ = records
    order, starts, counts = _group_by_key(records, HOT_KEY_THRESHOLD)
    starts = starts[counts > HOT_KEY_THRESHOLD]
    counts = counts[counts > HOT_KEY_THRESHOLD]
    hot_indices = order[concat_ranges(starts, counts)]
    is_hot[hot_indices] = 1
    placeholders = records.take(order[starts], axis=1)
    placeholders[1] = NO_TEXT_ID
    bucket[hot_indices] = (
        mix64(mix64(text_id[hot_indices]) + tag[hot_indices]) % n_buckets
    )
    return np.hstack(
        [
            records.compress((is_hot == 0) | (text_id != NO_TEXT_ID), axis=1),
            placeholders,
        ]
    )


def _select_shared_records(records: np.ndarray) -> np.ndarray:
    """Return the text id, tag, count and group of each record with a shared key, sorted by text id."""
    order, starts, counts = _group_by_key(records, 1)
    _, text_id, tag, is_hot, key, *_ = records.take(order, axis=1)
    is_hot = np.maximum.reduceat(is_hot, starts) == 1
    key_count = np.repeat(np.where(is_hot, HOT_KEY_COUNT, counts), counts)
    group_id = np.repeat(
        np.where(is_hot, key[starts], np.add.reduceat(mix64(text_id), starts)), counts
    )
    shared_indices = np.flatnonzero((key_count > 1) & (text_id != NO_TEXT_ID))
    return np.vstack([text_id, tag, key_count, group_id]).take(
        shared_indices[np.argsort(text_id[shared_indices])], axis=1
    )
