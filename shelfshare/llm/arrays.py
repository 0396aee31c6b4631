"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 output function."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def deduplicate_sequences(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence. Return the flattened values and the new lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    parent_indices = lengths_to_parent_indices(lengths)
    run_starts, _ = find_runs(parent_indices, values)
    return values[run_starts], np.bincount(
        parent_indices[run_starts], minlength=len(lengths)
    )


def find_in_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all elements in a sorted array that match one of ``keys``."""
    starts = np.searchsorted(sorted_values, keys)
    return concat_ranges(starts, np.searchsorted(sorted_values, keys, "right") - starts)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of an Arrow list array. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)
