"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Two sets with high Jaccard similarity have a small Hamming distance. The shingle domain is partitioned into
*parts*, and each part into ``CELLS`` cells. Every leave-one-out subset of a part's cells yields a signature:
the hash of the set's elements in those cells. If the number of parts exceeds half the maximum distance,
some part has at most one difference, and both sets share the signature that omits the differing cell.

The number of parts depends on the *size band*, a range between powers of two. A pair is compared in the band
of its smaller set, so a set also gets signatures for lower bands that could contain a match.

This implementation uses more parts than the minimum, so similar sets share a guaranteed number of signatures,
and each set can safely prune one fewer than that number. The most frequent are pruned: empty signatures and
those from boilerplate. A set with no remaining shared signature is guaranteed to have no match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfshare.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from shelfshare.llm.shared_keys import KeyOccurrences

CELLS = 3
# Extra parts beyond the minimum: a multiplier, then an added constant. They trade shuffle size for fewer candidates.
SPARE_FACTOR = 1.3
SPARE_PARTS = 6
# A signature's tag is packed as (number of signatures the set may prune) * BANDS + band.
BANDS = 64


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one Jaccard threshold."""

    threshold: Fraction

    def sign(
        self, text_id: np.ndarray, elements: np.ndarray, sizes: np.ndarray
    ) -> KeyOccurrences:
        """Generate signatures for sets given as a flat array of hashed ``elements`` and per-set ``sizes``."""
        min_band = _size_band(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )
        bands_per_set = np.where(sizes > 0, _size_band(sizes) - min_band + 1, 0)
        set_idx = lengths_to_parent_indices(bands_per_set)
        band = concat_ranges(min_band, bands_per_set)
        size = sizes[set_idx]
        num_parts = self._parts(band)
        num_cells = num_parts * CELLS

        element = elements[concat_ranges(lengths_to_offsets(sizes)[set_idx], size)]
        cell_idx = np.repeat(lengths_to_offsets(num_cells)[:-1], size) + (
            (element & 0xFFFFFFFF) * np.repeat(num_cells, size) >> 32
        )
        cell_hashes = np.zeros((num_parts.sum(), CELLS), np.int64)
        np.add.at(cell_hashes.reshape(-1), cell_idx, element)
        subset_hashes = (cell_hashes.sum(axis=1, keepdims=True) - cell_hashes).reshape(
            -1
        )

        # The first difference in a part changes all but one of its signatures; a second can change the last one.
        max_distance = self._differences(size, band)
        max_changed = max_distance + (CELLS - 2) * np.minimum(max_distance, num_parts)
        set_band_idx = lengths_to_parent_indices(num_cells)
        is_nonempty = subset_hashes != 0
        prune_budget = (
            np.bincount(set_band_idx[is_nonempty], minlength=len(num_cells))
            - max_changed
            - 1
        )
        keep_mask = is_nonempty | (prune_budget < 0)[set_band_idx]
        signatures = mix64(
            subset_hashes
            + mix64(concat_ranges(0, num_cells) * BANDS + band[set_band_idx])
        )[keep_mask]
        set_band_idx = set_band_idx[keep_mask]
        return KeyOccurrences(
            text_id[set_idx][set_band_idx],
            (np.maximum(prune_budget, 0) * BANDS + band)[set_band_idx],
            signatures,
        )

    def _differences(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set and any similar set compared in this band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = np.where(
            _size_band(size) == band, size * denominator // numerator, 2**band - 1
        )
        return (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def _parts(self, band: np.ndarray) -> np.ndarray:
        min_parts = self._differences(2**band - 1, band) // 2 + 1
        return (min_parts * SPARE_FACTOR).astype(np.int64) + SPARE_PARTS


def rarest_groups(
    text_id: np.ndarray, tag: np.ndarray, count: np.ndarray, group: np.ndarray
) -> pa.RecordBatch:
    """Prune each set's most frequent shared signatures, up to its pruning budget.

    All sets prune in the same order, so similar sets both keep their rarest common signature. Returns each
    set's remaining candidate ``groups`` and a ``weight``, the total frequency of its remaining signatures.
    """
    order = np.lexsort([group, -count, tag, text_id])
    _, run_lengths = find_runs(text_id[order], tag[order])
    kept_indices = order[concat_ranges(0, run_lengths) >= tag[order] // BANDS]
    text_id = text_id[kept_indices]
    count = count[kept_indices]
    group = group[kept_indices]
    text_starts, _ = find_runs(text_id)
    group_starts, _ = find_runs(text_id, group)
    groups = to_list_array(group[group_starts], find_runs(text_id[group_starts])[1])
    return pa.record_batch(
        {
            "text_id": text_id[text_starts],
            "weight": np.add.reduceat(count, text_starts),
            "groups": groups,
        }
    )


def _size_band(size: np.ndarray) -> np.ndarray:
    return np.frexp(size)[1].astype(np.int64)
