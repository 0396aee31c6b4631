"""Match texts against a bounded set of benchmark items using seed n-grams, then greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfshare.llm.arrays import (
    find_in_sorted,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from shelfshare.llm.tiling import UnmarkedPositions, find_greedy_tiles
from shelfshare.llm.words import LETTERS_AND_DIGITS, RollingHash, TokenizedTexts

TILE_TYPE = pa.struct(
    {"item_word": pa.int64(), "text_word": pa.int64(), "length": pa.int64()}
)
LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(TILE_TYPE)}
    )
)

_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for reporting a benchmark item as leaked."""

    min_coverage: float
    min_tile: int
    min_words: int

    def seed_lengths(self, n_words: np.ndarray) -> np.ndarray:
        """Return the seed length in words for each item size. This is also the minimum tile length."""
        return np.minimum(n_words, self.min_tile)


class NormalizedTexts:
    """Tokenized texts, lowercased and stripped of punctuation. In unspaced scripts, each character is a word."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        normalized = pc.utf8_lower(pa.array(texts, pa.binary()).view(pa.string()))
        normalized = pc.replace_substring_regex(
            pc.replace_substring_regex(normalized, _SEPARATOR_PATTERN, " "),
            _UNSPACED_SCRIPT_PATTERN,
            r" \0 ",
        )
        self.words = TokenizedTexts(
            normalized.view(pa.binary()).to_pylist(), LETTERS_AND_DIGITS
        )
        self.rolling = RollingHash(self.words.hashes())

    def item_seeds(
        self, config: MatchConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each seed's text index, start position and fingerprint, treating the texts as benchmark items."""
        lengths = config.seed_lengths(self.words.counts)
        counts = np.where(
            self.words.counts >= config.min_words, self.words.counts - lengths + 1, 0
        )
        text_indices = lengths_to_parent_indices(counts)
        starts = concat_ranges(self.words.firsts, counts)
        return text_indices, starts, self.rolling(starts, lengths[text_indices])

    def sifted(
        self, lengths: Sequence[int], bloom_filter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams of the given lengths that pass the Bloom filter, in the same format as ``item_seeds``."""
        candidates = [np.zeros((3, 0), np.int64)]
        for length in lengths:
            text_indices, starts = self.words.windows(length)
            fingerprints = self.rolling(starts, length)
            byte_indices, bit_masks = _bloom_bit_positions(fingerprints, bloom_filter)
            hits = np.flatnonzero(bloom_filter[byte_indices] & bit_masks)
            candidates.append(
                np.stack([text_indices[hits], starts[hits], fingerprints[hits]])
            )
        candidates = np.hstack(candidates)
        return tuple(candidates.take(np.argsort(candidates[1], kind="stable"), axis=1))


class SeedIndex:
    """Joins texts to benchmark items on shared seeds and tiles the pairs with sufficient seed coverage."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[bytes],
        config: MatchConfig,
    ) -> None:
        self._item_ids = item_ids
        self._texts = texts
        self._matching = config

    def leaks(self, texts: list[bytes]) -> pa.Array:
        """Return the leaked benchmark items in each text as a ``LEAKS_TYPE`` array."""
        normalized = NormalizedTexts(texts)
        seeds = self._seeds
        text_indices, starts, fingerprints = normalized.sifted(
            seeds.lengths, seeds.sieve
        )
        hits = seeds.among(fingerprints)
        leaks = [[] for _ in texts]
        for offset, count in zip(*find_runs(text_indices[hits])):
            text_hits = hits[offset : offset + count]
            text_idx = text_indices[hits[offset]]
            text_offset = int(normalized.words.firsts[text_idx])
            for item_idx, item_starts in self._promising_items(
                np.unique(fingerprints[text_hits])
            ):
                unmarked = UnmarkedPositions(
                    normalized.rolling,
                    starts[text_hits],
                    text_offset + normalized.words.counts[text_idx],
                )
                leaks[text_idx] += self._tile(
                    item_idx, item_starts, unmarked, text_offset
                )
        return pa.array(leaks, LEAKS_TYPE)

    @cached_property
    def _seeds(self) -> _Seeds:
        return _Seeds(NormalizedTexts(self._texts), self._matching)

    def _promising_items(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Select candidates by seed coverage, an upper bound on tile coverage as every tiled word is in a shared seed."""
        hits = find_in_sorted(self._seeds.fingerprints, fingerprints)
        max_seed_length = self._matching.min_tile
        hits = hits[np.argsort(self._seeds.starts[hits])]
        items = self._seeds.items[hits]
        starts = self._seeds.starts[hits]
        offsets, counts = find_runs(items)
        covered_words = np.diff(starts, prepend=0).clip(max=max_seed_length)
        covered_words[offsets] = max_seed_length
        is_candidate = (
            np.add.reduceat(covered_words, offsets)
            / self._seeds.words.counts[items[offsets]]
            >= self._matching.min_coverage
        )
        return (
            (items[offset], starts[offset : offset + count])
            for offset, count in zip(offsets[is_candidate], counts[is_candidate])
        )

    def _tile(
        self,
        item_idx: int,
        starts: np.ndarray,
        text_positions: UnmarkedPositions,
        text_offset: int,
    ) -> list[tuple]:
        item_offset = int(self._seeds.words.firsts[item_idx])
        n_words = int(self._seeds.words.counts[item_idx])
        min_length = int(self._matching.seed_lengths(n_words))
        tiles = find_greedy_tiles(
            UnmarkedPositions(self._seeds.rolling, starts, item_offset + n_words),
            text_positions,
            min_length,
        )
        coverage = sum(tile.length for tile in tiles) / n_words
        relative_tiles = [
            (tile.item_word - item_offset, tile.text_word - text_offset, tile.length)
            for tile in tiles
        ]
        return (
            [(self._item_ids[item_idx], coverage, relative_tiles)]
            if coverage >= self._matching.min_coverage
            else []
        )


class _Seeds:
    """Benchmark item seeds, sorted by fingerprint."""

    def __init__(self, items: NormalizedTexts, config: MatchConfig) -> None:
        self.words = items.words
        self.rolling = items.rolling
        item_indices, starts, fingerprints = items.item_seeds(config)
        order = np.argsort(fingerprints)
        self.fingerprints = fingerprints[order]
        self.items = item_indices[order]
        self.starts = starts[order]
        self.lengths = np.unique(
            config.seed_lengths(self.words.counts[item_indices])
        ).tolist()
        self.sieve = np.zeros(2 ** (len(order).bit_length() + 2), np.uint8)
        np.bitwise_or.at(self.sieve, *_bloom_bit_positions(fingerprints, self.sieve))

    def among(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that match a seed."""
        insertion_points = np.searchsorted(self.fingerprints, fingerprints)
        return np.flatnonzero(
            self.fingerprints.take(insertion_points, mode="clip") == fingerprints
        )


def _bloom_bit_positions(
    fingerprints: np.ndarray, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's byte index and bit mask. The Bloom filter's length must be a power of two."""
    return (fingerprints >> 3) & (len(bloom_filter) - 1), np.uint8(1) << (
        fingerprints.astype(np.uint8) & 7
    )
