"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Repeatedly mark the longest run of unmarked words common to two texts as a tile in both, until no match
meets the minimum length. Tiles may appear in any order, so a passage with reordered sentences is still
covered, and no word is counted twice.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from shelfshare.llm.words import RollingHash


class Tile(NamedTuple):
    item_word: int
    text_word: int
    length: int


class UnmarkedPositions:
    """Candidate tile start positions in one text, with the number of consecutive unmarked words from each."""

    def __init__(self, fingerprints: RollingHash, starts: np.ndarray, end: int) -> None:
        self.fingerprints = fingerprints
        self.starts = starts
        self.room = end - starts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and fingerprints of unmarked windows of the given length."""
        starts = self.starts[self.room >= length]
        return starts, self.fingerprints(starts, length)

    def words(self, start: int, length: int) -> np.ndarray:
        return self.fingerprints.word_hashes[start : start + length]

    def mark(self, start: int, length: int) -> None:
        truncated_lengths = np.minimum(self.room, start - self.starts)
        self.room = np.where(self.starts < start + length, truncated_lengths, self.room)


def find_greedy_tiles(
    item: UnmarkedPositions, text: UnmarkedPositions, min_length: int
) -> list[Tile]:
    """Return the tiles, longest first. Ties are broken by earliest position in the item, then in the text."""
    tiles = []
    length = int(min(item.room.max(initial=0), text.room.max(initial=0)))
    while length >= min_length:
        if tile := _find_first_match(item, text, length):
            tiles.append(tile)
            item.mark(tile.item_word, length)
            text.mark(tile.text_word, length)
        else:
            # A match contains matches of all shorter lengths, so binary search can find the next length.
            shorter_lengths = range(min_length, length)
            length = (
                min_length
                - 1
                + bisect_left(
                    shorter_lengths,
                    True,
                    key=lambda n: not _find_first_match(item, text, n),
                )
            )
    return tiles


def _find_first_match(
    item: UnmarkedPositions, text: UnmarkedPositions, length: int
) -> Tile | None:
    item_starts, item_hashes = item.windows(length)
    text_starts, text_hashes = text.windows(length)
    for i in np.flatnonzero(np.isin(item_hashes, text_hashes, kind="sort")):
        for text_start in text_starts[text_hashes == item_hashes[i]]:
            if np.array_equal(
                item.words(item_starts[i], length), text.words(text_start, length)
            ):
                return Tile(int(item_starts[i]), int(text_start), length)
    return None
