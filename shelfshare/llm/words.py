"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from shelfshare.llm.arrays import (
    deduplicate_sequences,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Lookup tables marking which byte values belong to a word. Non-ASCII bytes always do.
NOT_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The base must be odd so that its powers are invertible modulo 2**64.
HASH_BASE = 0x2545F4914F6CDD1D
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)


class TokenizedTexts:
    """A batch of UTF-8 texts tokenized into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index ``firsts[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes = NOT_WHITESPACE
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths
        long_word_indices = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(chunks + offsets * HASH_BASE))
        return mix64(hashes)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram that lies within a single text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(self.firsts, counts)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return strided_view[starts] << 8 * np.maximum(8 - lengths, 0)


class RollingHash:
    """Karp-Rabin rolling hash that fingerprints any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        self.word_hashes = word_hashes
        self._sums = lengths_to_offsets(
            word_hashes * _powers(HASH_BASE, len(word_hashes))
        )
        self._inverses = _powers(INVERSE_HASH_BASE, len(word_hashes))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def build_shingle_sets(
    texts: Sequence[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and their count, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = RollingHash(words.hashes())(
        concat_ranges(words.firsts, counts), np.repeat(lengths, counts)
    )
    return deduplicate_sequences(shingles, counts)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)
