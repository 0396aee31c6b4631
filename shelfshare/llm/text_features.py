"""Language-independent features that measure how closely a text resembles natural prose."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from shelfshare.llm.arrays import deduplicate_sequences, lengths_to_parent_indices
from shelfshare.llm.words import RollingHash, TokenizedTexts

PROSE_PUNCTUATION = ".,;:'\"()-"
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "prose_marks": PROSE_PUNCTUATION,
    "emphatic_marks": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION + "!?"
    ),
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 24


def extract_text_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute all features over each full text. Ratios with a zero denominator are 0, so no value is missing."""
    return (
        _extract_character_features(texts)
        | _extract_word_features(texts)
        | _extract_line_features(texts)
    )


def _extract_character_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    n_bytes = counts.sum(axis=1).clip(min=1)
    ratios = {
        name: counts[:, list(chars.encode())].sum(axis=1) / n_bytes
        for name, chars in CHARACTER_CLASSES.items()
    }
    return ratios | {"non_ascii": counts[:, 128:].sum(axis=1) / n_bytes}


def _extract_word_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = lengths_to_parent_indices(words.counts)

    def mean_per_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / words.counts.clip(min=1)

    def duplicate_ratio(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts - deduplicate_sequences(values, counts)[1]) / counts.clip(min=1)

    bigram_text_indices, bigram_starts = words.windows(2)
    return {
        "words": words.counts,
        "word_length": mean_per_word(text_indices, lengths),
        "short_words": mean_per_word(text_indices, lengths <= SHORT_WORD_BYTES),
        "long_words": mean_per_word(text_indices, lengths >= LONG_WORD_BYTES),
        "doubled_words": mean_per_word(
            bigram_text_indices, hashes[bigram_starts] == hashes[bigram_starts + 1]
        ),
        "repeated_words": duplicate_ratio(hashes, words.counts),
        "repeated_trigrams": duplicate_ratio(
            RollingHash(hashes)(words.windows(3)[1], 3), (words.counts - 2).clip(min=0)
        ),
    }


def _extract_line_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    features = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        if lines := [line for line in map(bytes.strip, text.split(b"\n")) if line]:
            n_punctuated = sum(
                line.endswith((b".", b"!", b"?", b'"')) for line in lines
            )
            features[row] = (
                len(text) / len(lines),
                1 - len(set(lines)) / len(lines),
                n_punctuated / len(lines),
            )
    return dict(zip(["line_length", "repeated_lines", "finished_lines"], features.T))
