"""Detect licence notices and SPDX tags in a single Aho-Corasick pass over each text's words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from shelfshare.llm.frames import make_text_udf, with_struct_fields
from shelfshare.llm.license_expressions import LICENSE_FAMILIES, LicenseTerms, evaluate
from shelfshare.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

# Phrases whose occurrences are counted, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SPDX_TAG = "spdx license identifier"
# Words allowed between two notices in one statement, as in "the MIT license or, at your option, the ...".
FILLER_WORDS = frozenset(
    "a at either gnu of option terms the under v version your".split()
)

FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
_NORMALIZATION_TABLE = bytes(
    byte if LETTERS_AND_DIGITS[byte] else ord(" ") for byte in range(256)
).lower()
_TAG_TOKEN_PATTERN = re.compile(rb"[ \t:]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


class PhraseMatch(NamedTuple):
    """A matched phrase spanning word indices ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    phrase: str


def scan_licenses(
    docs: DataFrame, base_phrases: Mapping[str, str] = BASE_PHRASES
) -> DataFrame:
    """Add the licences detected in each text and a restriction score.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The added columns are:

    - ``n_words``: the word count;
    - ``n_base``: the number of ``base_phrases`` matches, including overlapping ones;
    - ``first_word``, ``last_word``: the starting word indices of the first and last of those matches, or null;
    - ``base_labels``: the labels of those matches;
    - ``labels``: ``base_labels`` plus the families of all other notices and ``SPDX-License-Identifier`` tags;
    - ``score``: the highest restriction of any statement, from 0.1 for public domain to 1 for reserved rights
      or an unrecognized tag. It is 0 if the text has no licence statement.

    Null text is treated as empty. Rows are scanned independently, so ids and duplicates do not affect the result.
    """
    scanner = LicenseScanner(base_phrases)
    scan_udf = make_text_udf(
        lambda texts: pa.array(map(scanner.scan, texts), FINDINGS_TYPE),
        from_arrow_type(FINDINGS_TYPE),
    )
    return with_struct_fields(docs, scan_udf("text"))


class LicenseScanner:
    """Matches all licence phrases using a lazily built Aho-Corasick automaton."""

    def __init__(self, base_phrases: Mapping[str, str]) -> None:
        self._base = {
            _join_padded_words(_split(phrase.encode())): label
            for phrase, label in base_phrases.items()
        }
        self._notices = {
            f" {phrase} ": label
            for label, family in LICENSE_FAMILIES.items()
            for phrase in family.phrases
        }

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return a tuple matching ``FINDINGS_TYPE``."""
        words = _split(text)
        hits = list(self._hits(_join_padded_words(words)))
        base_positions = [hit.start for hit in hits if hit.phrase in self._base]
        base_labels = {
            self._base[hit.phrase] for hit in hits if hit.phrase in self._base
        }
        statements, tag_word_indices = _parse_spdx_tags(text, hits)
        statements += self._statements_in_prose(
            words, [hit for hit in hits if hit.end - 1 not in tag_word_indices]
        )
        labels = base_labels.union(*(terms.labels for terms in statements))
        score = max((terms.restriction for terms in statements), default=0.0)
        first_word = min(base_positions, default=None)
        last_word = max(base_positions, default=None)
        return (
            len(words),
            len(base_positions),
            first_word,
            last_word,
            sorted(base_labels),
            sorted(labels),
            score,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in {*self._base, *self._notices, f" {SPDX_TAG} "}:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        return automaton

    def _hits(self, padded_text: str) -> Iterator[PhraseMatch]:
        prev_offset, word_count = 0, 0
        for end_offset, phrase in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield PhraseMatch(word_count - phrase.count(" ") + 1, word_count, phrase)

    def _statements_in_prose(
        self, words: list[bytes], hits: list[PhraseMatch]
    ) -> Iterator[LicenseTerms]:
        """Evaluate notices joined by "and" or "or" as one expression. On overlap, use the leftmost-longest match."""
        expressions, prev_end = [], 0
        for hit in sorted(
            (hit for hit in hits if hit.phrase in self._notices),
            key=lambda hit: (hit.start, -hit.end),
        ):
            if hit.start < prev_end:
                continue
            conjunction = (
                _parse_conjunction(words[prev_end : hit.start]) if expressions else None
            )
            if conjunction:
                expressions[-1] += [conjunction, self._notices[hit.phrase]]
            else:
                expressions.append([self._notices[hit.phrase]])
            prev_end = hit.end
        return map(evaluate, expressions)


def _split(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_conjunction(gap_words: list[bytes]) -> str | None:
    words = [
        word
        for word in _join_padded_words(gap_words).split(" ")[1:-1]
        if word not in FILLER_WORDS and not word.isdigit()
    ]
    return words[0] if words in (["and"], ["or"]) else None


def _parse_spdx_tags(
    text: bytes, hits: list[PhraseMatch]
) -> tuple[list[LicenseTerms], set[int]]:
    """Return the licence terms of each SPDX tag and the word indices consumed by their expressions.

    Expressions are parsed from the raw text because normalization strips hyphens and parentheses.
    """
    last_word_indices = [hit.end - 1 for hit in hits if hit.phrase == f" {SPDX_TAG} "]
    consumed_indices = set()
    if not last_word_indices:
        return [], consumed_indices
    words = TokenizedTexts([text], LETTERS_AND_DIGITS)

    def iter_tokens(position: int) -> Iterator[str]:
        while token := _TAG_TOKEN_PATTERN.match(words.data, position):
            consumed_indices.update(range(*words.starts.searchsorted(token.span())))
            yield token[1].decode().lower()
            position = token.end()

    return [
        evaluate(iter_tokens(position))
        for position in words.ends[last_word_indices].tolist()
    ], consumed_indices
