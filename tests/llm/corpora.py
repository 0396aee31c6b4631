"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names of the operators' output and intermediate columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row_key row_key_ text_id copies copy found result digest size first root group hash text_hash document count".split(),
    *"row draw source rank target offset cuts shard Slot features quality Score predicted labels original".split(),
    *"n_words n_lines kept_text component_id n_shingles n_links leaks contaminated token_ids item_id".split(),
    "a.b",
    "two `words`",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts}))


def generate_words(seed: object, length: int, vocab_size: int = 10**6) -> list[str]:
    """Generate deterministic words from a seed. With the default vocabulary size, different seeds share no phrase."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng.random(), rng.randrange(2)
        )
    return words


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicates, extreme ids, mixed whitespace, and very long words and texts."""
    passage = generate_words("passage", 60)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "É é\u00a0no-break\u2003space \x1c\x00 \U0001f600",
        "x" * 300_000,
        "x" * 300_000 + "y",
        "again " * 5_000,
        text(generate_words("long", 150_000), passage),
        "\r\n\t".join(passage),
        text(passage).upper(),
    ]
    duplicate_row = (100, text(generate_words("twice", 50)))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (101, text(generate_words("first of one id", 50))),
        (101, text(generate_words("second of one id", 20), passage)),
        (None, text(passage)),
        (None, text(generate_words("no id", 50))),
        (None, None),
        (-5, text(passage[1:])),
        (2**63 - 1, text(passage[:-1])),
    ]


def shingles(body: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the set of word shingles in a text (reference implementation)."""
    words = body.lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    } - {()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
