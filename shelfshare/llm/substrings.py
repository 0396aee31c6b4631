"""Substring deduplication using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block. A window can only
be duplicated if its block is, which narrows the search from all windows to those around a few anchors:

1. Index the blocks and probe the index with every n-gram of the same length. A block that matches at
   another position is an anchor. A probe takes four bytes because it does not need its source position.
2. Extend each anchor left and right to every full window it represents. Windows are compared by a
   128-bit digest of their words, which also rejects false positives. Grouping by digest instead of
   comparing pairwise keeps the work linear even when a passage has a million copies.
3. Merge the verified windows into maximal duplicate spans.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfshare.llm.arrays import (
    from_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from shelfshare.llm.corpus import Corpus
from shelfshare.llm.frames import make_text_udf, unique_column_name, with_struct_fields
from shelfshare.llm.shared_keys import (
    NO_TEXT_ID,
    KeyOccurrences,
    create_exchange,
    find_shared_keys,
)
from shelfshare.llm.words import RollingHash, TokenizedTexts
from shelfshare.operators.joins import join_lookup

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame, window: int = 35, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including repeats within one document. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word
    indices, end exclusive) and ``kept_text``, which preserves the original whitespace if ``keep_layout`` is
    set and otherwise has a single space between words.

    Null text is treated as empty, and no words are removed from a text shorter than the window. Every row is
    a separate document regardless of its ``doc_id``, even if null, so repeated rows count as duplicates.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    exchange = create_exchange(corpus)
    block = (window + 1) // 2
    anchors_df = find_shared_keys(
        corpus.texts(),
        exchange,
        partial(_build_block_and_probe_keys, block),
        _collect_anchors,
        "text_id bigint, anchors array<bigint>",
    )
    spans_df = find_shared_keys(
        corpus.texts(anchors_df),
        exchange,
        partial(_hash_anchored_windows, block, window),
        partial(_merge_spans, window),
        f"text_id bigint, spans {SPANS_TYPE}",
    )
    matches_col = unique_column_name(docs, "found")
    annotated_df = corpus.annotate(
        join_lookup(corpus.catalogue, spans_df, ["text_id"], "left"), matches_col
    )
    remove_spans_udf = make_text_udf(
        partial(_remove_duplicate_spans, window, keep_layout),
        f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text binary",
    )
    annotated_df = with_struct_fields(
        annotated_df,
        remove_spans_udf("text", col(matches_col)["spans"], col(matches_col)["copies"]),
    )
    return annotated_df.drop(matches_col).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def _build_block_and_probe_keys(block: int, texts: pa.RecordBatch) -> KeyOccurrences:
    words = TokenizedTexts(texts["text"].to_pylist())
    text_indices, starts = words.windows(block)
    fingerprints = RollingHash(words.hashes())(starts, block)
    positions = starts - words.firsts[text_indices]
    is_block_start = positions % block == 0
    probes = fingerprints[~is_block_start]
    return KeyOccurrences(
        text_id=np.concatenate(
            [
                texts["text_id"].to_numpy()[text_indices[is_block_start]],
                np.full_like(probes, NO_TEXT_ID),
            ]
        ),
        tag=np.concatenate([positions[is_block_start], np.zeros_like(probes)]),
        key=np.concatenate([fingerprints[is_block_start], probes]),
    )


def _collect_anchors(text_id: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort([place, text_id])
    run_starts, counts = find_runs(text_id[order])
    return pa.record_batch(
        {
            "text_id": text_id[order[run_starts]],
            "anchors": to_list_array(place[order], counts),
        }
    )


def _hash_anchored_windows(
    block: int, window: int, texts: pa.RecordBatch
) -> KeyOccurrences:
    """Compute a digest for each window whose first complete block is an anchor."""
    words = TokenizedTexts(
        [b" ".join(text.split()) for text in texts["text"].to_pylist()]
    )
    anchors, counts = from_list_array(texts["anchors"])
    text_indices = lengths_to_parent_indices(counts)
    min_starts = np.maximum(anchors - block + 1, 0)
    window_counts = np.maximum(
        np.minimum(anchors, words.counts[text_indices] - window) - min_starts + 1, 0
    )
    text_indices = np.repeat(text_indices, window_counts)
    positions = concat_ranges(min_starts, window_counts)
    window_starts = words.firsts[text_indices] + positions
    byte_ranges = zip(
        words.starts[window_starts].tolist(),
        words.ends[window_starts + window - 1].tolist(),
    )
    digests = np.frombuffer(
        b"".join(
            [
                xxhash.xxh3_128_digest(words.data[start:end])
                for start, end in byte_ranges
            ]
        ),
        np.int64,
    )
    return KeyOccurrences(
        texts["text_id"].to_numpy()[text_indices],
        positions,
        digests[0::2],
        digests[1::2],
    )


def _merge_spans(window: int, text_id: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort([start, text_id])
    text_id, start = text_id[order], start[order]
    run_starts, run_lengths = find_runs(
        text_id, np.cumsum(np.diff(start, prepend=0) > window)
    )
    spans = pa.StructArray.from_arrays(
        [start[run_starts], start[run_starts + run_lengths - 1] + window],
        ["start", "end"],
    )
    span_offsets, span_counts = find_runs(text_id[run_starts])
    return pa.record_batch(
        {
            "text_id": text_id[run_starts[span_offsets]],
            "spans": to_list_array(spans, span_counts),
        }
    )


def _remove_duplicate_spans(
    window: int,
    keep_layout: bool,
    texts: list[bytes],
    found: pa.Array,
    copies: pa.Array,
) -> pa.Array:
    words = TokenizedTexts(texts)
    removed_spans = [spans or [] for spans in found.to_pylist()]
    kept_texts = list(texts)
    # Exact duplicates were searched as a single text, so mark each one as duplicated in full.
    for row in np.flatnonzero((copies.to_numpy() > 1) & (words.counts >= window)):
        removed_spans[row] = [{"start": 0, "end": int(words.counts[row])}]
    for row, spans in enumerate(removed_spans):
        if spans:
            kept_texts[row] = _strip_spans(texts[row], spans)
    columns = {
        "n_words": words.counts,
        "n_removed": pa.array(
            [
                sum(span["end"] - span["start"] for span in spans)
                for spans in removed_spans
            ],
            pa.int64(),
        ),
        "removed_spans": pa.array(removed_spans, ARROW_SPANS_TYPE),
        "kept_text": pa.array(
            (
                kept_texts
                if keep_layout
                else [b" ".join(text.split()) for text in kept_texts]
            ),
            pa.binary(),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in each span, along with their trailing whitespace."""
    word_starts = np.append(TokenizedTexts([text]).starts - 1, len(text))
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
