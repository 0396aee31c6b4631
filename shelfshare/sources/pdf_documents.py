"""Decode PDF planograms into words and their page coordinates.

Each file is first split into compressed pages. The pages are then repartitioned across the cluster and
decoded independently, so a very long document does not create a straggler task. Each decoded page is one row,
so downstream steps can process its words together without a shuffle.
"""

from __future__ import annotations

import pickle
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, zeroifnull

from shelfshare.config import PageLayout
from shelfshare.operators.grid import PAGE_KEY
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.operators.shuffles import repartition_by_key
from shelfshare.sources import pdf_text
from shelfshare.sources.listing import hidden_files
from shelfshare.workspace import materialize

PDF_GLOB = "*.[pP][dD][fF]"

# Exceptions raised when decoding a corrupt or unsupported file.
_DECODE_ERRORS = (ValueError, LookupError, ArithmeticError, RecursionError, zlib.error)
_PAGES_PER_BATCH, _WORDS_PER_BATCH = 256, 65_536
# Estimated compressed size of a word and its coordinates. Only used to choose the number of partitions.
_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class DecodedDocuments:
    """Result of decoding PDF files. Each file is either fully decoded or listed as unreadable."""

    # file_path, page_no, words: one row per page with text, where words is an array of (x, y, token) structs
    pages: DataFrame
    # file_path, reason
    unreadable: DataFrame

    @property
    def tokens(self) -> DataFrame:
        """One row per word: ``file_path, page_no, x, y, token``."""
        return self.pages.selectExpr(*PAGE_KEY, "inline(words)")


def decode_folder(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[float] = (),
    max_bytes: int = PageLayout.max_file_bytes,
) -> DecodedDocuments:
    """Recursively decode all ``*.pdf`` files in ``folder``. Files over ``max_bytes`` are rejected unopened."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=PDF_GLOB, recursiveFileLookup=True
    )
    size_ok = col("length") <= max_bytes
    docs = decode_documents(
        files.where(size_ok).selectExpr("path AS file_path", "content", "length"),
        cuts,
        max_bytes,
    )
    too_large = files.where(~size_ok).selectExpr("path", "'too_large'")
    hidden = hidden_files(spark, folder, ".pdf").selectExpr("path", "'hidden_name'")
    return DecodedDocuments(docs.pages, docs.unreadable.union(too_large).union(hidden))


def decode_documents(
    files: DataFrame,
    cuts: Sequence[float] = (),
    max_bytes: int = PageLayout.max_file_bytes,
) -> DecodedDocuments:
    """Decode rows of ``file_path`` and ``content``, deduplicated by path. See ``pdf_text`` for supported features.

    ``cuts`` are column boundaries: a word is split where its character midpoints fall in different columns. If a
    fragment starts before its column, ``x`` is clamped to the left edge. Coordinates are rounded to three decimals.

    The total input size is computed first, from the ``length`` column if present.
    """
    file_size = col("length") if "length" in files.columns else length("content")
    (total_bytes,) = files.agg(zeroifnull(F.sum(file_size))).first()
    pages = files.select("file_path", "content").mapInPandas(
        partial(_split_into_pages, max_bytes),
        "file_path string, page_no int, page binary, reason string",
    )
    partitioned = repartition_by_key(
        pages, PAGE_KEY, total_bytes // _BYTES_PER_WORD
    ).dropDuplicates(list(PAGE_KEY))
    schema = "file_path string, page_no int, x array<double>, y array<double>, token array<string>, reason string"
    decoded = materialize(partitioned.mapInPandas(partial(_decode_pages, cuts), schema))
    page_status = decoded.selectExpr(
        "file_path", "reason", "size(token) > 0 AS has_text"
    )
    reason = expr("coalesce(min(reason), if(any(has_text), NULL, 'no_text')) AS reason")
    unreadable = broadcast_if_small(
        page_status.groupBy("file_path").agg(reason).where("reason IS NOT NULL")
    )
    text_pages = decoded.where("size(token) > 0").selectExpr(
        *PAGE_KEY, "arrays_zip(x, y, token) AS words"
    )
    return DecodedDocuments(
        join_lookup(text_pages, unreadable, ["file_path"], "left_anti"), unreadable
    )


def _split_into_pages(
    max_bytes: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def iter_page_rows() -> Iterator[tuple]:
        for batch in batches:
            for path, content in batch.drop_duplicates().itertuples(index=False):
                reason = None
                try:
                    if len(content or b"") > max_bytes:
                        raise pdf_text.UnsupportedPdfError("too_large")
                    for page_no, page in enumerate(
                        pdf_text.pages(bytes(content or b"")), start=1
                    ):
                        yield path, page_no, pickle.dumps(page), None
                except _DECODE_ERRORS as error:
                    reason = _get_error_reason(error)
                # Page 0 is a file-level sentinel row, so files with no text are still reported.
                yield path, 0, None, reason

    return _batch_into_frames(iter_page_rows(), _PAGES_PER_BATCH)


def _decode_pages(
    cuts: Sequence[float], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def iter_decoded_rows() -> Iterator[tuple]:
        for batch in batches:
            for path, page_no, page, reason in batch.itertuples(index=False):
                xs, ys, tokens = [], [], []
                try:
                    for word in pdf_text.words(pickle.loads(page)) if page else ():
                        for x, text in _split_word(word, cuts):
                            xs.append(x)
                            ys.append(word.y)
                            tokens.append(text)
                except _DECODE_ERRORS as error:
                    reason = _get_error_reason(error)
                yield path, page_no, xs, ys, tokens, reason

    return _batch_into_frames(
        iter_decoded_rows(), _WORDS_PER_BATCH, weight=lambda row: 1 + len(row[2])
    )


def _split_word(word: pdf_text.Word, cuts: Sequence[float]) -> list[tuple[float, str]]:
    if not cuts:
        return [(word.x, word.text)]
    fragments, start = [], 0
    for col_index, group in groupby(
        [bisect_right(cuts, midpoint) for midpoint in word.midpoints]
    ):
        end = start + len(list(group))
        fragments.append(
            (
                max(word.x, float(cuts[col_index - 1])) if col_index else word.x,
                word.text[start:end],
            )
        )
        start = end
    return fragments


def _batch_into_frames(
    rows: Iterator[tuple],
    target_weight: int,
    weight: Callable[[tuple], int] = lambda row: 1,
) -> Iterator[pd.DataFrame]:
    batch, batch_weight = [], 0
    for row in rows:
        batch.append(row)
        batch_weight += weight(row)
        if batch_weight >= target_weight:
            yield pd.DataFrame(batch)
            batch, batch_weight = [], 0
    if batch:
        yield pd.DataFrame(batch)


def _get_error_reason(error: Exception) -> str:
    return str(error) if isinstance(error, pdf_text.UnsupportedPdfError) else "damaged"
