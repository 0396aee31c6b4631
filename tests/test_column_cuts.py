"""Accuracy of inferred column boundaries in assigning sample document tokens to the correct cells."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from shelfshare.config import PageLayout
from shelfshare.queries.documents import guess_column_cuts
from tests import tables

SOURCES = ("pog_tokens", "layout_tokens")


def assign_line_numbers(tokens: pd.DataFrame) -> pd.DataFrame:
    words = (
        tokens[tokens.token.fillna("").str.strip(" ") != ""]
        .drop_duplicates()
        .sort_values(["page_no", "y"])
    )
    return words.assign(
        line=((words.y.diff() > 2) | (words.page_no.diff() != 0)).cumsum()
    )


def header_line_mask(tokens: pd.DataFrame) -> pd.Series:
    return (
        (tokens.token == "UPC#")
        .groupby([tokens.file_path, tokens.page_no, tokens.y])
        .transform("any")
    )


def expected_column_boundaries(source: str, tokens: pd.DataFrame) -> np.ndarray:
    if source == "pog_tokens":
        return np.array(PageLayout().cuts)
    is_complete_line = (
        (tokens.token.fillna("").str.strip() != "")
        .groupby([tokens.page_no, tokens.y])
        .transform("all")
    )
    return np.unique(
        tokens.x[
            header_line_mask(tokens)
            & is_complete_line
            & (tokens.token != "Description")
        ]
    )[1:]


def shift_of(path: str) -> float:
    return zlib.crc32(path.encode()) % 1500 / 7 - 20


def shift_and_obfuscate_headers(tokens: pd.DataFrame) -> pd.DataFrame:
    """Shift each file's tokens horizontally and replace the header text with hashed labels."""
    obfuscated = tokens.token.map(
        lambda word: word.strip() and f"H{zlib.crc32(word.encode()) % 97}",
        na_action="ignore",
    )
    x = tokens.x + tokens.file_path.map(shift_of)
    return tokens.assign(
        x=x, token=tokens.token.mask(header_line_mask(tokens), obfuscated)
    )


@pytest.mark.parametrize("disguise", [False, True])
def test_infers_correct_column_boundaries_for_most_documents(
    spark, medium_chain, tmp_path, disguise
):
    tokens_by_source = {
        source: pd.read_parquet(f"{medium_chain}/{source}.parquet")
        for source in SOURCES
    }
    for source, tokens in tokens_by_source.items():
        (shift_and_obfuscate_headers(tokens) if disguise else tokens).to_parquet(
            tmp_path / f"{source}.parquet"
        )
    inferred_cuts = (
        guess_column_cuts(spark, str(tmp_path)).toPandas().sort_values("cut_no")
    )
    for source, tokens in tokens_by_source.items():
        correct_per_file = []
        for path, file_tokens in tokens.groupby("file_path"):
            words, expected_cuts = assign_line_numbers(
                file_tokens
            ), expected_column_boundaries(source, file_tokens)
            file_cuts = inferred_cuts[
                (inferred_cuts.source == source) & (inferred_cuts.file_path == path)
            ]
            words["true"] = np.searchsorted(expected_cuts, words.x, "right")
            words["guessed"] = np.searchsorted(
                file_cuts.x, words.x + disguise * shift_of(path), "right"
            )
            assert (
                file_cuts.cut_no.tolist() == list(range(1, len(file_cuts) + 1))
                and (np.diff(file_cuts.x) > 0).all()
            )
            assert file_cuts.support.tolist() == [
                words.line[words.guessed == cell].nunique() for cell in file_cuts.cut_no
            ]
            full_line_words = words[
                words.groupby("line").true.transform("nunique")
                == max(len(expected_cuts) + 1, 2)
            ]
            if len(full_line_words):
                correct_per_file.append(
                    len(file_cuts) == len(expected_cuts)
                    and (full_line_words.true == full_line_words.guessed).mean() >= 0.99
                )
            elif words.groupby("page_no").line.nunique().max() <= 3:
                assert file_cuts.empty
        assert np.mean(correct_per_file) >= 0.95


def test_title_and_footer_only_pages_have_no_column_boundaries(spark, tmp_path):
    title_tokens = [
        token
        for page_no in range(1, 5)
        for token in tables.page("blank.pdf", page_no, [["Shelf 1 of 4 left"]])
    ]
    for source in SOURCES:
        tables.write_raw_table_file(
            tmp_path / f"{source}.parquet", "pog_tokens", title_tokens
        )
    assert guess_column_cuts(spark, str(tmp_path)).isEmpty()
