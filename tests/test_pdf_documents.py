"""Tests for PDF tokenization, font support, and decoding of the sample files."""

from __future__ import annotations

import re
import shutil
import sys
import zlib
from contextlib import suppress

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shelfshare.config import PageLayout, Settings
from shelfshare.operators import grid
from shelfshare.plans import ingest
from shelfshare.plans.chain import Chain
from shelfshare.queries.documents import (
    decode_planogram_documents,
    pdf_scraping_job,
    unreadable_documents,
)
from shelfshare.sources import inputs, pdf_documents, pdf_text
from tests import tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.pdf_files import FONT, FONT_WIDTHS, build_pdf, stream


def make_text_object(text: bytes) -> bytes:
    return b"BT /F1 10 Tf 50 700 Td %s ET" % text


def extract_words(*fragments: bytes) -> list[tuple]:
    return [
        word[:3]
        for page in pdf_text.pages(build_pdf(b" ".join(fragments)))
        for word in pdf_text.words(page)
    ]


def test_splits_words_only_on_gaps_over_a_tenth_of_rendered_font_size():
    assert extract_words(make_text_object(b"[(a)-100(b)-101(c)400(d)] TJ")) == [
        (50, 100, "ab"),
        (62.01, 100, "cd"),
    ]
    scaled_text = b"2 0 0 2 0 0 cm BT /F1 10 Tf 6 300 Td (b) Tj -6 0 Td (a) Tj 12.1 0 Td (c) Tj ET"
    assert extract_words(scaled_text) == [(0, 200, "ab"), (24.2, 200, "c")]


def test_splits_words_on_spaces_character_spacing_and_baseline_changes():
    assert extract_words(make_text_object(b"-5 Tw (a b) Tj 1 Ts (c) Tj")) == [
        (60, 99, "c"),
        (50, 100, "a"),
        (55, 100, "b"),
    ]
    assert extract_words(make_text_object(b'9 TL 0 2 (ab) "')) == [
        (50, 109, "a"),
        (57, 109, "b"),
    ]
    assert extract_words(make_text_object(b"(a\\240b\\222) Tj")) == [
        (50, 100, "a\xa0b’")
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aé€(\\)%<0", min_size=1, max_size=6), min_size=1, max_size=8),
    st.randoms(),
)
def test_word_extraction_is_independent_of_character_draw_order(words, rng):
    line = " ".join(words)
    text_objects = [
        b"BT /F1 10 Tf %d 700 Td <%s> Tj ET"
        % (5 * index, character.encode("cp1252").hex().encode())
        for index, character in enumerate(line)
        if character != " "
    ]
    rng.shuffle(text_objects)
    assert extract_words(*text_objects) == [
        (5 * word.start(), 100, word[0]) for word in re.finditer(r"\S+", line)
    ]


def test_unreadable_files_are_quarantined_with_reason(spark, tmp_path, output):
    text = make_text_object(b"(123) Tj")
    type1_font = b"/Subtype /Type1 "
    custom_encoding = (
        b"<</BaseEncoding /WinAnsiEncoding /Differences [65 /one /two /three]>>"
    )
    # These files are intentionally unsupported or corrupt.
    invalid_files = {
        "differences": (
            build_pdf(
                make_text_object(b"(ABC) Tj"),
                font=type1_font + b"/Encoding " + custom_encoding + FONT_WIDTHS,
            ),
            "unknown_encoding",
        ),
        "linked": (
            build_pdf(
                text,
                font=type1_font + b"/Encoding 3 0 R" + FONT_WIDTHS,
                extra=custom_encoding,
            ),
            "unknown_encoding",
        ),
        "mac": (
            build_pdf(
                make_text_object(b"(caf\\216) Tj"),
                font=FONT.replace(b"WinAnsi", b"MacRoman"),
            ),
            "unknown_encoding",
        ),
        "mapped": (
            build_pdf(text, font=FONT + b"/ToUnicode 3 0 R"),
            "unknown_encoding",
        ),
        "undefined code": (build_pdf(make_text_object(b"<81> Tj")), "unknown_encoding"),
        "courier": (
            build_pdf(
                text, font=type1_font + b"/BaseFont /Courier /Encoding /WinAnsiEncoding"
            ),
            "unknown_widths",
        ),
        "letters only": (
            build_pdf(text, font=FONT.replace(b"Char 32", b"Char 65")),
            "unknown_widths",
        ),
        "drawn glyphs": (
            build_pdf(text, font=FONT.replace(b"Type1", b"Type3")),
            "unknown_font",
        ),
        "undeclared": (build_pdf(text, text.replace(b"F1", b"F2")), "unknown_font"),
        "nested": (build_pdf(make_text_object(b"(a(b(c))) Tj")), "unknown_content"),
        "mirrored": (build_pdf(b"1 0 0 -1 0 800 cm " + text), "rotated_content"),
        "shortened": (build_pdf(text + text).replace(text, b"", 1), "damaged"),
        "broken logo": (
            build_pdf(
                text, extra=stream(b"/Filter /FlateDecode", zlib.compress(text)[:-9])
            ),
            "damaged",
        ),
        "large": (build_pdf(text * 99), "too_large"),
    }
    unused_font_pdf = build_pdf(text, extra=b"<</Subtype /Type3>>").replace(
        b"/F1 5 0 R", b"/F1 5 0 R /F2 3 0 R"
    )
    files = [("any name", unused_font_pdf)] * 2 + [
        (name, content) for name, (content, _) in invalid_files.items()
    ]
    chain = Chain(
        spark,
        tables.write(tmp_path / "in", pog_files=files),
        Settings(PageLayout(max_file_bytes=3000)),
    )
    assert collect_sorted_rows(ingest.decode_delivered_files(chain, output)) == [
        ("any name", 1, 50, 100, "123")
    ]
    assert dict(collect_sorted_rows(output.read("quarantine/documents"))) == {
        name: reason for name, (_, reason) in invalid_files.items()
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.floats(0, 1),
            st.integers(0, 9),
            st.text("0123456789.-/()<>[]\\ RTQq", max_size=4),
        )
    )
)
def test_corrupt_pdf_does_not_fail_task(edits):
    # Intentionally corrupt the file, alternating between its page content and its structure.
    page = (
        b"q 1 0 0 1 5 5 cm "
        + make_text_object(b"[(a\\051)-9<42>] TJ 9 TL (c d) '")
        + b" Q"
    )
    content = build_pdf(page)
    for index, (relative_pos, delete_count, inserted) in enumerate(edits):
        before = content if index % 2 else page
        after = (
            before[: int(relative_pos * len(before))]
            + inserted.encode()
            + before[int(relative_pos * len(before)) + delete_count :]
        )
        page, content = (
            (page, after)
            if index % 2
            else (after, build_pdf(after, font=FONT.replace(b"500 " * 150, b"")))
        )
    pages = pdf_documents._split_into_pages(10**6, [pd.DataFrame([("a.pdf", content)])])
    assert sum(map(len, pdf_documents._decode_pages((60,), pages))) > 0


@pytest.mark.parametrize("cuts", [(), (20, 9000)])
def test_python_call_count_is_independent_of_word_length(cuts):
    def count_calls(word: bytes) -> int:
        (page,) = pdf_text.pages(
            build_pdf(make_text_object(b"(%s) Tj 0 -9 Td " % word * 20))
        )
        events, previous_profiler = [], sys.getprofile()
        sys.setprofile(
            lambda frame, event, _: events.append(
                (event, frame.f_globals.get("__package__"))
            )
        )
        try:
            tokens = [
                text
                for extracted_word in pdf_text.words(page)
                for _, text in pdf_documents._split_word(extracted_word, cuts)
            ]
        finally:
            sys.setprofile(previous_profiler)
        assert tokens == [word.decode()] * 20
        return events.count(("call", pdf_text.__package__))

    assert 0 < count_calls(b"ab" * 30) == count_calls(b"ab")


def test_handles_empty_strings_escapes_and_overprinting_at_column_boundary():
    assert extract_words(make_text_object(b"() Tj <> Tj [] TJ Tj")) == []
    assert extract_words(make_text_object(b"(\\(a(b)\\\\\\351) Tj <4 1 4> Tj")) == [
        (50, 100, "(a(b)\\éA@")
    ]
    (page,) = pdf_text.pages(build_pdf(make_text_object(b"(ab) Tj 0 0 Td (ac) Tj")))
    (word,) = pdf_text.words(page)
    assert pdf_documents._split_word(word, (55,)) == [
        (50, "a"),
        (55, "b"),
        (50, "a"),
        (55, "c"),
    ]


def test_builds_lines_from_decoded_pages_without_shuffle(spark):
    # Synthetic files: one appears three times, one has a corrupt second page, and two contain no text.
    table_pdf = build_pdf(
        make_text_object(b"(a b) Tj 0 -1 Td (c) Tj 0 -20 Td (d) Tj"),
        b"",
        make_text_object(b"(e) Tj"),
    )
    files = [
        *[("table", table_pdf)] * 3,
        ("broken", build_pdf(make_text_object(b"(f) Tj"), b"Q")),
        ("blank", build_pdf(b"")),
        ("null", None),
    ]
    decoded = pdf_documents.decode_documents(
        spark.createDataFrame(files, inputs.schema_to_ddl(inputs.FILES_SCHEMA))
    )
    lines_df = grid.build_grid(decoded.pages)
    assert (
        "Exchange hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(
        collect_sorted_rows(
            lines_df.selectExpr(*grid.LINE_KEY, "trim(array_join(cells, ' '))")
        )
    ) == [
        ("table", 1, 1, "a c b"),
        ("table", 1, 2, "d"),
        ("table", 3, 1, "e"),
    ]
    assert dict(collect_sorted_rows(decoded.unreadable)) == {
        "broken": "damaged",
        "blank": "no_text",
        "null": "not_a_pdf",
    }


def test_page_level_and_token_level_inputs_produce_same_grid(spark, tmp_path):
    # Synthetic tokens: duplicate, blank, null, out of bounds, and on adjacent baselines that merge into one line.
    edge_cases = [
        (5.0, 9.0, "a"),
        (5.0, 9.0, "a"),
        (5.0, 9.0, "a "),
        (6.0, 30.0, " "),
        (7.0, 40.0, None),
        (None, 9.0, "b"),
    ]
    edge_cases += [
        (float("inf"), 50.0, "c"),
        (8.0, float("nan"), "d"),
        *((99.0 - n, 60.0 + n, str(n)) for n in range(9)),
    ]
    rows = [
        *tables.edge_case_tokens(),
        *(("odd.pdf", 1, *word) for word in edge_cases),
        ("odd.pdf", 2, 1.0, 1.0, ""),
    ]
    tokens_df = Chain(spark, tables.write(tmp_path, pog_tokens=rows)).pog_tokens
    pages_df = tokens_df.groupBy(*grid.PAGE_KEY).agg(
        expr("collect_list(struct(x, y, token)) AS words")
    )
    assert_same_rows(
        grid.expand_cells_to_columns(grid.build_grid(pages_df)),
        grid.expand_cells_to_columns(grid.build_grid(tokens_df)),
    )


@pytest.fixture(scope="module")
def delivered(medium_chain) -> dict[str, bytes | None]:
    return dict(pd.read_parquet(f"{medium_chain}/pog_files.parquet").values)


@pytest.fixture(scope="module")
def decoded(spark, medium_chain) -> pd.DataFrame:
    return decode_planogram_documents(spark, medium_chain).toPandas()


def test_every_sample_file_is_decoded_or_quarantined(
    spark, medium_chain, delivered, decoded
):
    quarantined_paths = [
        path
        for path, _ in collect_sorted_rows(unreadable_documents(spark, medium_chain))
    ]
    assert sorted([*quarantined_paths, *decoded.file_path.unique()]) == sorted(
        delivered
    )
    assert (
        0 < len(quarantined_paths) < len(delivered) / 4
        and not decoded.duplicated().any()
    )


def test_absolutely_positioned_cells_decode_at_declared_coordinates(delivered, decoded):
    """Check cells with explicit coordinates, which can be read without tracking transforms or glyph widths."""
    checked_count = 0
    for path, words in decoded.groupby("file_path"):
        content = delivered[path]
        decoded_tokens = set(zip(words.x, words.y, words.token))
        height = float(re.search(rb"/MediaBox \[ ?0 0 \S+ ([\d.]+)", content)[1])
        for page in re.findall(rb"\bstream\n(.*?)\nendstream", content, re.S):
            with suppress(zlib.error):
                page = zlib.decompress(page)
            if page.startswith(b"BT") and b"/Form" not in content:
                cells = re.findall(
                    rb"\n1 0 0 1 ([1-5]\d\d) ([\d.]+) Tm \((\w+)[ )]", page
                )
                assert {
                    (float(x), round(height - float(y), 3), word.decode())
                    for x, y, word in cells
                } <= decoded_tokens
                checked_count += len(cells)
    assert checked_count > 1000
