from __future__ import annotations

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest

from shelfshare import cli
from shelfshare.config import ITEM_MASTER_SHEET, PageLayout, Settings
from shelfshare.plans import extraction, ingest
from shelfshare.plans.chain import Chain
from shelfshare.queries.documents import pdf_scraping_job, unreadable_documents
from shelfshare.sources import inputs, pdf_text
from shelfshare.sources.csv_workbooks import read_workbook_folders
from shelfshare.sources.pdf_documents import decode_folder
from tests import tables
from tests.comparing import collect_sorted_rows
from tests.pdf_files import build_pdf, stream


def test_read_input_raises_on_missing_columns(spark, odd_chain):
    with pytest.raises(
        inputs.InputError, match=r"lacks the columns \['brand', 'width'\]"
    ):
        inputs.read_input(
            spark, f"{odd_chain}/shelf_positions.parquet", inputs.ITEMS_SCHEMA
        )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        'note,pog_name,desc9,dbkey,store_number\nx," a,""b""\nc","",,007\nx,,N,1,2\n'
    )
    chain = Chain(spark, locations={"store_planograms": str(tmp_path / "stores.csv")})
    assert collect_sorted_rows(chain.store_planograms) == [
        (2, 1, "N", None),
        (7, None, "", ' a,"b"\nc'),
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_csv_sheets_round_trip_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic cell values containing CSV special characters.
    cell_values = [
        "",
        " 007 ",
        "é,è",
        '"',
        'a "b"\n\n"c',
        "\r\n",
        "x\r",
        "\\",
        'long ""\n' * 30,
        "y" * 300,
    ]
    rng = random.Random(0)
    rows = [rng.choices(cell_values, k=rng.randrange(4)) for _ in range(40)]
    path = tmp_path / "Région 100% A+B" / " 1%2F2 v1.5 .CSV"
    path.parent.mkdir()
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)
    assert collect_sorted_rows(read_workbook_folders(spark, str(tmp_path)).rows) == [
        ("Région 100% A+B", " 1/2 v1.5 ", row_no, cells or [""])
        for row_no, cells in enumerate(rows)
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "61"])
def test_inch_marks_are_literal_and_unreadable_sheets_exclude_whole_workbook(
    tmp_path, output, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    cells = ['3.5" wide', '4"', '2" x 3"', "x", '"5"" deep,\n"', '"\n"', '""']
    rng = random.Random(0)
    csv_text = "".join(",".join(rng.choices(cells, k=2)) + "\n" for _ in range(40))
    sheets = {
        "loose/a": csv_text,
        "open/a": 'x\n"y\nz\n',
        "open/b": "x\n",
        "hidden/_Zorvi": "x\n",
        "hidden/b": "x\n",
    }
    for name, text in sheets.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    rows = collect_sorted_rows(ingest.ingest_workbooks(str(tmp_path / "in"), output))
    assert rows == [
        ("loose", "a", *record)
        for record in enumerate(csv.reader(csv_text.splitlines(keepends=True)))
    ]
    quarantined = collect_sorted_rows(output.read("quarantine/sales_sheets"))
    assert quarantined == [
        ("hidden", "_Zorvi", "hidden_name"),
        ("open", "a", "unclosed_quote"),
    ]


def test_item_sheet_layout_and_width_pattern_are_configurable(spark, tmp_path, output):
    (tmp_path / "in" / "master").mkdir(parents=True)
    (tmp_path / "in/master/items.csv").write_text('Make,EAN,Size\nZorvi,007,3"\n,,\n')
    settings_path = tmp_path / "review.toml"
    settings_path.write_text(
        '[items]\nheader_row = 0\nwidth_pattern = "[0-9]+"\nheadings = {upc = "EAN", brand = "Make", width = "Size"}'
    )
    cli.main(
        [
            "ingest-items",
            str(tmp_path / "in"),
            "--output",
            output.root,
            "--settings",
            str(settings_path),
        ]
    )
    assert collect_sorted_rows(
        Chain(spark, output.root, Settings.from_toml(settings_path)).items
    ) == [("007", "ZORVI", '3"', 3)]


def test_item_master_and_store_list_are_detected_by_headers(tmp_path, output):
    (tmp_path / "export" / "master").mkdir(parents=True)
    (tmp_path / "export/master/items.csv").write_text(
        "Dimensions\nWidth,Height,UPC,Brand\nin,in\n2.5 in,4,007,Zorvi\n"
    )
    (tmp_path / "export/master/stores.csv").write_text(
        "name,dbkey,Store Number,Desc9\nFour foot,101, 7 ,North\nEnd\n"
    )
    input_dir = str(tmp_path / "export")
    items_df = ingest.ingest_item_master(
        input_dir, output, Settings(items=replace(ITEM_MASTER_SHEET, skip_rows=(2,)))
    )
    assert collect_sorted_rows(items_df) == [("007", "Zorvi", "2.5 in")]
    ingest.ingest_store_list(input_dir, output)
    assert collect_sorted_rows(Chain(output.spark, output.root).store_list) == [
        (7, 101, "North", "Four foot")
    ]
    with pytest.raises(ValueError, match="no sheet has the headings"):
        ingest.ingest_item_master(
            input_dir, output, Settings(items=replace(ITEM_MASTER_SHEET, header_row=0))
        )


@pytest.mark.parametrize("job", [ingest.ingest_documents, ingest.ingest_workbooks])
def test_ingest_raises_when_directory_has_no_matching_files(odd_chain, output, job):
    with pytest.raises(inputs.InputError, match="holds no files"):
        job(odd_chain, output)


def test_write_does_not_overwrite_unmanaged_files(spark, output):
    unmanaged_file = Path(output.path("space/notes.txt"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        output.write("space", spark.range(1))
    assert unmanaged_file.read_text() == "keep"


def test_documents_are_fully_decoded_or_quarantined(tmp_path, output):
    first_page = b"BT /F1 10 Tf 12 TL 50 700 Td (Long Text) Tj 100 0 Td [(D\\351)5(l)-300(\\(x\\))] TJ <4F4B> ' ET"
    second_page = b"q 2 0 0 2 10 0 cm BT /F1 5 Tf 1 0 0 1 20 300 Tm (scaled) Tj ET Q BT /F1 5 Tf 5 5 Td (plain) Tj ET"
    # All files except the first are intentionally corrupt or unsupported.
    files = {
        "deep/good-1.PDF": build_pdf(first_page, second_page),
        "text.pdf": b"hello",
        "cut.pdf": build_pdf(first_page)[:90],
        "locked.pdf": build_pdf(first_page, extra=b"<</Encrypt 9 0 R>>"),
        "sideways.pdf": build_pdf(
            first_page, b"BT /F1 5 Tf 0 1 -1 0 5 5 Tm (up) Tj ET"
        ),
        "drawing.pdf": build_pdf(b"0 0 m 9 9 l S"),
        "formless.pdf": build_pdf(first_page + b" /Fm1 Do"),
        "_drafts/good-2.pdf": build_pdf(first_page),
        "notes.txt": b"not a document",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    tokens_df = ingest.ingest_documents(
        str(tmp_path / "in"), output, Settings(page=PageLayout(guess_cuts=True))
    )
    assert tokens_df.dtypes == list(inputs.TOKENS_SCHEMA.items())
    assert collect_sorted_rows(tokens_df, "page_no", "y", "x", "token") == [
        (1, 100, 50, "Long"),
        (1, 100, 75, "Text"),
        (1, 100, 150, "Dél"),
        (1, 100, pytest.approx(150 + 3 * 5 - 0.05 + 3), "(x)"),
        (1, 112, 150, "OK"),
        (2, 200, 50, "scaled"),
        (2, 795, 5, "plain"),
    ]
    assert {
        path.rsplit("/")[-1]: reason
        for path, reason in collect_sorted_rows(output.read("quarantine/documents"))
    } == {
        "text.pdf": "not_a_pdf",
        "cut.pdf": "damaged",
        "locked.pdf": "encrypted",
        "sideways.pdf": "rotated_content",
        "drawing.pdf": "no_text",
        "formless.pdf": "damaged",
        "good-2.pdf": "hidden_name",
    }
    oversized = decode_folder(output.spark, str(tmp_path / "in" / "deep"), max_bytes=99)
    assert collect_sorted_rows(oversized.unreadable, "reason") == [("too_large",)]


def extract_words(pdf_bytes: bytes) -> list[tuple]:
    return [
        (word.x, word.y, word.text.encode())
        for page in pdf_text.pages(pdf_bytes)
        for word in pdf_text.words(page)
    ]


def test_applies_large_text_offsets_and_ignores_comments_and_rotated_graphics():
    page = b"q 0 1 -1 0 5 5 cm 0 0 m 9 9 l S Q % (not text) Tj\nBT /F1 10 Tf 50 700 Td [(A)-10000(B)-10000(C)] TJ ET"
    assert extract_words(build_pdf(page)) == [
        (50, 100, b"A"),
        (155, 100, b"B"),
        (260, 100, b"C"),
    ]


def test_form_xobject_text_position_uses_both_matrices_and_font_widths():
    form_header = (
        b"/Subtype /Form /Matrix [2 0 0 2 4 0] /Resources <</Font <</F1 4 0 R>> >>"
    )
    form = stream(form_header, b"BT /F1 10 Tf 10 300 Td (!! !) Tj ET")
    form += b"\nendobj\n4 0 obj <</Subtype /TrueType /Encoding /WinAnsiEncoding /FirstChar 32 /Widths [100 900]>>"
    pdf_bytes = build_pdf(
        b"1 0 0 1 0 -6 cm /Fm1 Do", extra=form, resources=b"/XObject <</Fm1 3 0 R>>"
    )
    assert extract_words(pdf_bytes) == [(24, 206, b"!!"), (62, 206, b"!")]


def test_scraping_splits_adjacent_cells_and_skips_corrupt_file_with_same_name(
    spark, tmp_path, output, empty_chain
):
    lines = [
        tables.PLANOGRAM_HEADERS,
        tables.line("1" * 14 + "0001", "", "4"),
        tables.line("2", "0003", "15"),
    ]
    tokens = tables.page("", 1, [*lines, tables.line("3", "0002", "n/a")])
    text_operators = (
        b"1 0 0 1 %f %f Tm (%s) Tj" % (x, 800 - y, word.encode())
        for _, _, x, y, word in tokens
    )
    valid_file = (
        "a/spreads-7.pdf",
        build_pdf(b"BT /F1 5 Tf %s ET" % b" ".join(text_operators)),
    )
    # The last two files are intentionally invalid.
    files = [
        valid_file,
        valid_file,
        ("b/spreads-7.pdf", valid_file[1][:-9]),
        ("b/spreads-8.pdf", None),
    ]
    input_dir = tables.write(
        tmp_path / "in",
        pog_files=files,
        item_master=tables.worked_example_rows()["item_master"],
    )
    space_df = extraction.scrape_space(Chain(spark, input_dir), output)
    assert collect_sorted_rows(space_df) == [
        (7, "ACME", valid_file[0], 10, 0.25),
        (7, "CORE", valid_file[0], 30, 0.75),
    ]
    assert collect_sorted_rows(output.read("quarantine/lines"), "upc") == [("0002",)]
    assert collect_sorted_rows(unreadable_documents(spark, input_dir)) == [
        (files[2][0], "damaged"),
        (files[3][0], "not_a_pdf"),
    ]
    assert pdf_scraping_job(spark, empty_chain).isEmpty()
