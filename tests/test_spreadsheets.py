"""Tests for XLSX reading and writing, with helpers that use only a zip reader and an XML parser."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from shelfshare.operators.units import UNIT_KEY
from shelfshare.plans import ingest
from shelfshare.sources import xlsx
from tests.comparing import collect_sorted_rows
from tests.tables import WORKED_EXAMPLE_POLICY

# Synthetic text with characters that are special to XML, spreadsheet applications or file systems.
SPECIAL_CHARS_TEXT = ' =1+1 <é> & "_x0041_" _x0042\x01\r\n\t/..\\ 007 😀\uffff '


def read_sheets(path: Path) -> list[list[list]]:
    """Return the rows of each sheet declared in the XLSX package, parsing numeric cells as floats."""
    with zipfile.ZipFile(path) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    declared_parts = {
        entry.get("PartName", "")[1:] for entry in parts["[Content_Types].xml"]
    }
    targets = {
        rel.get("Id"): f"xl/{rel.get('Target')}"
        for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    assert declared_parts - {""} == {
        parts["_rels/.rels"][0].get("Target"),
        *targets.values(),
    }
    assert len(parts["xl/workbook.xml"][0]) == len(targets)

    def parse_cell(cell: ElementTree.Element) -> str | float | None:
        assert cell.find("{*}f") is None
        return (
            "".join(cell.itertext())
            if cell.get("t")
            else float(cell[0].text) if len(cell) else None
        )

    return [
        [list(map(parse_cell, row)) for row in parts[target][0]]
        for target in targets.values()
    ]


def read_workbooks_as_df(paths: list[Path]) -> pd.DataFrame:
    sheets = [sheet for path in paths for sheet in read_sheets(path)]
    (headers,) = {tuple(sheet[0]) for sheet in sheets}
    return pd.DataFrame([row for sheet in sheets for row in sheet[1:]], columns=headers)


def test_numbers_round_trip_without_precision_loss(spark, tmp_path):
    numeric_cols = [
        lit(2**63 - 1),
        *map(lit, (0.1 + 0.2, -1e-7, 1.5e20, float("nan"))),
        lit(None).cast("int"),
    ]
    file_df = spark.range(1).select(
        lit("a.xlsx").alias("file"), col("id").alias("order")
    )
    rows_df = file_df.withColumn("cells", array(*map(xlsx.number_cell, numeric_cols)))
    written_df = xlsx.write_spreadsheets(
        file_df.select("file", lit(["n"]).alias("headings")),
        rows_df,
        f"file:{tmp_path}",
    )
    assert collect_sorted_rows(written_df) == [("a.xlsx", 1)]
    read_result = xlsx.read_spreadsheets(
        file_df.select(lit(f"file:{tmp_path}/a.xlsx").alias("path"))
    )
    expected = [
        "9223372036854775807",
        "0.30000000000000004",
        "-0.00000010",
        "150000000000000000000",
        "#NUM!",
        None,
    ]
    assert collect_sorted_rows(read_result.rows, "row_no", "cells") == [
        (0, ["n"]),
        (1, expected),
    ]


def test_ingests_third_party_workbooks_and_quarantines_unreadable_files(
    tmp_path, output
):
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_namespace}">
            <sheets><sheet name="Zorvi &amp; Co" r:id="b"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{rels_namespace}/sharedStrings" Target="pool.xml"/>
            <Relationship Id="b" Type="{rels_namespace}/worksheet" Target="/xl/any.xml"/></Relationships>""",
        "xl/pool.xml": f"<sst {main_xmlns}><si><t>007</t></si><si><r><t>Kelm </t></r><r><t>#1</t></r></si></sst>",
        "xl/any.xml": f"""<worksheet {main_xmlns}><sheetData>
            <row r="9"><c r="B9" t="s"><v>1</v></c><c t="s"><v>0</v></c></row>
            <row r="12"><c r="A12" s="1"/><c r="AA12"><f>1/8</f><v>1.25E-1</v></c></row></sheetData></worksheet>""",
    }
    (tmp_path / "in" / "north").mkdir(parents=True)
    # The second workbook is intentionally truncated after its first row.
    for name, sheet_xml in {
        "north/Sales.XLSX": parts["xl/any.xml"],
        "cut.xlsx": parts["xl/any.xml"][:-40],
    }.items():
        with zipfile.ZipFile(tmp_path / "in" / name, "w") as package:
            for part, xml in (parts | {"xl/any.xml": sheet_xml}).items():
                package.writestr(part, xml)
    for name in ("page.xlsx", "_old.xlsx"):
        (tmp_path / "in" / name).write_text("<html>")
    assert collect_sorted_rows(
        ingest.ingest_workbooks(str(tmp_path / "in"), output)
    ) == [
        ("north/Sales.XLSX", "Zorvi & Co", 8, [None, "Kelm #1", "007"]),
        ("north/Sales.XLSX", "Zorvi & Co", 11, [None] * 26 + ["0.125"]),
    ]
    quarantined = collect_sorted_rows(
        output.read("quarantine/sales_sheets"), "workbook", "reason"
    )
    assert quarantined == [
        ("_old.xlsx", "hidden_name"),
        ("cut.xlsx", "damaged"),
        ("page.xlsx", "damaged"),
    ]


@pytest.mark.parametrize("bytes_per_read, rows_parsed", [(2**18, 6), (7, 9)])
def test_only_rows_with_special_markup_are_parsed_cell_by_cell(
    monkeypatch, bytes_per_read, rows_parsed
):
    def build_text_cell(content: str) -> str:
        return f'<c t="inlineStr"><is><t xml:space="preserve">{content}</t></is></c>'

    plain_row = (
        f"<c><v>-1.5</v></c><c/>{build_text_cell('')}{build_text_cell(' é 😀 ')}<c/>",
        ["-1.5", None, "", " é 😀 ", None],
    )
    # The last row is an adversarial case: its text looks like markup for additional rows.
    embedded_markup = "</row><row><c><v>7</v></c></row>"
    rows = [
        plain_row,
        (build_text_cell("a &amp; b"), ["a & b"]),
        plain_row,
        (build_text_cell("_x0041_"), ["A"]),
        (build_text_cell("a\r\nb"), ["a\nb"]),
        ("<c><v>1.0E3</v></c>", ["1000"]),
        ('<c r="B7"><v>2</v></c>', [None, "2"]),
        plain_row,
        (build_text_cell(f"<![CDATA[{embedded_markup}]]>"), [embedded_markup]),
    ]
    xlsx._write_workbook(
        buffer := io.BytesIO(), (f"<row>{xml}</row>".encode() for xml, _ in rows)
    )
    parse_calls = []
    original_parse = xlsx._parsed_cells
    monkeypatch.setattr(
        xlsx,
        "_parsed_cells",
        lambda row, shared_strings: parse_calls.append(row)
        or original_parse(row, shared_strings),
    )
    monkeypatch.setattr(xlsx, "_BYTES_PER_READ", bytes_per_read)
    actual = list(xlsx._iter_workbook_rows(zipfile.ZipFile(buffer)))
    assert actual == [
        ("Sheet1", row_no, cells) for row_no, (_, cells) in enumerate(rows)
    ]
    assert len(parse_calls) == rows_parsed
