"""Minimal XLSX (Office Open XML, ECMA-376) reader and writer for tables of text and numbers.

Spark serializes rows to XML, partitions them by file and sorts them. Tasks only compress or decompress the
data as a stream, so they never hold a whole file or sheet in memory.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, NumericType

from shelfshare.functions.numbers import is_finite
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.sources.task_files import new_file, open_file
from shelfshare.workspace import store

XLSX_GLOB = "*.[xX][lL][sS][xX]"
# Per-sheet limits: the maximum row count, and an XML size that every application can still decompress.
SHEET_ROWS, SHEET_BYTES = 1_048_576, 2**30
FILES_PER_TASK = 64

# Namespaces and content types defined by ECMA-376.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Characters that XML disallows or would normalize are escaped as _xHHHH_.
_INVALID_XML_CHAR_PATTERN = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPED_CHAR_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_PRINTABLE = bytes(range(0x20, 0x7F))
_SHEET_START = f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
# A plain row contains only empty cells, plain decimals, or text that an XML parser would not alter or reject.
_PLAIN_TEXT_PATTERN = r"[\t\n -%'-;=?-\ufffd\U00010000-\U0010ffff]*+"
_PLAIN_ROW_PATTERN = re.compile(
    f"<row>(?:<c><v>[-.0-9]++</v></c>|{_TEXT_START}{_PLAIN_TEXT_PATTERN}{_TEXT_END}|<c/>)*+</row>"
)

_ROWS_PER_BATCH = 512
_BYTES_PER_READ = 2**18
_READ_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
    | {"reason": pa.string()}
)
# Exceptions raised by a corrupt or encrypted archive, and by malformed parts within it.
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError)
_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError, ArithmeticError)


@dataclass(frozen=True)
class SpreadsheetReadResult:
    """Parsed rows and read failures. Each file is either read in full or listed as unreadable."""

    # path, sheet, row_no, cells
    rows: DataFrame
    # path, reason
    unreadable: DataFrame


def text_cell(text: Column) -> Column:
    """Build the XML for a literal text cell that is never treated as a formula. Null becomes an empty cell."""
    escaped = when(
        text.contains("_x"), regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    ).otherwise(text)
    for character, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        escaped = replace(escaped, lit(character), lit(entity))
    cell_xml = concat(lit(_TEXT_START), escaped, lit(_TEXT_END))
    return coalesce(cell_xml, lit("<c/>"))


def number_cell(number: Column) -> Column:
    """Build the XML for a numeric cell. Null becomes an empty cell; non-finite values become ``#NUM!``."""
    cell_xml = concat(lit("<c><v>"), number.cast("string"), lit("</v></c>"))
    return (
        when(number.isNull(), "<c/>")
        .when(is_finite(number), cell_xml)
        .otherwise('<c t="e"><v>#NUM!</v></c>')
    )


def cell(value: Column, kind: DataType) -> Column:
    """Build the XML for a numeric or text cell, depending on the column's data type."""
    return (
        number_cell(value)
        if isinstance(kind, NumericType)
        else text_cell(value.cast("string"))
    )


def write_spreadsheets(headers: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Return a lazy DataFrame that writes one file per ``headers`` row and reports its ``file`` and ``rows`` count.

    ``headers`` has ``file`` and the array ``headings``. ``rows`` has ``file``, a non-null ``order`` and ``cells``,
    an array of cell XML. Rows that exceed the sheet limits overflow into a new sheet with the same headings.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            record for chunk in chunks for record in zip(*chunk.to_pydict().values())
        )
        for file_name, file_records in groupby(records, itemgetter(0)):
            with new_file(f"{folder}/{file_name}") as stream:
                row_count = _write_workbook(
                    stream, map(_encode_row, map(itemgetter(1), file_records))
                )
            yield pa.record_batch({"file": [file_name], "rows": [row_count]})

    header_rows = headers.select(
        "file", transform("headings", text_cell).alias("cells")
    )
    all_rows = rows.unionByName(header_rows, allowMissingColumns=True)
    all_rows = all_rows.select(
        "file", "order", array_join("cells", "").cast("binary").alias("xml")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, headers.count() // FILES_PER_TASK)
    # Sort by hash first: Spark's fast path compares the first key's prefix, which file names tend to share.
    sorted_rows = all_rows.repartition(num_partitions, "file").sortWithinPartitions(
        xxhash64("file"), "file", "order"
    )
    return sorted_rows.drop("order").mapInArrow(
        write_partition, "file string, rows bigint"
    )


def read_spreadsheets(files: DataFrame) -> SpreadsheetReadResult:
    """Read the files listed in the ``path`` column. Row numbers are zero-based; cell values are strings or null.

    Numbers are returned as plain decimals without display formatting, and formulas as their cached results.
    """
    file_count = files.count()
    num_partitions = max(
        min(file_count, files.sparkSession.sparkContext.defaultParallelism),
        file_count // FILES_PER_TASK,
        1,
    )
    parsed = store(
        files.select("path")
        .repartition(num_partitions)
        .mapInArrow(_read_files, from_arrow_schema(_READ_SCHEMA))
    )
    unreadable = broadcast_if_small(
        parsed.where("reason IS NOT NULL").select("path", "reason")
    )
    return SpreadsheetReadResult(
        join_lookup(parsed.drop("reason"), unreadable, ["path"], "left_anti"),
        unreadable,
    )


def _encode_row(cells: bytes) -> bytes:
    if not cells.translate(None, _PRINTABLE):
        return b"<row>%b</row>" % cells
    escaped = _INVALID_XML_CHAR_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", cells.decode(errors="replace")
    )
    return f"<row>{escaped}</row>".encode()


def _write_workbook(stream: pa.NativeFile, rows: Iterator[bytes]) -> int:
    header = next(rows)
    row = next(rows, None)
    sheet_count = 0
    row_count = 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        while row or not sheet_count:
            sheet_count += 1
            with package.open(f"xl/worksheets/sheet{sheet_count}.xml", "w") as sheet:
                bytes_written = sheet.write(_SHEET_START + header)
                row_limit = row_count + SHEET_ROWS - 1
                while row and row_count < row_limit and bytes_written < SHEET_BYTES:
                    bytes_written += sheet.write(row)
                    row, row_count = next(rows, None), row_count + 1
                sheet.write(b"</sheetData></worksheet>")
        for name, xml in _build_package_parts(range(1, sheet_count + 1)).items():
            package.writestr(name, _XML_DECLARATION + xml)
    return row_count


def _build_package_parts(sheets: range) -> dict[str, str]:
    """Build the content type, relationship and workbook parts that applications use to locate the sheets."""

    def build_relationships(kind: str, targets: list[str]) -> str:
        template = '<Relationship Id="rId{}" Type="{}/{}" Target="{}"/>'
        rels = (
            template.format(number, _RELATIONSHIPS_NS, kind, target)
            for number, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(rels)}</Relationships>'

    targets = [f"worksheets/sheet{number}.xml" for number in sheets]
    part_types = {"workbook.xml": "sheet.main", **dict.fromkeys(targets, "worksheet")}
    content_types = [
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>',
        '<Default Extension="xml" ContentType="application/xml"/>',
        *(
            f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
            for part, kind in part_types.items()
        ),
    ]
    sheets_xml = "".join(
        f'<sheet name="Sheet{number}" sheetId="{number}" r:id="rId{number}"/>'
        for number in sheets
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{"".join(content_types)}</Types>',
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", targets),
    }


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                try:
                    yield from (
                        (path, *row, None)
                        for row in _iter_workbook_rows(zipfile.ZipFile(file))
                    )
                except _ARCHIVE_ERRORS + _PARSE_ERRORS:
                    yield path, None, None, None, "damaged"

    return (
        pa.record_batch(list(zip(*chunk)), _READ_SCHEMA)
        for chunk in batched(iter_rows(), _ROWS_PER_BATCH)
    )


def _iter_workbook_rows(
    package: zipfile.ZipFile,
) -> Iterator[tuple[str, int, list[str | None]]]:
    rels = list(ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels")))
    parts_by_id = {
        rel.attrib["Id"]: posixpath.join("/xl", rel.attrib["Target"])[1:]
        for rel in rels
    }
    shared_string_parts = (
        parts_by_id[rel.attrib["Id"]]
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
    )
    shared_strings = [
        _text(item)
        for part in shared_string_parts
        for item in _iter_elements(package, part, "si")
    ]
    workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
    if workbook.tag != f"{{{_MAIN_NS}}}workbook":
        raise ValueError("not a workbook of the usual namespace")
    for sheet in workbook.iter(f"{{{_MAIN_NS}}}sheet"):
        row_number = 0
        for row_ref, cells in _iter_sheet_rows(
            package,
            parts_by_id[sheet.attrib[f"{{{_RELATIONSHIPS_NS}}}id"]],
            shared_strings,
        ):
            row_number = row_number + 1 if row_ref is None else int(row_ref)
            if not 0 < row_number < 2**31:
                raise ValueError("no such row")
            yield sheet.attrib["name"], row_number - 1, cells


def _iter_sheet_rows(
    package: zipfile.ZipFile, part: str, shared: list[str]
) -> Iterator[tuple[str | None, list]]:
    """Yield each row's explicit row number (or None) and its cell values.

    Building an element for every cell dominates the read cost, so plain rows take a fast path that splits on
    their tags. This applies only when the parser is between rows and the sheet is known to be UTF-8.
    """
    parser = ElementTree.XMLPullParser()
    row_tag = f"{{{_MAIN_NS}}}row"
    with package.open(part) as xml:
        parser.feed(prefix := xml.read(len(_SHEET_START)))
        fast_path_allowed = between_rows = prefix == _SHEET_START
        for chunk in _iter_xml_chunks(xml):
            if between_rows and (cells := _parse_plain_row(chunk)):
                yield None, cells
                continue
            parser.feed(chunk)
            parser.flush()
            # Comments, CDATA sections and processing instructions may contain text that looks like a row.
            fast_path_allowed, between_rows = (
                fast_path_allowed and b"<!" not in chunk and b"<?" not in chunk,
                False,
            )
            for _, element in parser.read_events():
                between_rows = (
                    fast_path_allowed
                    and element.tag == row_tag
                    and chunk.endswith(b"</row>")
                )
                if element.tag == row_tag:
                    yield element.get("r"), _parsed_cells(element, shared)
                    element.clear()
        parser.close()


def _iter_xml_chunks(xml: IO[bytes]) -> Iterator[bytes]:
    """Yield a sheet's bytes in chunks, splitting after each row or when the buffer grows too large."""
    remainder = b""
    while data := xml.read(_BYTES_PER_READ):
        *rows, remainder = (remainder + data).split(b"</row>")
        yield from (row + b"</row>" for row in rows)
        if len(remainder) > _BYTES_PER_READ:
            yield remainder
            remainder = b""
    yield remainder


def _parse_plain_row(chunk: bytes) -> list[str | None] | None:
    """Return the cell values of a plain row, or None if the chunk is not a plain row."""
    if (
        not chunk.endswith(b"</row>")
        or not _PLAIN_ROW_PATTERN.fullmatch(row := chunk.decode())
        or _ESCAPED_CHAR_PATTERN.search(row)
    ):
        return None
    # The sentinels for end of cell (\0) and empty cell (\1) cannot occur in plain text.
    delimited = row[len("<row>") :].replace(_TEXT_START, "").replace(_TEXT_END, "\0")
    delimited = (
        delimited.replace("<c><v>", "")
        .replace("</v></c>", "\0")
        .replace("<c/>", "\1\0")
    )
    cells = delimited.split("\0")[:-1]
    return (
        [None if text == "\1" else text for text in cells]
        if "\1" in delimited
        else cells
    )


def _parsed_cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells = []
    for cell_element in row:
        if cell_ref := cell_element.get("r"):
            column_number = reduce(
                lambda acc, letter: 26 * acc + ord(letter) - 64,
                cell_ref[:3].rstrip("0123456789"),
                0,
            )
            cells += [None] * (column_number - 1 - len(cells))
        cells.append(_parse_cell_value(cell_element, shared))
    return cells


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    tag = f"{{{_MAIN_NS}}}{name}"
    with package.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_cell_value(
    cell_element: ElementTree.Element, shared: list[str]
) -> str | None:
    cell_type = cell_element.get("t", "n")
    value = cell_element.findtext(f"{{{_MAIN_NS}}}v")
    if cell_type == "inlineStr":
        return "".join(map(_text, cell_element))
    if cell_type == "s" and value:
        return shared[int(value)]
    return (
        f"{Decimal(value):f}"
        if cell_type == "n" and value and "E" in value.upper()
        else value
    )


def _text(item: ElementTree.Element) -> str:
    fragments = (
        run.findtext(f"{{{_MAIN_NS}}}t", "")
        for run in [item, *item.findall(f"{{{_MAIN_NS}}}r")]
    )
    text, escape_count = _ESCAPED_CHAR_PATTERN.subn(
        lambda match: chr(int(match[1], 16)), "".join(fragments)
    )
    # Escapes are UTF-16 code units, so surrogate pairs must be recombined.
    return (
        text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if escape_count
        else text
    )
