"""Tests for loading the item master and the store list from multiple sheets."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfshare.config import ITEM_MASTER_SHEET, STORE_LIST_SHEET, ItemSheet, Settings
from shelfshare.operators.master_sheets import (
    MAX_LISTED_SHEETS,
    MissingHeaderError,
    inspect_sheets,
    union_sheets,
)
from shelfshare.plans.ingest import load_master_sheets
from shelfshare.sources import inputs
from tests.comparing import collect_sorted_rows
from tests.tables import sheet

JARS_SHEET = sheet(
    "master",
    "Jars",
    1,
    [["UPC", "Brand", "Width"], ["007", " Zorvi", '2.5"'], ["", None], ["8", "PVL"]],
)
TUBS_SHEET = sheet(
    "master",
    "Tubs",
    1,
    [["Width", "Notes", "UPC", "Brand"], ["4.0 in", "", "9", "Quember"]],
)
STORES_SHEET = sheet(
    "master",
    "Stores",
    0,
    [["name", "Desc9", "dbkey", "Store Number"], ["4ft", "North", "101", "7"]],
)
EXPECTED_ITEMS = [
    ("007", "ZORVI", 2.5),
    ("8", "PRIVATELABEL", None),
    ("9", "QUEMBERS", 4.0),
]


def sheets(spark, *rows_per_sheet: list[tuple]):
    return spark.createDataFrame(
        [row for sheet_rows in rows_per_sheet for row in sheet_rows],
        inputs.schema_to_ddl(inputs.WORKBOOK_ROWS_SCHEMA),
    )


def test_misspelled_header_in_one_sheet_fails_before_overwriting_output(spark, output):
    valid_df = sheets(spark, JARS_SHEET, TUBS_SHEET, STORES_SHEET)
    loaded = load_master_sheets(valid_df, valid_df, Settings(), output)
    assert collect_sorted_rows(loaded.items, "upc", "brand", "width") == EXPECTED_ITEMS
    assert collect_sorted_rows(loaded.store_list) == [(7, 101, "North", "4ft")]

    misspelled_sheet = sheet(
        "late", "Cups", 1, [["UPC", "Brand", "Widht"], ["10", "Zorvi", "1.5"]]
    )
    with pytest.raises(
        MissingHeaderError,
        match=r"sheet 'Cups' of 'late' lacks 'Width' \(but has 'Widht'\)$",
    ):
        load_master_sheets(
            sheets(spark, JARS_SHEET, misspelled_sheet), valid_df, Settings(), output
        )
    assert collect_sorted_rows(loaded.items, "upc", "brand", "width") == EXPECTED_ITEMS


def test_reports_status_for_every_sheet(spark):
    other_sheets = [
        sheet("master", "Notes", 0, [["Ask Kim"]]),
        sheet("master", "Blank", 0, [[], [" ", None]]),
        sheet("master", "Low", 3, [["UPC", "Brand", "Width"], ["1", "Zorvi", "1.5"]]),
        sheet("master", "Bare", 0, [["1", "Zorvi", "1.5"]]),
    ]
    workbook_df = sheets(spark, JARS_SHEET, STORES_SHEET, *other_sheets)
    sheet_config = replace(ITEM_MASTER_SHEET, skip_sheets=("Notes",))
    statuses = dict(
        collect_sorted_rows(
            inspect_sheets(workbook_df, sheet_config, [STORE_LIST_SHEET]),
            "sheet",
            "status",
        )
    )
    assert statuses == {
        **{"Jars": "ok", "Stores": "other_table", "Notes": "skipped", "Blank": "empty"},
        **{"Low": "faulty", "Bare": "faulty"},
    }
    with pytest.raises(MissingHeaderError) as exc_info:
        union_sheets(workbook_df, sheet_config, [STORE_LIST_SHEET])
    assert str(exc_info.value).splitlines()[1:] == [
        "  sheet 'Bare' of 'master' lacks 'UPC', 'Brand', 'Width'",
        "  sheet 'Low' of 'master' has them on row 3",
    ]


def test_error_message_is_truncated_for_many_invalid_sheets(spark):
    workbook_df = sheets(
        spark, *(sheet("many", str(number), 1, [["upc "]]) for number in range(500))
    )
    with pytest.raises(
        MissingHeaderError,
        match=f"(?s)^no sheet has.*but has 'upc '.*and {500 - MAX_LISTED_SHEETS} more$",
    ):
        union_sheets(workbook_df, ITEM_MASTER_SHEET)


def test_custom_headers_and_header_row_load_same_items(spark, output):
    header_mapping = {"UPC": "EAN", "Brand": "Make", "Width": "Size"}
    shifted_rows = [
        (
            workbook,
            sheet_name,
            row_no + 4,
            [header_mapping.get(cell, cell) for cell in cells],
        )
        for workbook, sheet_name, row_no, cells in JARS_SHEET + TUBS_SHEET
    ]
    item_config = ItemSheet(
        {"upc": "EAN", "brand": "Make", "width": "Size"}, header_row=5
    )
    loaded = load_master_sheets(
        sheets(spark, shifted_rows),
        sheets(spark, STORES_SHEET),
        Settings(items=item_config),
        output,
    )
    assert collect_sorted_rows(loaded.items, "upc", "brand", "width") == EXPECTED_ITEMS
