"""Read flat tables, such as the item master and the store list, that span any number of sheets.

Every sheet is validated, because a misspelt header would otherwise silently drop all of that
sheet's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    expr,
    levenshtein,
    lit,
    lower,
    size,
    struct,
    transform,
    trim,
    when,
)

from shelfshare.config import TableSheet
from shelfshare.functions.text import find_header_index, text_array
from shelfshare.operators.joins import join_lookup, materialize_lookup

# Maximum number of sheets listed in an error message; the rest are reported as a count.
MAX_LISTED_SHEETS = 10
# Maximum Levenshtein distance, ignoring case and padding, for suggesting a cell as a misspelt header.
_MAX_EDIT_DISTANCE = 2


class MissingHeaderError(ValueError):
    """Raised when a sheet is missing a required column header."""


def inspect_sheets(
    df: DataFrame, table: TableSheet, beside: Sequence[TableSheet] = ()
) -> DataFrame:
    """Return one row per ``workbook`` and ``sheet`` with its ``status`` and column indexes (``<column>_cell``).

    The status is ``skipped`` if the config excludes the sheet, ``ok`` if the header row has all headers, ``empty``
    if it has no text, and ``other_table`` if it matches a table in ``beside``, which may share the workbook.
    Otherwise it is ``faulty``. Each ``missing`` header is paired with a ``similar`` cell from the header row, if
    any, and ``headings_row`` is the first row that contains all headers.
    """

    def has_headers(spec: TableSheet) -> Column:
        return size(array_except(text_array(spec.headings.values()), "cells")) == 0

    def with_closest_match(header: Column) -> Column:
        def score_cell(cell: Column) -> Column:
            return struct(
                levenshtein(lower(trim(cell)), lower(header)).alias("slips"),
                cell.alias("cell"),
            )

        closest = array_min(transform(array_compact("header"), score_cell))
        return struct(
            header.alias("heading"),
            when(closest["slips"] <= _MAX_EDIT_DISTANCE, closest["cell"]).alias(
                "similar"
            ),
        )

    row_no = col("row_no")
    other_table_matches = array(
        lit(False),
        *((row_no == other.header_row) & has_headers(other) for other in beside),
    )
    sheets = df.groupBy("workbook", "sheet").agg(
        coalesce(
            F.max(when(row_no == table.header_row, col("cells"))), text_array([])
        ).alias("header"),
        F.min(when(has_headers(table), row_no)).alias("headings_row"),
        bool_or(array_contains(other_table_matches, True)).alias("is_other"),
        expr("count_if(exists(cells, cell -> trim(cell) <> '')) AS filled_rows"),
    )
    missing_headers = array_except(text_array(table.headings.values()), "header")
    status = (
        when(col("sheet").isin(list(table.skip_sheets)), "skipped")
        .when(size(missing_headers) == 0, "ok")
        .when(col("filled_rows") == 0, "empty")
        .when(col("is_other"), "other_table")
        .otherwise("faulty")
    )
    index_cols = (
        find_header_index(col("header"), header).alias(f"{name}_cell")
        for name, header in table.headings.items()
    )
    validation_cols = status.alias("status"), transform(
        missing_headers, with_closest_match
    ).alias("missing")
    return sheets.select(
        "workbook", "sheet", *validation_cols, "headings_row", *index_cols
    )


def union_sheets(
    df: DataFrame, table: TableSheet, beside: Sequence[TableSheet] = ()
) -> DataFrame:
    """Union the table's sheets, matching columns by header. Values are strings; empty cells become null.

    Raises ``MissingHeaderError`` if ``inspect_sheets`` finds a faulty sheet, or no sheet containing the table.
    """
    count_exprs = {
        status: f"count_if(status = '{status}')" for status in ("ok", "faulty")
    }
    sheets, status_counts = materialize_lookup(
        inspect_sheets(df, table, beside), **count_exprs
    )
    if status_counts["faulty"] or not status_counts["ok"]:
        subject = "not every sheet" if status_counts["ok"] else "no sheet"
        lines = [
            f"{subject} has the headings {list(table.headings.values())} on row {table.header_row}"
        ]
        lines += map(
            _format_sheet_error,
            sheets.filter("status = 'faulty'")
            .orderBy("workbook", "sheet")
            .head(MAX_LISTED_SHEETS),
        )
        if status_counts["faulty"] > MAX_LISTED_SHEETS:
            lines.append(f"and {status_counts['faulty'] - MAX_LISTED_SHEETS} more")
        raise MissingHeaderError("\n  ".join(lines))
    data_rows = df.filter(
        (col("row_no") > table.header_row) & ~col("row_no").isin(list(table.skip_rows))
    )
    return join_lookup(
        data_rows, sheets.filter("status = 'ok'"), ["workbook", "sheet"]
    ).selectExpr(
        *(
            f"nullif(get(cells, {column}_cell), '') AS {column}"
            for column in table.headings
        )
    )


def _format_sheet_error(sheet: Row) -> str:
    name = f"sheet {sheet.sheet!r} of {sheet.workbook!r}"
    if sheet.headings_row is not None:
        return f"{name} has them on row {sheet.headings_row}"
    missing_headers = (
        repr(header) + (f" (but has {similar!r})" if similar else "")
        for header, similar in sheet.missing
    )
    return f"{name} lacks {', '.join(missing_headers)}"
