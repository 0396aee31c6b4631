"""Read workbooks exported as ``<root>/<workbook>/<sheet>.csv``.

Sheets contain banners, ragged rows, empty rows whose positions matter, and multiline cells.
Spark's CSV reader requires a fixed schema, skips empty rows, and cannot split files in multiline
mode. The files are therefore read as plain text, which spreads a large sheet over many tasks,
and lines are reassembled into records by tracking the quote state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    try_url_decode,
    when,
)

from shelfshare.operators.joins import join_lookup
from shelfshare.sources.listing import hidden_files
from shelfshare.workspace import materialize

CSV_GLOB = "*.[cC][sS][vV]"

# Matches a quoted or unquoted cell and its trailing comma.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WorkbookReadResult:
    """Parsed rows and unreadable sheets. A missing sheet would distort all shares, so its whole workbook is excluded."""

    # workbook, sheet, row_no, cells
    rows: DataFrame
    # workbook, sheet, reason
    unreadable: DataFrame


def read_workbook_folders(spark: SparkSession, root: str) -> WorkbookReadResult:
    """Read UTF-8 CSV files (RFC 4180). A quote inside an unquoted cell, such as an inch mark, is treated as a literal.

    ``row_no`` is the zero-based record index within a sheet, including empty records. Cell text is
    preserved as is. Characters that are invalid in file names may be percent-encoded as ``%XX``.
    """
    lines = spark.read.text(
        root, lineSep="\n", pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS text",
    )
    lines_with_counts = materialize(_count_records_within_splits(lines))
    splits = materialize(_summarise_splits(lines_with_counts))
    unclosed = (
        splits.groupBy("file")
        .agg(expr("max_by(ends_inside, split) AS open"))
        .filter("open")
    )
    hidden = hidden_files(spark, root, ".csv").selectExpr(
        "replace(path, '%', '%25') AS file"
    )
    unreadable = unclosed.select(
        *_parse_sheet_path(), lit("unclosed_quote").alias("reason")
    ).union(hidden.select(*_parse_sheet_path(), lit("hidden_name")))
    valid_splits = splits.select("*", *_parse_sheet_path()).join(
        unreadable.select("workbook"), "workbook", "left_anti"
    )
    rows = (
        join_lookup(lines_with_counts, valid_splits, ["file", "split"])
        .selectExpr(
            "*",
            "int(rows_before + if(starts_inside, ends_from_inside, ends_from_outside)) AS row_no",
        )
        .groupBy("file", "workbook", "sheet", "row_no")
        .agg(
            array_join(
                expr("sort_array(collect_list(struct(split, position, text))).text"),
                "\n",
            ).alias("record")
        )
        .select(
            "workbook", "sheet", "row_no", _parse_cells(col("record")).alias("cells")
        )
    )
    return WorkbookReadResult(rows, unreadable)


def explode_non_empty_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its ``line_no`` in the sheet and ``cell_no`` in the line."""
    return df.selectExpr(
        "workbook",
        "sheet",
        "row_no AS line_no",
        "posexplode(cells) AS (cell_no, cell_text)",
    ).filter("cell_text <> ''")


def _count_records_within_splits(lines: DataFrame) -> DataFrame:
    """Count record boundaries per file split for both possible start states: inside and outside a quoted cell.

    Escaped (doubled) quotes have no effect. An unescaped quote at the start of a cell toggles the state (``flips``).
    Any other sets it to outside (``resets``): it either closes a quoted cell or is a literal in an unquoted one.
    """
    split_window = "PARTITION BY file, split ORDER BY position"
    stripped_text = regexp_replace("text", r'(?:"")++', "")
    after_last_reset = element_at(split(stripped_text, r'(?<=[^,])"'), -1)
    transitions = {
        "resets": stripped_text.rlike(r'[^,]"'),
        "flips": regexp_count(after_last_reset, lit('"')),
    }
    return _with_quote_state(lines.withColumns(transitions), split_window).selectExpr(
        "*",
        f"count_if(NOT odd) OVER ({split_window} {_PRECEDING_ROWS_FRAME}) AS ends_from_outside",
        f"count_if(odd <> was_reset) OVER ({split_window} {_PRECEDING_ROWS_FRAME}) AS ends_from_inside",
    )


def _summarise_splits(lines_with_counts: DataFrame) -> DataFrame:
    """Return one row per split with its resolved quote state and the number of preceding records."""
    file_window = "PARTITION BY file ORDER BY split"
    summaries = lines_with_counts.groupBy("file", "split").agg(
        expr("any(resets) AS resets"),
        expr("int(max_by(odd, position)) AS flips"),
        expr("count_if(NOT odd) AS from_outside"),
        expr("count_if(odd <> was_reset) AS from_inside"),
    )
    offset_expr = f"coalesce(sum(if(starts_inside, from_inside, from_outside)) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0)"
    return (
        _with_quote_state(summaries, file_window)
        .selectExpr("*", f"lag(odd, 1, false) OVER ({file_window}) AS starts_inside")
        .selectExpr(
            "file",
            "split",
            "starts_inside",
            "odd AS ends_inside",
            f"{offset_expr} AS rows_before",
        )
    )


def _with_quote_state(df: DataFrame, window_spec: str) -> DataFrame:
    """Add the running flags ``was_reset`` (a reset has occurred) and ``odd`` (parity of flips since the last reset)."""
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        df.selectExpr("*", f"sum(flips) {running_window} AS all_flips")
        .selectExpr(
            "*", f"max(if(resets, all_flips - flips, NULL)) {running_window} AS undone"
        )
        .selectExpr(
            "*",
            "undone IS NOT NULL AS was_reset",
            "(all_flips - coalesce(undone, 0)) % 2 = 1 AS odd",
        )
    )


def _parse_cells(record: Column) -> Column:
    """Split a record into cells and unquote them, ignoring a trailing carriage return."""
    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))

    def unquote(cell: Column) -> Column:
        inner = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), inner).otherwise(cell)

    return transform(regexp_extract_all(terminated, lit(_CELL_PATTERN)), unquote)


def _parse_sheet_path() -> tuple[Column, Column]:
    path_parts = split("file", "/")
    sheet = regexp_replace(element_at(path_parts, -1), r"\.\w+\z", "")
    return _decode_name(element_at(path_parts, -2)).alias("workbook"), _decode_name(
        sheet
    ).alias("sheet")


def _decode_name(uri_segment: Column) -> Column:
    """Percent-decode twice: once for the file URI, then for escapes in the name itself."""

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return percent_decode(percent_decode(uri_segment))
