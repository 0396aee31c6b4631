"""Jobs that ingest documents, exported workbooks and database tables as the raw tables for a review.

Each job writes ``<table>.parquet``, so the output folder can be used as the input folder of downstream jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substr

from shelfshare.config import Settings
from shelfshare.operators.master_sheets import union_sheets
from shelfshare.plans.chain import Chain
from shelfshare.sources.csv_workbooks import (
    CSV_GLOB,
    WorkbookReadResult,
    read_workbook_folders,
)
from shelfshare.sources.files import StoragePath
from shelfshare.sources.inputs import InputError
from shelfshare.sources.jdbc import Database
from shelfshare.sources.listing import hidden_files
from shelfshare.sources.outputs import OutputFolder
from shelfshare.sources.pdf_documents import (
    PDF_GLOB,
    DecodedDocuments,
    decode_documents,
    decode_folder,
)
from shelfshare.sources.xlsx import XLSX_GLOB, read_spreadsheets


def ingest_documents(
    folder: str, output: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Write the word tokens of all PDF files to ``pog_tokens`` and quarantine unreadable files.

    Tokens that span a column boundary are split at it, unless boundary inference is enabled.
    """
    _require_files(output.spark, folder, PDF_GLOB)
    page_layout = settings.page
    decoded = decode_folder(
        output.spark,
        folder,
        () if page_layout.guess_cuts else page_layout.cuts,
        page_layout.max_file_bytes,
    )
    return _write_decoded(decoded, output)


def decode_delivered_files(chain: Chain, output: OutputFolder) -> DataFrame:
    """Write the unsplit word tokens of ``pog_files`` to ``pog_tokens`` and quarantine unreadable files."""
    return _write_decoded(
        decode_documents(chain.pog_files, max_bytes=chain.settings.page.max_file_bytes),
        output,
    )


def ingest_workbooks(
    folder: str, output: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Write the rows of all XLSX and CSV sales workbooks to ``workbook_rows``. ``settings`` is unused."""
    return _write(
        "workbook_rows", _read_sheet_rows(folder, output, "sales_sheets"), output
    )


def ingest_item_master(
    folder: str, output: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Write the exported item dimension sheets to ``item_master``."""
    return _write(
        "item_master",
        _build_item_master(_read_sheet_rows(folder, output, "item_sheets"), settings),
        output,
    )


def ingest_store_list(
    folder: str, output: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Write the exported store-to-planogram mappings to ``store_planograms``."""
    return _write(
        "store_planograms",
        _build_store_list(_read_sheet_rows(folder, output, "store_sheets"), settings),
        output,
    )


def load_master_sheets(
    item_rows: DataFrame,
    store_rows: DataFrame,
    settings: Settings,
    output: OutputFolder,
) -> Chain:
    """Write ``item_master`` and ``store_planograms`` from sheet rows, and return a dataset that reads and cleans them.

    A missing header in any sheet of either input fails the job before anything is overwritten.
    """
    items = _build_item_master(item_rows, settings)
    stores = _build_store_list(store_rows, settings)
    output.write_all({"item_master.parquet": items, "store_planograms.parquet": stores})
    return Chain(output.spark, output.root, settings)


def ingest_from_database(
    database: Database,
    query: str,
    table: str,
    output: OutputFolder,
    split_on: str | None = None,
) -> DataFrame:
    """Write the result of a JDBC query to a raw table."""
    return _write(table, database.read_query(output.spark, query, split_on), output)


def _build_item_master(rows: DataFrame, settings: Settings) -> DataFrame:
    return union_sheets(rows, settings.items, beside=[settings.stores]).dropna("all")


def _build_store_list(rows: DataFrame, settings: Settings) -> DataFrame:
    key_casts = {key: col(key).try_cast("bigint") for key in ("store_number", "dbkey")}
    return (
        union_sheets(rows, settings.stores, beside=[settings.items])
        .dropna("all")
        .withColumns(key_casts)
    )


def _read_sheet_rows(
    folder: str, output: OutputFolder, quarantine_name: str
) -> DataFrame:
    """Read rows from ``.xlsx`` workbooks and workbooks exported as CSV folders, quarantining unreadable files."""
    _require_files(output.spark, folder, f"{{{CSV_GLOB},{XLSX_GLOB}}}")
    csv_result = read_workbook_folders(output.spark, folder)
    xlsx_result = _read_xlsx_workbooks(output.spark, folder)
    output.write(
        f"quarantine/{quarantine_name}",
        csv_result.unreadable.union(xlsx_result.unreadable),
    )
    return csv_result.rows.union(xlsx_result.rows)


def _read_xlsx_workbooks(spark: SparkSession, folder: str) -> WorkbookReadResult:
    """Read all XLSX workbooks, naming each by its path relative to ``folder``."""
    workbook_col = substr(
        "path", lit(len(StoragePath(spark, folder).absolute()) + 2)
    ).alias("workbook")
    result = read_spreadsheets(_list_files(spark, folder, XLSX_GLOB))
    unreadable = result.unreadable.union(
        hidden_files(spark, folder, ".xlsx").selectExpr("path", "'hidden_name'")
    )
    return WorkbookReadResult(
        result.rows.select(workbook_col, "sheet", "row_no", "cells"),
        unreadable.select(workbook_col, expr("string(NULL) AS sheet"), "reason"),
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select("path")
    )


def _require_files(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise if no files match, so a mistyped path cannot overwrite an existing table with an empty one."""
    if _list_files(spark, folder, pattern).isEmpty():
        raise InputError(f"{folder} holds no files like {pattern}")


def _write_decoded(decoded: DecodedDocuments, output: OutputFolder) -> DataFrame:
    output.write("quarantine/documents", decoded.unreadable)
    return _write("pog_tokens", decoded.tokens, output)


def _write(table: str, df: DataFrame, output: OutputFolder) -> DataFrame:
    output.write(f"{table}.parquet", df)
    return output.read(f"{table}.parquet")
