"""Schemas for the raw input tables, and readers that enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfshare.functions.text import column_named

Schema = Mapping[str, str]

TOKENS_SCHEMA: Schema = {
    "file_path": "string",
    "page_no": "int",
    "x": "double",
    "y": "double",
    "token": "string",
}
FILES_SCHEMA: Schema = {"file_path": "string", "content": "binary"}
ITEMS_SCHEMA: Schema = {"upc": "string", "brand": "string", "width": "string"}
POSITIONS_SCHEMA: Schema = {
    "dbkey": "bigint",
    "shelf_no": "int",
    "slot_no": "int",
    "upc": "string",
    "facings": "int",
    "long_description": "string",
}
STORE_LIST_SCHEMA: Schema = {
    "store_number": "bigint",
    "dbkey": "bigint",
    "desc9": "string",
    "pog_name": "string",
}
SALES_SCHEMA: Schema = {
    "store_number": "bigint",
    "geography": "string",
    "price_zone": "string",
    "product": "string",
    "dollar_sales": "double",
}
WORKBOOK_ROWS_SCHEMA: Schema = {
    "workbook": "string",
    "sheet": "string",
    "row_no": "int",
    "cells": "array<string>",
}
REVISIONS_SCHEMA: Schema = {
    "revision_id": "bigint",
    **SALES_SCHEMA,
    "issued_at": "timestamp",
    "received_at": "timestamp",
}

# Spreadsheet CSV dialect, configured to preserve whitespace, line breaks and empty strings.
CSV_OPTIONS: Mapping[str, str] = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class InputError(ValueError):
    """Raised when an input does not have the structure that a job requires."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table without enforcing a schema: ``*.csv`` paths as CSV with string columns, others as Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        # NUL never occurs in the data, so only missing values become null and a quoted "" is preserved.
        return spark.read.options(**CSV_OPTIONS, nullValue="\0").csv(path)
    return spark.read.parquet(path)


def read_input(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the columns in ``schema``, cast to their declared types. Raise ``InputError`` if any are missing.

    Passing the schema to the reader is not enough: Spark fills a missing column with nulls, and the
    cleaning steps would then silently drop every row.
    """
    df = read_raw_table(spark, path)
    actual_schema = dict(df.dtypes)
    missing_cols = [name for name in schema if name not in actual_schema]
    if missing_cols:
        raise InputError(
            f"{path} lacks the columns {missing_cols}; it has {list(actual_schema)}"
        )
    if list(actual_schema.items()) == list(schema.items()):
        return df
    return df.select(
        *(column_named(name).cast(dtype) for name, dtype in schema.items())
    )
