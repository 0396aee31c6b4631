"""Queries over long-format sales data and sales workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import HEADLINE_BRANDS
from shelfshare.operators import diagnostics, explore, reshape, workbooks
from shelfshare.operators.sales import explode_sales_shares
from shelfshare.plans import extraction
from shelfshare.plans.chain import Chain
from shelfshare.segmentation import knee
from shelfshare.sources.outputs import OutputFolder
from shelfshare.workspace import materialize


def total_dollar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control total of the raw sales data, before any cleaning."""
    return explore.compute_control_total(Chain(spark, data_dir).store_sales)


def count_large_sales(
    spark: SparkSession, data_dir: str, bound: float = 1_000_000.0
) -> DataFrame:
    """Count the sales values that exceed ``bound``."""
    return explore.count_above(Chain(spark, data_dir).store_sales, bound)


def find_stores_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "K", count: int = 10
) -> DataFrame:
    """Return the first ``count`` stores whose label starts with ``prefix``, ignoring case."""
    return explore.stores_with_prefix(Chain(spark, data_dir).store_sales, prefix, count)


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each brand spelling in the item master and sales data with its normalised join key."""
    chain = Chain(spark, data_dir)
    return diagnostics.count_brand_spellings(chain.item_master, chain.store_sales)


def store_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollar sales and share of store sales for each store and brand."""
    return explode_sales_shares(Chain(spark, data_dir).sales)


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sales rows and return them with their rejection reasons."""
    return extraction.quarantine_sales(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "sales-rejects")
    )


def pivot_sales(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = HEADLINE_BRANDS
) -> DataFrame:
    """Pivot to one row per store, with sales and share for each of ``brands`` and for all others combined."""
    id_cols = ["store_number", "geography", "price_zone"]
    measures = {"dollar_sales": "sales", "sales_share": "share"}
    return reshape.pivot_brands(
        store_sales_share(spark, data_dir), id_cols, brands, measures
    )


def sales_share_histogram(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Compute a histogram of each brand's sales share across stores."""
    shares_df = materialize(
        store_sales_share(spark, data_dir).select("brand", "sales_share")
    )
    return explore.compute_histogram(
        shares_df, "sales_share", ["brand"], bins
    ).withColumnRenamed("count", "stores")


def sales_curve_knees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many top brands drive each store's sales, using the knee of its descending brand sales curve."""
    return knee.find_sales_curve_knees(Chain(spark, data_dir).sales)


def classify_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each workbook sheet as long-format sales, a store list, a brand sheet or a sheet to skip."""
    sheets_df = workbooks.describe_sheets(Chain(spark, data_dir).workbook_rows)
    return sheets_df.select("workbook", "sheet", "sheet_role", "brand", "row_count")


def read_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each sheet's sales columns by header and cast them. Unparseable numbers are quarantined."""
    records_df = materialize(Chain(spark, data_dir).sheet_records)
    OutputFolder.scratch(spark, "sheet-columns").write(
        "quarantine/cells", workbooks.find_unparseable_cells(records_df)
    )
    return records_df.select(*workbooks.RECORD_COLUMNS)


def merge_brand_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each workbook's brand sheets to its store list, keeping only stores present in every sheet."""
    return workbooks.merge_brand_sales(
        workbooks.validate_stores(Chain(spark, data_dir).sheet_records)
    )


def dropped_workbook_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores dropped by ``merge_brand_sheets`` with their rejection reasons."""
    return workbooks.get_rejected_stores(
        workbooks.validate_stores(Chain(spark, data_dir).sheet_records)
    )


def workbook_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid workbooks. Each needs exactly one store list, a brand sheet and all required headers."""
    return workbooks.validate_workbooks(
        workbooks.describe_sheets(Chain(spark, data_dir).workbook_rows)
    )


def sheet_heading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers missing from each sales sheet, with any likely misspelling or match in another row."""
    chain = Chain(spark, data_dir)
    return workbooks.find_missing_headers(chain.workbook_rows, chain.sheets)


def workbook_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dollar sales and sales share per store and brand from workbooks of either layout."""
    return extraction.extract_sales(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "workbook-sales")
    )
