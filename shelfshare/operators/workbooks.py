"""Parse and validate sales workbooks represented as rows of cells.

A single-sheet workbook holds sales in long format. A multi-sheet workbook has a store list and one
sheet per brand, each with a banner above its header. All workbooks are processed independently in
one query plan. Sales rows are only grouped by store, so even a single very large workbook is
distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    trim,
    upper,
    when,
)

from shelfshare.config import BRAND_ALIASES, TableSheet, WorkbookLayout
from shelfshare.functions.numbers import (
    parse_decimal,
    parse_identifier,
    deterministic_sum,
)
from shelfshare.functions.text import brand_key, find_header_index
from shelfshare.operators.joins import join_lookup
from shelfshare.operators.master_sheets import inspect_sheets
from shelfshare.operators.sales import (
    SALES_COLUMNS,
    clean_sales,
    get_rejected_sales,
    explode_sales_shares,
)
from shelfshare.operators.shares import brand_share
from shelfshare.operators.shuffles import transform_by_key

RECORD_COLUMNS = ("workbook", "sheet", "row_no", "sheet_role", *SALES_COLUMNS)

_STORE_KEY = ("workbook", "store_number")
_REQUIRED_COLUMNS = {
    "long": SALES_COLUMNS,
    "store_list": ("store_number", "geography", "price_zone"),
    "brand": ("store_number", "dollar_sales"),
}


def describe_sheets(
    rows: DataFrame,
    layout: WorkbookLayout = WorkbookLayout(),
    aliases: Mapping[str, str] = BRAND_ALIASES,
) -> DataFrame:
    """Return one row per sheet with its role, brand, row count and the column index of each header.

    ``sheet_role`` is ``long`` for a single-sheet workbook. Otherwise it is ``skip``, ``store_list``
    or ``brand``, based on the sheet name. ``store_lists`` and ``brand_sheets`` are per-workbook counts.
    """
    sheet_name = upper("sheet")
    row_no = col("row_no")
    cells = col("cells")
    role = (
        when(expr("count(*) OVER (PARTITION BY workbook) = 1"), "long")
        .when(
            sheet_name.contains(layout.contents_word) | (trim(sheet_name) == ""), "skip"
        )
        .when(sheet_name.contains(layout.store_list_word), "store_list")
        .otherwise("brand")
    )
    header = expr(
        "CASE sheet_role WHEN 'skip' THEN NULL WHEN 'long' THEN top_row ELSE row_below_banner END"
    )
    return (
        rows.groupBy("workbook", "sheet")
        .agg(
            expr("count(*) AS row_count"),
            F.max(when(row_no == layout.single_sheet_header_row, cells)).alias(
                "top_row"
            ),
            F.max(when(row_no == layout.header_row, cells)).alias("row_below_banner"),
        )
        .withColumn("sheet_role", role)
        .select(
            "workbook",
            "sheet",
            "sheet_role",
            when(expr("sheet_role = 'brand'"), brand_key(col("sheet"), aliases)).alias(
                "brand"
            ),
            "row_count",
            expr(
                "count_if(sheet_role = 'store_list') OVER (PARTITION BY workbook) AS store_lists"
            ),
            expr(
                "count_if(sheet_role = 'brand') OVER (PARTITION BY workbook) AS brand_sheets"
            ),
            expr(
                f"if(sheet_role = 'long', {layout.single_sheet_header_row:d}, {layout.header_row:d}) AS header_row"
            ),
            header.isNotNull().alias("has_header"),
            *(
                find_header_index(header, text).alias(f"{column}_cell")
                for column, text in layout.headings.items()
            ),
        )
    )


def validate_workbooks(
    sheets: DataFrame, layout: WorkbookLayout = WorkbookLayout()
) -> DataFrame:
    """Return the structural errors in each workbook. ``sheet`` and ``heading`` identify missing headers."""
    structure_errors = (
        sheets.filter("sheet_role <> 'long' AND (store_lists <> 1 OR brand_sheets = 0)")
        .selectExpr(
            "workbook",
            """CASE WHEN store_lists = 0 THEN 'no_store_list'
                    WHEN store_lists > 1 THEN 'several_store_lists'
                    ELSE 'no_brand_sheet'
               END AS reason""",
        )
        .distinct()
    )
    missing_headers = [
        when(
            expr(f"sheet_role = '{role}' AND {column}_cell IS NULL"),
            layout.headings[column],
        )
        for role, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ]
    header_errors = sheets.selectExpr("*", "'missing_heading' AS reason").select(
        "workbook",
        "reason",
        "sheet",
        explode(array_compact(array(*missing_headers))).alias("heading"),
    )
    return structure_errors.unionByName(header_errors, allowMissingColumns=True)


def find_missing_headers(
    rows: DataFrame, sheets: DataFrame, layout: WorkbookLayout = WorkbookLayout()
) -> DataFrame:
    """Return the required headers missing from each sheet, with hints for fixing them.

    ``similar_cell`` is a near match in ``expected_row``, and ``found_row`` is the first row that contains
    all of the sheet's required headers. Each is null if there is no match.
    """

    def find_missing_for_role(role: str) -> DataFrame:
        header_row = (
            layout.single_sheet_header_row if role == "long" else layout.header_row
        )
        sheet_spec = TableSheet(
            {column: layout.headings[column] for column in _REQUIRED_COLUMNS[role]},
            header_row,
        )
        has_missing_header = " OR ".join(
            f"{column}_cell IS NULL" for column in sheet_spec.headings
        )
        invalid_sheets = sheets.filter(
            f"sheet_role = '{role}' AND ({has_missing_header})"
        )
        return inspect_sheets(
            join_lookup(rows, invalid_sheets, ["workbook", "sheet"], "left_semi"),
            sheet_spec,
        ).selectExpr(
            "workbook",
            "sheet",
            f"'{role}' AS sheet_role",
            "inline(missing) AS (heading, similar_cell)",
            f"{header_row:d} AS expected_row",
            "headings_row AS found_row",
        )

    return reduce(DataFrame.union, map(find_missing_for_role, _REQUIRED_COLUMNS))


def read_records(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Parse the rows below each sheet's header into typed sales columns, matched by header name.

    Missing, blank or unparseable cells become null. The raw text of the two numeric columns
    is retained for ``find_unparseable_cells``.
    """
    text_exprs = {
        column: f"nullif(trim(get(cells, {column}_cell)), '')"
        for column in SALES_COLUMNS
    }
    return (
        join_lookup(rows, sheets.filter("has_header"), ["workbook", "sheet"])
        .filter("row_no > header_row")
        .selectExpr(
            "workbook",
            "sheet",
            "row_no",
            "sheet_role",
            "brand",
            "store_lists",
            "brand_sheets",
            *(
                f"{text_exprs[column]} AS {column}"
                for column in ("geography", "price_zone", "product")
            ),
            *(
                f"{text_exprs[column]} AS {column}_text"
                for column in ("store_number", "dollar_sales")
            ),
        )
        .withColumns(
            {
                "store_number": parse_identifier(col("store_number_text")),
                "dollar_sales": parse_decimal(col("dollar_sales_text")),
            }
        )
    )


def find_unparseable_cells(records: DataFrame) -> DataFrame:
    """Return the non-blank store number and dollar sales cells that could not be parsed."""
    return records.selectExpr(
        "workbook",
        "sheet",
        "row_no",
        """stack(2, 'store_number', if(store_number IS NULL, store_number_text, NULL),
                    'dollar_sales', if(dollar_sales IS NULL, dollar_sales_text, NULL)) AS (expected, cell_text)""",
    ).filter("cell_text IS NOT NULL")


def validate_stores(records: DataFrame) -> DataFrame:
    """Validate the stores in multi-sheet workbooks, returning one row per store and sheet.

    A store is valid (null ``reason``) if the store list and every brand sheet each have exactly one
    distinct entry for it. Counting the sheets with an entry avoids a separate join per sheet.
    """
    return transform_by_key(
        records.filter("sheet_role <> 'long' AND store_number IS NOT NULL"),
        _STORE_KEY,
        _compute_store_status,
    )


def _compute_store_status(records: DataFrame) -> DataFrame:
    entry_expr = """
        CASE WHEN sheet_role = 'store_list' AND geography IS NOT NULL AND price_zone IS NOT NULL
             THEN struct(geography, price_zone, double(NULL) AS dollar_sales)
             WHEN sheet_role = 'brand' AND dollar_sales IS NOT NULL
             THEN struct(string(NULL) AS geography, string(NULL) AS price_zone, dollar_sales)
        END"""
    store_window = "OVER (PARTITION BY workbook, store_number)"
    return (
        records.groupBy(
            "workbook", "store_number", "sheet", "brand", "store_lists", "brand_sheets"
        )
        .agg(
            expr(f"min({entry_expr}) AS entry"),
            expr(f"max({entry_expr}) AS last_entry"),
        )
        .selectExpr(
            "workbook",
            "store_number",
            "brand",
            "entry.dollar_sales",
            "store_lists = 1 AND brand_sheets > 0 AS well_formed",
            f"max(if(brand IS NULL, entry, NULL)) {store_window} AS listing",
            f"max(entry <> last_entry) {store_window} AS conflicting",
            f"brand_sheets - count(entry.dollar_sales) {store_window} AS missing_sheets",
        )
        .selectExpr(
            "* EXCEPT (well_formed, conflicting)",
            """CASE WHEN NOT well_formed THEN 'bad_workbook'
                    WHEN conflicting THEN 'conflict'
                    WHEN listing IS NULL THEN 'not_listed'
                    WHEN missing_sheets > 0 THEN 'missing_brand'
               END AS reason""",
        )
    )


def merge_brand_sales(validated_stores: DataFrame) -> DataFrame:
    """Sum dollar sales across each brand's sheets for every store that passes ``validate_stores``."""
    return (
        validated_stores.filter("reason IS NULL AND brand IS NOT NULL")
        .groupBy(
            "workbook",
            "store_number",
            "brand",
            "listing.geography",
            "listing.price_zone",
        )
        .agg(deterministic_sum(col("dollar_sales")).alias("dollar_sales"))
    )


def get_rejected_stores(validated_stores: DataFrame) -> DataFrame:
    """Return the stores that fail ``validate_stores``, with the reason and how many brand sheets omit them."""
    return (
        validated_stores.filter("reason IS NOT NULL")
        .select("workbook", "store_number", "reason", "missing_sheets")
        .distinct()
    )


def get_rejected_long_rows(records: DataFrame) -> DataFrame:
    """Return the invalid rows of single-sheet workbooks, with the rejection reason."""
    return get_rejected_sales(_select_long_rows(records), ["workbook"])


def compute_workbook_sales(
    records: DataFrame,
    validated_stores: DataFrame,
    aliases: Mapping[str, str] = BRAND_ALIASES,
) -> DataFrame:
    """Compute dollar sales and sales share per workbook, store and brand, tagged with the workbook's ``layout``."""
    share = brand_share("dollar_sales", _STORE_KEY)
    sales_by_layout = {
        "sheets": transform_by_key(
            validated_stores,
            _STORE_KEY,
            lambda df: merge_brand_sales(df).withColumn("sales_share", share),
        ),
        "long": explode_sales_shares(
            clean_sales(_select_long_rows(records), aliases, ["workbook"]), ["workbook"]
        ),
    }
    multi_sheet_sales, long_format_sales = (
        sales.selectExpr(
            "workbook",
            "store_number",
            "brand",
            f"'{layout}' AS layout",
            "geography",
            "price_zone",
            "dollar_sales",
            "sales_share",
        )
        for layout, sales in sales_by_layout.items()
    )
    return multi_sheet_sales.unionByName(long_format_sales)


def _select_long_rows(records: DataFrame) -> DataFrame:
    return records.filter("sheet_role = 'long'").select("workbook", *SALES_COLUMNS)
