"""Build the store table by joining sales to shelf space.

A *unit* is a store and planogram pair. The table has two formats. The flat *fact* format has one
row per unit and brand and is used for storage and reporting. The nested *units* format has one row per
unit, with its brands in an array sorted by name. The array size is bounded by the number of brands in
the category, and per-unit calculations run on a single row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfshare.config import ReportConfig
from shelfshare.functions.arrays import (
    brand_entry,
    brand_sum,
    select_with_pushdown_barrier,
    safe_divide,
)
from shelfshare.operators.joins import collect_distinct_values, join_lookup

UNIT_KEY = ("store_number", "dbkey")
UNIT_ATTRIBUTES = ("geography", "price_zone", "state", "pog")
MEASURES = (
    "dollar_sales",
    "sales_share",
    "space",
    "space_share",
    "brand_index",
    "dollars_per_inch",
)
FACT_COLUMNS = (*UNIT_KEY, "brand", *UNIT_ATTRIBUTES, *MEASURES)


def clean_store_list(store_planograms: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate by store and planogram, returning the planogram name and state.

    If duplicates conflict, the first row ordered by planogram name and then state is kept.
    """
    return (
        store_planograms.dropna(subset=[*UNIT_KEY, "desc9", "pog_name"])
        .groupBy(*UNIT_KEY)
        .agg(expr("min(struct(pog_name, desc9)) AS listing"))
        .selectExpr(*UNIT_KEY, "listing.desc9 AS state", "listing.pog_name AS pog")
    )


def build_units(
    store_sales: DataFrame,
    space: DataFrame,
    store_list: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the units format for every listed pair whose store has sales and whose planogram has space.

    A brand with only sales or only space is kept, with nulls for the other side. The brand index is
    sales share divided by space share, times 100, so 100 means that space is proportional to sales.

    ``store_sales`` holds cleaned sales in the stores format. Space is nested the same way, so the joins
    process one row per unit instead of one per unit and brand.
    """
    planograms = space.groupBy("dbkey").agg(
        expr("collect_list(struct(brand, space, space_share)) AS shelved")
    )
    brands_expr = f"""
        sort_array(map_values(map_zip_with(
            map_from_arrays(sold.brand, sold),
            map_from_arrays(shelved.brand, shelved),
            (brand, sale, shelf) -> struct(
                brand AS brand,
                sale.dollar_sales AS dollar_sales,
                sale.sales_share AS sales_share,
                shelf.space AS space,
                shelf.space_share AS space_share,
                {safe_divide("sale.sales_share", "shelf.space_share")} * 100 AS brand_index,
                {safe_divide("sale.dollar_sales", "shelf.space")} AS dollars_per_inch))))"""
    # Cleaned sales are already partitioned by store, so a plain join does not reshuffle them.
    units = join_lookup(
        store_sales.join(store_list, "store_number"), planograms, ["dbkey"]
    )
    return units.selectExpr(
        *scope,
        *UNIT_KEY,
        *UNIT_ATTRIBUTES,
        select_with_pushdown_barrier(brands_expr, "brands"),
    )


def units_to_fact(
    units: DataFrame, scope: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``units`` to the fact format, appending any ``extra`` unit-level columns."""
    return units.selectExpr("*", "inline(brands)").select(*scope, *FACT_COLUMNS, *extra)


def fact_to_units(fact: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert a stored fact table to the nested units format."""
    return fact.groupBy(*scope, *UNIT_KEY, *UNIT_ATTRIBUTES).agg(
        expr(
            f"sort_array(collect_list(struct(brand, {', '.join(MEASURES)}))) AS brands"
        )
    )


def explode_brands(units: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` to one row per unit and ``brand``, with the unit's matching ``entry`` or null."""
    return (
        units.selectExpr("*", "brands.brand AS names")
        .selectExpr("*", f"explode({array_col}) AS brand")
        .selectExpr("* EXCEPT (names)", f"{brand_entry('brand', 'names')} AS entry")
    )


def unit_totals(units: DataFrame) -> DataFrame:
    """Compute each unit's total sales, total space, and counts of brands sold and shelved."""
    return units.selectExpr(
        *UNIT_KEY,
        f"{brand_sum('b.dollar_sales')} AS total_sales",
        f"{brand_sum('b.space')} AS total_space",
        "bigint(size(array_compact(brands.dollar_sales))) AS brands_sold",
        "bigint(size(array_compact(brands.space))) AS brands_shelved",
    )


def collect_brands(
    units: DataFrame, max_brands: int = ReportConfig.max_brands
) -> list[str]:
    """Collect the distinct brands across all units in code point order, for use as pivot columns."""
    return collect_distinct_values(
        units.selectExpr("explode(brands.brand) AS brand"), "brand", max_brands
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example if any key is duplicated."""
    duplicate = df.groupBy(*key_cols).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"a key occurs more than once: {duplicate.asDict()}")
