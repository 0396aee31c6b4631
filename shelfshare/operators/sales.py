"""Clean long-format sales data, which has one row per store and product.

Cleaned sales have two formats. The flat *shares* format has one row per store and brand. The nested *stores*
format has one row per store, with ``brand, dollar_sales, sales_share`` in the ``sold`` array, sorted by brand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, when

from shelfshare.config import BRAND_ALIASES
from shelfshare.functions.arrays import (
    brand_sum,
    select_with_pushdown_barrier,
    safe_divide,
)
from shelfshare.functions.numbers import finite, is_finite, deterministic_sum
from shelfshare.functions.text import brand_key, product_brand
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.operators.shuffles import transform_by_key

SALES_COLUMNS = ("store_number", "geography", "price_zone", "product", "dollar_sales")


def clean_sales(
    sales: DataFrame,
    aliases: Mapping[str, str] = BRAND_ALIASES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each normalised brand's dollar sales and share of the store total, in the stores format.

    Drops incomplete rows and unbranded products, and deduplicates the rest. A store with conflicting
    amounts for a product, or with more than one geography or price zone, is excluded entirely,
    since none of its shares would be reliable. ``get_rejected_sales`` returns the rejected rows.

    Aggregates by product, then brand, then store. A typical store needs one shuffle; for a skewed store, the final
    task sees at most one row per brand. ``sales`` is read twice, so it should be a stored table.
    """
    store_key = [*scope, "store_number"]
    sold_expr = f"""
        transform(brands, b -> struct(
            b.brand AS brand, b.amount AS dollar_sales, {safe_divide("b.amount", "total")} AS sales_share))"""
    return (
        transform_by_key(
            _filter_valid_sales(sales),
            store_key,
            lambda valid_sales: _aggregate_by_store(valid_sales, store_key, aliases),
        )
        .selectExpr("*", f"{brand_sum('b.amount')} AS total")
        .selectExpr(
            *store_key, "labels.*", select_with_pushdown_barrier(sold_expr, "sold")
        )
    )


def explode_sales_shares(
    store_sales: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Convert the nested stores format to the flat shares format."""
    return store_sales.selectExpr("*", "inline(sold)").select(
        *scope,
        "store_number",
        "brand",
        "geography",
        "price_zone",
        "dollar_sales",
        "sales_share",
    )


def nest_sales_shares(shares: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert the flat shares format to the nested stores format."""
    return shares.groupBy(*scope, "store_number", "geography", "price_zone").agg(
        expr(
            "sort_array(collect_list(struct(brand, dollar_sales, sales_share))) AS sold"
        )
    )


def get_rejected_sales(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row that ``clean_sales`` rejects, with the reason and its occurrence count."""
    store_key = [*scope, "store_number"]
    inconsistent_stores = broadcast_if_small(
        transform_by_key(
            _filter_valid_sales(sales),
            store_key,
            lambda valid_sales: _find_inconsistent_stores(valid_sales, store_key),
        )
    )
    reason = (
        when(~_is_complete(), "missing_value")
        .when(_has_brand(), col("store_fault"))
        .otherwise("no_brand")
    )
    return (
        join_lookup(sales, inconsistent_stores, store_key, "left")
        .withColumns({"reason": reason, "dollar_sales": finite(col("dollar_sales"))})
        .filter("reason IS NOT NULL")
        .groupBy(*scope, *SALES_COLUMNS, "reason")
        .agg(expr("count(*) AS copies"))
    )


def _filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(_is_complete() & _has_brand()).selectExpr(
        "*", "struct(geography, price_zone) AS labels"
    )


def _aggregate_by_store(
    valid_sales: DataFrame, store_key: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Return one row per consistent store with its ``labels`` and sorted ``brands``, each with an ``amount``."""
    labels_expr = "struct(geography, price_zone)"
    return (
        # Including the labels in the grouping key allows hash aggregation, so the raw rows are never sorted.
        valid_sales.groupBy(*store_key, "product", "geography", "price_zone")
        .agg(expr("min(dollar_sales) AS low"), expr("max(dollar_sales) AS high"))
        .groupBy(
            *store_key, brand_key(product_brand(col("product")), aliases).alias("brand")
        )
        .agg(
            deterministic_sum(col("low")).alias("amount"),
            expr(f"min({labels_expr}) AS labels"),
            expr(
                f"every(low = high) AND min({labels_expr}) = max({labels_expr}) AS consistent"
            ),
        )
        .groupBy(*store_key)
        .agg(
            expr("sort_array(collect_list(struct(brand, amount))) AS brands"),
            expr("every(consistent) AND min(labels) = max(labels) AS consistent"),
            expr("min(labels) AS labels"),
        )
        .filter("consistent")
    )


def _find_inconsistent_stores(
    valid_sales: DataFrame, store_key: Sequence[str]
) -> DataFrame:
    """Return each inconsistent store, with the reason in ``store_fault``."""
    return (
        _get_product_min_max(valid_sales, store_key)
        .groupBy(*store_key)
        .agg(expr("""CASE WHEN max(low <> high) THEN 'repeated_product'
                           WHEN min(low.labels) <> max(low.labels) THEN 'store_mismatch'
                      END AS store_fault"""))
        .filter("store_fault IS NOT NULL")
    )


def _get_product_min_max(valid_sales: DataFrame, store_key: Sequence[str]) -> DataFrame:
    """Return the min (``low``) and max (``high``) record per store and product; they differ if any rows conflict."""
    record_expr = "struct(labels, dollar_sales)"
    return valid_sales.groupBy(*store_key, "product").agg(
        expr(f"min({record_expr}) AS low"), expr(f"max({record_expr}) AS high")
    )


def _is_complete() -> Column:
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in SALES_COLUMNS)
    ) & is_finite(col("dollar_sales"))


def _has_brand() -> Column:
    return trim(product_brand(col("product"))) != ""
