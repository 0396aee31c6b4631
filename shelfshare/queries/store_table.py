"""Queries that build and analyse the store table, which joins sales to shelf space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import BRAND_ALIASES, ReallocationPolicy, key_of_brand
from shelfshare.operators import diagnostics, recommend, units
from shelfshare.plans import extraction
from shelfshare.plans.chain import Chain
from shelfshare.sources.outputs import OutputFolder
from shelfshare.workspace import materialize, run_concurrently


def store_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated store-planogram pairs with their state and planogram name."""
    return Chain(spark, data_dir).store_list


def shelf_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares, index and dollars per inch by store, planogram and brand from positions and long-format sales."""
    return extraction.build_store_table(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "store-table")
    )


def ready_space_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store table from the manually maintained space sheet."""
    output = OutputFolder.scratch(spark, "store-table")
    return extraction.build_store_table_from_ready_space(Chain(spark, data_dir), output)


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store table for each sales workbook from the printed planograms."""
    return extraction.extract_store_table(
        Chain(spark, data_dir), OutputFolder.scratch(spark, "extraction")
    )


def unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales and total shelf space per store and planogram."""
    return units.unit_totals(Chain(spark, data_dir).units)


def over_indexed_stores(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
    brand: str | None = None,
) -> DataFrame:
    """Return the stores where a brand's sales share is well above its space share, optionally for one ``brand``."""
    brand_key = brand and key_of_brand(brand, BRAND_ALIASES)
    return recommend.filter_over_indexed(
        Chain(spark, data_dir).fact, policy, brand_key
    ).select(*recommend.INDEX_COLUMNS)


def under_indexed_stores(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
    brand: str | None = None,
) -> DataFrame:
    """Return the stores where a brand's sales share is well below its space share, optionally for one ``brand``."""
    brand_key = brand and key_of_brand(brand, BRAND_ALIASES)
    return recommend.filter_under_indexed(
        Chain(spark, data_dir).fact, policy, brand_key
    ).select(*recommend.INDEX_COLUMNS)


def top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand with the highest index for each store and planogram."""
    return recommend.get_top_brands(Chain(spark, data_dir).units)


def brand_coverage(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Report where each brand has too little or too much space, sales without space, or space without sales."""
    return diagnostics.brand_coverage(Chain(spark, data_dir).fact, policy)


def brand_ranks(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return each brand's position on the radar chart and its mean index."""
    return diagnostics.brand_ranks(
        Chain(spark, data_dir).units, policy.resolving(BRAND_ALIASES)
    )


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each brand's index, for comparison with the thresholds."""
    return diagnostics.estimate_index_quantiles(Chain(spark, data_dir).fact)


def store_funnel(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Report whether each store gets a recommendation, or which join or validation check drops it."""
    chain = Chain(spark, data_dir)
    sales_df, space_df = run_concurrently(
        spark,
        lambda: materialize(chain.sales),
        lambda: materialize(chain.planned_space),
    )
    units_df = units.build_units(sales_df, space_df, chain.store_list)
    policy = policy.resolving(BRAND_ALIASES)
    return diagnostics.store_funnel(
        chain.store_sales,
        chain.store_planograms,
        sales_df,
        chain.store_list,
        units_df,
        policy,
    )
