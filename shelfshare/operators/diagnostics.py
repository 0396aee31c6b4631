"""Diagnostics for data dropped by the recommendation pipeline, and chain-wide brand metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from shelfshare.config import BRAND_ALIASES, ReallocationPolicy
from shelfshare.functions.text import brand_key, label_brand, product_brand
from shelfshare.operators.joins import join_salted
from shelfshare.operators.recommend import has_priority_index, classify_index
from shelfshare.operators.space import union_sources
from shelfshare.operators.units import units_to_fact

# HyperLogLog sketches with 2^13 buckets estimate distinct store counts with a standard error of about 1%.
_SKETCH_BITS = 13
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def count_brand_spellings(
    item_master: DataFrame, sales: DataFrame, aliases: Mapping[str, str] = BRAND_ALIASES
) -> DataFrame:
    """Return each raw brand and product string with its normalized brand key and row count."""
    spelling = col("spelling")
    brand_name = when(
        expr("source = 'store_sales'"), product_brand(spelling)
    ).otherwise(spelling)
    spellings_by_source = {
        "item_master": item_master.selectExpr("brand AS spelling"),
        "store_sales": sales.selectExpr("product AS spelling"),
    }
    return (
        union_sources(spellings_by_source)
        .dropna()
        .groupBy("source", "spelling")
        .agg(expr("count(*) AS row_count"))
        .select(
            "source",
            "spelling",
            brand_key(brand_name, aliases).alias("brand"),
            "row_count",
        )
    )


def infer_description_brands(positions: DataFrame) -> DataFrame:
    """Return each distinct item description with the brand inferred from its capitalization."""
    return (
        positions.filter("long_description IS NOT NULL")
        .groupBy("long_description")
        .agg(expr("count(*) AS row_count"))
        .select(
            "long_description",
            label_brand(col("long_description")).alias("label_brand"),
            "row_count",
        )
    )


def unmatched_upcs(positions: DataFrame, items: DataFrame) -> DataFrame:
    """Find shelved UPCs that contribute no space because their item master record is missing or incomplete.

    Each row gives the reason and the number of affected positions, planograms and facings.
    """
    shelf_counts = (
        positions.filter("upc IS NOT NULL")
        .distinct()
        .groupBy("upc")
        .agg(
            expr("count(*) AS positions"),
            expr("count(DISTINCT dbkey) AS planograms"),
            expr("coalesce(sum(facings), 0L) AS facings"),
        )
    )
    item_counts = items.groupBy("upc").agg(
        expr("count(brand) AS branded"), expr("count(brand, width) AS complete")
    )
    reason_sql = "CASE WHEN branded IS NULL THEN 'unknown' WHEN branded = 0 THEN 'no_brand' ELSE 'no_width' END"
    return (
        shelf_counts.join(item_counts, "upc", "left")
        .filter("coalesce(complete, 0) = 0")
        .selectExpr(
            "upc", f"{reason_sql} AS reason", "positions", "planograms", "facings"
        )
    )


def store_funnel(
    raw_sales: DataFrame,
    raw_store_list: DataFrame,
    sales: DataFrame,
    store_list: DataFrame,
    units: DataFrame,
    policy: ReallocationPolicy,
) -> DataFrame:
    """Label each store in either raw table with the first pipeline step that drops it, or ``recommended``.

    Store numbers from all steps are unioned and counted in a single aggregation to avoid joins.
    """
    tables = {
        "known": raw_store_list,
        "reported": raw_sales,
        "accepted": sales,
        "listed": store_list,
    }
    stores_by_step = {step: df.select("store_number") for step, df in tables.items()}
    stores_by_step["shelved"] = units.select(
        "store_number", has_priority_index(policy).alias("in_cohort")
    )
    return (
        union_sources(stores_by_step)
        .filter("store_number IS NOT NULL")
        .groupBy("store_number")
        .agg(
            *(
                expr(f"count_if(source = '{step}') AS {step}")
                for step in stores_by_step
            ),
            expr("count_if(in_cohort) AS recommended"),
        )
        .selectExpr(
            "store_number",
            """CASE WHEN reported = 0 THEN 'no_sales'
                    WHEN accepted = 0 THEN 'sales_rejected'
                    WHEN listed = 0 THEN 'no_planogram'
                    WHEN shelved = 0 THEN 'no_space'
                    WHEN recommended = 0 THEN 'no_priority_index'
                    ELSE 'recommended'
               END AS outcome""",
            "listed AS listed_units",
            "recommended AS recommended_units",
        )
    )


def brand_coverage(fact: DataFrame, policy: ReallocationPolicy) -> DataFrame:
    """Count the units in which each brand has too little or too much shelf space, no space, or no sales."""
    return (
        fact.withColumn("band", classify_index(col("brand_index"), policy))
        .groupBy("brand")
        .agg(
            expr("count(*) AS units"),
            expr("count_if(band = 'over') AS over_units"),
            expr("count_if(band = 'under') AS under_units"),
            expr("count_if(space IS NULL) AS unshelved_units"),
            expr(
                "coalesce(sum(dollar_sales) FILTER (WHERE space IS NULL), 0D) AS unshelved_sales"
            ),
            expr("count_if(dollar_sales IS NULL) AS unsold_units"),
            expr(
                "coalesce(sum(space) FILTER (WHERE dollar_sales IS NULL), 0D) AS unsold_space"
            ),
        )
    )


def brand_ranks(units: DataFrame, policy: ReallocationPolicy) -> DataFrame:
    """Assign each brand a radar chart axis in name order and compute its mean index over the charted units.

    A unit is charted if it has an index for the priority brand. Within those units, a missing index counts as 0.
    """
    totals = (
        units_to_fact(
            units.withColumn("charted", has_priority_index(policy)), extra=["charted"]
        )
        .groupBy("brand")
        .agg(
            expr("sum(brand_index) FILTER (WHERE charted) AS index_total"),
            expr("count(brand_index) AS indexed"),
        )
    )
    global_window = Window.partitionBy()
    charted_unit_count = F.max(
        when(col("brand") == policy.priority_brand, col("indexed"))
    ).over(global_window)
    return totals.select(
        "brand",
        row_number().over(global_window.orderBy("brand")).alias("brand_rank"),
        count("*").over(global_window).cast("int").alias("brand_count"),
        try_divide(zeroifnull("index_total"), charted_unit_count).alias("mean_index"),
    )


def estimate_index_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each brand's index using mergeable sketches."""
    return (
        fact.filter("brand_index IS NOT NULL")
        .groupBy("brand")
        .agg(
            expr("count(*) AS units"),
            percentile_approx("brand_index", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "brand",
            "units",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )


def compute_item_distribution(positions: DataFrame, store_list: DataFrame) -> DataFrame:
    """Compute the exact planogram count and approximate distinct store count for each item.

    Builds one HyperLogLog sketch of stores per planogram, then merges the sketches by item.
    This avoids materializing the very large set of item-store pairs.
    """
    store_sketches = store_list.groupBy("dbkey").agg(
        hll_sketch_agg("store_number", _SKETCH_BITS).alias("sketch")
    )
    item_planograms = positions.select("upc", "dbkey").dropna().distinct()
    return (
        join_salted(
            item_planograms, store_sketches, ["dbkey"], salt_by="upc", how="left"
        )
        .groupBy("upc")
        .agg(
            expr("count(*) AS planograms"),
            expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(sketch, true)), 0L) AS stores"
            ),
        )
    )
