"""Derive linear shelf space per planogram and brand from placements or precomputed values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from shelfshare.config import BRAND_ALIASES, WIDTH_PATTERN
from shelfshare.functions.numbers import finite, parse_width, deterministic_sum
from shelfshare.functions.text import brand_key, column_named
from shelfshare.operators.joins import join_lookup
from shelfshare.operators.shares import brand_share

_SPACE_SUFFIX = "_space"
_SHARE_SUFFIX = "_space_share"


def parse_items(
    item_master: DataFrame,
    aliases: Mapping[str, str] = BRAND_ALIASES,
    width_pattern: str = WIDTH_PATTERN,
) -> DataFrame:
    """Return every item master row with its brand key and its width in inches, where parseable."""
    return item_master.select(
        "upc",
        brand_key(col("brand"), aliases).alias("brand"),
        col("width").alias("width_text"),
        parse_width(col("width"), width_pattern).alias("width"),
    )


def compute_position_space(positions: DataFrame, items: DataFrame) -> DataFrame:
    """Return each distinct shelf position with its brand and linear inches, once per matching item master row."""
    return join_lookup(positions.distinct(), items, ["upc"]).selectExpr(
        "dbkey",
        "shelf_no",
        "slot_no",
        "upc",
        "facings",
        "brand",
        "width",
        "facings * width AS linear_space",
    )


def compute_brand_space(placements: DataFrame, items: DataFrame) -> DataFrame:
    """Compute inches and space share per planogram and brand from ``dbkey, upc, facings`` rows."""
    return aggregate_space(compute_placement_space(placements, items))


def compute_placement_space(placements: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the inches each placement contributes to a brand, dropping unknown and unbranded UPCs.

    A UPC duplicated in the item master counts once per row. Pre-aggregating its widths gives the
    same total as joining every placement to every matching row, without the join fan-out.
    """
    with_widths = join_lookup(placements, sum_item_widths(items), ["upc"])
    return with_widths.selectExpr("dbkey", "brand", "facings * width AS space")


def sum_item_widths(items: DataFrame) -> DataFrame:
    """Sum ``width`` per ``upc`` and ``brand`` in the item master."""
    return (
        items.filter("brand IS NOT NULL")
        .groupBy("upc", "brand")
        .agg(deterministic_sum(col("width")).alias("width"))
    )


def aggregate_space(df: DataFrame) -> DataFrame:
    """Sum ``space`` per ``dbkey`` and ``brand`` and add its share. A brand with no known width gets 0 inches."""
    return (
        df.groupBy("dbkey", "brand")
        .agg(coalesce(deterministic_sum(col("space")), lit(0.0)).alias("space"))
        .withColumn("space_share", brand_share("space", ["dbkey"]))
    )


def ready_space(
    sheet: DataFrame, aliases: Mapping[str, str] = BRAND_ALIASES
) -> DataFrame:
    """Unpivot a sheet of ``<brand>_space`` and ``<brand>_space_share`` columns into the space table.

    Values are kept as supplied. Planograms with conflicting rows are excluded.
    """
    brand_structs = [
        struct(
            brand_key(lit(prefix.replace("_", " ")), aliases).alias("brand"),
            column_named(prefix + _SPACE_SUFFIX).alias("space"),
            column_named(prefix + _SHARE_SUFFIX).alias("space_share"),
        )
        for prefix in _get_brand_prefixes(sheet)
    ]
    return (
        _clean_space_measures(sheet)
        .filter("dbkey IS NOT NULL")
        .select("dbkey", array(*brand_structs).alias("figures"))
        .groupBy("dbkey")
        .agg(expr("min(figures) AS lowest"), expr("max(figures) AS highest"))
        .filter("lowest = highest")
        .selectExpr("dbkey", "inline(lowest)")
        .filter("space IS NOT NULL OR space_share IS NOT NULL")
    )


def get_rejected_ready_space(sheet: DataFrame) -> DataFrame:
    """Return the distinct rows that ``ready_space`` rejects, with the reason."""
    distinct_rows = _clean_space_measures(sheet).distinct()
    conflicts = (
        distinct_rows.groupBy("dbkey")
        .agg(expr("count(*) AS versions"))
        .filter("versions > 1")
    )
    return (
        join_lookup(distinct_rows, conflicts, ["dbkey"], "left")
        .filter("dbkey IS NULL OR versions IS NOT NULL")
        .withColumn(
            "reason", expr("if(dbkey IS NULL, 'no_key', 'conflicting_figures')")
        )
        .drop("versions")
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its ``source``. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def compare_printed_to_planned(printed: DataFrame, planned: DataFrame) -> DataFrame:
    """Compare each brand's printed and planned space for planograms present in both tables."""
    return (
        union_sources(
            {
                "printed": printed.withColumnsRenamed(
                    {"space": "printed_space", "space_share": "printed_share"}
                ),
                "planned": planned.withColumnsRenamed(
                    {"space": "planned_space", "space_share": "planned_share"}
                ),
            }
        )
        .selectExpr(
            "*",
            "min(source) OVER (PARTITION BY dbkey) <> max(source) OVER (PARTITION BY dbkey) AS in_both",
        )
        .filter("in_both")
        .groupBy("dbkey", "brand")
        .agg(
            expr("if(count(*) = 2, 'both', max(source) || '_only') AS presence"),
            expr("max(printed_space) AS printed_space"),
            expr("max(printed_share) AS printed_share"),
            expr("max(planned_space) AS planned_space"),
            expr("max(planned_share) AS planned_share"),
        )
        .selectExpr(
            "*",
            "coalesce(planned_space, 0D) - coalesce(printed_space, 0D) AS space_change",
        )
    )


def _get_brand_prefixes(sheet: DataFrame) -> list[str]:
    """Return the brand prefixes of a precomputed sheet, validating that each has a space and a share column."""
    space_prefixes, share_prefixes = (
        {name.removesuffix(suffix) for name in sheet.columns if name.endswith(suffix)}
        for suffix in (_SPACE_SUFFIX, _SHARE_SUFFIX)
    )
    if space_prefixes != share_prefixes:
        raise ValueError(
            f"brands that lack their space or their share column: {sorted(space_prefixes ^ share_prefixes)}"
        )
    if not space_prefixes or "dbkey" not in sheet.columns:
        raise ValueError(
            f"expected dbkey and the space columns of at least one brand, got {sheet.columns}"
        )
    return sorted(space_prefixes)


def _clean_space_measures(sheet: DataFrame) -> DataFrame:
    measure_names = [
        prefix + suffix
        for prefix in _get_brand_prefixes(sheet)
        for suffix in (_SPACE_SUFFIX, _SHARE_SUFFIX)
    ]
    measure_cols = (
        finite(column_named(name).cast("double")).alias(name) for name in measure_names
    )
    return sheet.select(col("dbkey").cast("bigint"), *measure_cols)
