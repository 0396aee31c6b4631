"""Queries over items and the shelf space they occupy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import HEADLINE_BRANDS
from shelfshare.operators import diagnostics, explore, reshape, space
from shelfshare.plans.chain import Chain
from shelfshare.plans.extraction import PlanogramExtraction
from shelfshare.sources.outputs import OutputFolder


def parse_item_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master with each item's brand key and its width parsed from free text."""
    return Chain(spark, data_dir).items


def find_brand_items(
    spark: SparkSession, data_dir: str, brand: str = "deluvo"
) -> DataFrame:
    """Return the items that match ``brand``, ignoring case and accents."""
    return explore.filter_items_by_brand(Chain(spark, data_dir).item_master, brand)


def position_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelf position in the planning system with its brand and its space in inches."""
    chain = Chain(spark, data_dir)
    return space.compute_position_space(chain.shelf_positions, chain.items)


def brand_space_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shelf inches and space share per planogram and brand, from the planning system's positions."""
    return Chain(spark, data_dir).planned_space


def pivot_space(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = HEADLINE_BRANDS
) -> DataFrame:
    """Pivot to one row per planogram, with space and share for each of ``brands`` and for all others combined."""
    measures = {"space": "space", "space_share": "share"}
    return reshape.pivot_brands(
        Chain(spark, data_dir).planned_space, ["dbkey"], brands, measures
    )


def ready_space_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manually maintained space sheet to one row per planogram and brand. Conflicts are quarantined."""
    sheet_df = Chain(spark, data_dir).ready_space
    OutputFolder.scratch(spark, "ready-space").write(
        "quarantine/ready_space", space.get_rejected_ready_space(sheet_df)
    )
    return space.ready_space(sheet_df)


def select_space_columns(
    spark: SparkSession, data_dir: str, include: str = "space", exclude: str = "share"
) -> DataFrame:
    """Select columns of the manually maintained space sheet by name pattern and add their row total."""
    return reshape.total_of_family(
        Chain(spark, data_dir).ready_space, ["dbkey"], include, exclude, "total_space"
    )


def union_space_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the space data from documents, positions and the manually maintained sheet, tagged by source."""
    chain = Chain(spark, data_dir)
    extraction = PlanogramExtraction.read(chain)
    valid_files_df = extraction.files.filter("reason IS NULL").select(
        "dbkey", "file_path"
    )
    return space.union_sources(
        {
            "documents": extraction.space(chain.items).join(valid_files_df, "dbkey"),
            "positions": chain.planned_space,
            "ready": space.ready_space(chain.ready_space),
        }
    )


def compare_space_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's space in the planning system with its space in the printed planogram."""
    chain = Chain(spark, data_dir)
    extraction = PlanogramExtraction.read(chain)
    return space.compare_printed_to_planned(
        extraction.space(chain.items), chain.planned_space
    )


def brand_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each item's brand from the leading uppercase words of its description."""
    return diagnostics.infer_description_brands(Chain(spark, data_dir).shelf_positions)


def unmatched_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shelved items that contribute no space because their item master record, brand or width is missing."""
    chain = Chain(spark, data_dir)
    return diagnostics.unmatched_upcs(chain.shelf_positions, chain.items)


def approx_item_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's planogram count and approximate distinct store count."""
    chain = Chain(spark, data_dir)
    return diagnostics.compute_item_distribution(
        chain.shelf_positions, chain.store_list
    )
