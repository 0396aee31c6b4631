"""Build feature vectors from sales shares, with one dimension per brand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfshare.config import SegmentationConfig
from shelfshare.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_lookup,
)
from shelfshare.operators.units import UNIT_KEY

# Given a brand range r: look up the brand's share in the mix, and min-max scale a share s.
_SHARE_EXPR = "coalesce(try_element_at(mix, r.brand), 0D)"
_MIN_MAX_SCALE_EXPR = "if(r.high = r.low, 0D, (s - r.low) / (r.high - r.low))"


@dataclass(frozen=True)
class Features:
    """Feature vectors for one or more *populations*, each of which is modelled independently."""

    # Columns: population, population_size, member (a struct that identifies the point), brands, shares, scaled
    points: DataFrame
    # Columns: population, brands (the feature names)
    brands: DataFrame
    populations: int
    total_size: int
    largest_size: int
    most_brands: int


def build_unit_mixes(units: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return each unit's key, any ``extra_cols`` and its ``mix``, a map from sold brand to sales share."""
    return units.selectExpr(
        *UNIT_KEY,
        *extra_cols,
        _build_mix_expr("filter(brands, b -> b.dollar_sales IS NOT NULL)"),
    )


def build_store_mixes(stores: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the store number, any ``extra_cols`` and the brand ``mix`` for each store in the cleaned sales."""
    return stores.selectExpr("store_number", *extra_cols, _build_mix_expr("sold"))


def _build_mix_expr(sold_brands_expr: str) -> str:
    return f"map_from_entries(transform({sold_brands_expr}, b -> struct(b.brand, coalesce(b.sales_share, 0D)))) AS mix"


def build_features(
    mixes: DataFrame,
    population_col: str | None = None,
    max_brands: int = SegmentationConfig.max_brands,
) -> Features:
    """Convert each mix to a dense vector over the brands sold in its population, filling missing shares with 0.

    ``population_col`` identifies the population; the remaining columns other than ``mix`` must uniquely
    identify the row. ``scaled`` holds the shares min-max scaled to 0..1 per brand within the
    population, with 0 for a brand whose share is constant.

    ``mixes`` is scanned twice, so it should be materialized.
    """
    members = _members(mixes, population_col)
    ranges, stats = materialize_lookup(
        _compute_brand_ranges(members),
        populations="count(*)",
        total_size="coalesce(sum(population_size), 0)",
        largest_size="coalesce(max(population_size), 0)",
        most_brands="coalesce(max(size(ranges)), 0)",
    )
    if stats["most_brands"] > max_brands:
        raise ValueError(
            f"a population has {stats['most_brands']} brands, but max_brands is {max_brands}"
        )
    points = (
        join_lookup(members, ranges, ["population"])
        .selectExpr("*", f"transform(ranges, r -> {_SHARE_EXPR}) AS shares")
        .selectExpr(
            "population",
            "population_size",
            "member",
            "ranges.brand AS brands",
            "shares",
            f"zip_with(shares, ranges, (s, r) -> {_MIN_MAX_SCALE_EXPR}) AS scaled",
        )
    )
    brands = ranges.selectExpr("population", "ranges.brand AS brands")
    return Features(
        points,
        brands,
        *map(stats.get, ("populations", "total_size", "largest_size", "most_brands")),
    )


def compute_scaled_shares(mixes: DataFrame) -> DataFrame:
    """Return raw and min-max scaled shares in long format, one row per mix and brand, for any number of brands."""
    members = _members(mixes, None)
    ranges = broadcast_if_small(
        _compute_brand_ranges(members).selectExpr("population", "explode(ranges) AS r")
    )
    return (
        join_lookup(members, ranges, ["population"])
        .selectExpr("*", f"{_SHARE_EXPR} AS s")
        .selectExpr(
            "member.*",
            "r.brand",
            "s AS sales_share",
            f"{_MIN_MAX_SCALE_EXPR} AS scaled_share",
        )
    )


def _members(mixes: DataFrame, population_col: str | None) -> DataFrame:
    member_cols = ", ".join(
        name for name in mixes.columns if name not in ("mix", population_col)
    )
    population_expr = population_col or "'all'"
    return mixes.selectExpr(
        f"{population_expr} AS population", f"struct({member_cols}) AS member", "mix"
    )


def _compute_brand_ranges(mixes: DataFrame) -> DataFrame:
    """Return each population's size and per-brand share range, counting a member's missing brand as 0."""
    return (
        mixes.selectExpr("population", "posexplode(mix) AS (place, brand, share)")
        .groupBy("population", "brand")
        .agg(
            expr("min(share) AS low"),
            expr("max(share) AS high"),
            expr("count(*) AS sellers"),
            expr("count_if(place = 0) AS first_entries"),
        )
        .groupBy("population")
        .agg(
            expr("sum(first_entries) AS population_size"),
            expr(
                "sort_array(collect_list(struct(brand, low, high, sellers))) AS ranges"
            ),
        )
        .selectExpr(
            "population",
            "population_size",
            """transform(ranges, r -> struct(
                   r.brand AS brand,
                   if(r.sellers < population_size, least(r.low, 0D), r.low) AS low,
                   if(r.sellers < population_size, greatest(r.high, 0D), r.high) AS high)) AS ranges""",
        )
    )
