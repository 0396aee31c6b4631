"""Shelf space reallocation queries. See ``shelfshare.operators.recommend`` for the business rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfshare.config import ReallocationPolicy, Settings
from shelfshare.operators import recommend, reports
from shelfshare.operators.units import UNIT_KEY
from shelfshare.plans.chain import Chain


def store_cohorts(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Assign stores to cohorts based on whether the priority brand qualifies for more shelf space."""
    return _load_dataset(spark, data_dir, policy).assessed.select(
        *UNIT_KEY, "cohort", "priority_index"
    )


def donor_excess_share(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return each store's donor brands and their excess share of shelf space."""
    return recommend.compute_excess_shares(
        _load_dataset(spark, data_dir, policy).assessed
    )


def cohort_wasted_space(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return, per store, the total space of each brand that under-indexes anywhere in the store's cohort."""
    wasted_space_df = recommend.compute_wasted_space_by_cohort(
        _load_dataset(spark, data_dir, policy).moves
    )
    return wasted_space_df.select(*UNIT_KEY, "brand", "cohort", "wasted_space")


def excess_wasted_space(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return the inches that each store's under-indexed brands hold in excess of their sales share."""
    wasted_space_df = recommend.compute_wasted_space_by_excess(
        _load_dataset(spark, data_dir, policy).assessed
    )
    return wasted_space_df.select(
        *UNIT_KEY, "brand", "cohort", "total_space", "wasted_space"
    )


def store_opportunity(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return each store's recommended brand, the space freed by donors and the dollar opportunity."""
    return _load_dataset(spark, data_dir, policy).moves.select(
        *recommend.REALLOCATION_COLUMNS
    )


def store_opportunity_excess(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Return the conservative reallocation, in which a store's own donors give up only their excess space."""
    return recommend.reallocate_by_excess(
        _load_dataset(spark, data_dir, policy).assessed
    ).select(*recommend.REALLOCATION_COLUMNS)


def net_opportunity(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Compute the dollar opportunity of the conservative reallocation, net of the donors' lost sales."""
    reallocations_df = recommend.add_net_opportunity(
        recommend.reallocate_by_excess(_load_dataset(spark, data_dir, policy).assessed)
    )
    metric_cols = (
        "space_allocation",
        "dollar_opportunity",
        "lost_sales",
        "net_opportunity",
    )
    return reallocations_df.select(*UNIT_KEY, "recommended_brand", *metric_cols)


def planogram_target_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each planogram's space in proportion to the combined sales of the stores that use it."""
    return recommend.compute_target_space(Chain(spark, data_dir).fact)


def planogram_donor_means(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Compute the mean space each donor gives up, by planogram name and recommended brand."""
    return reports.donor_means(_load_dataset(spark, data_dir, policy).moves)


def best_opportunities_by_state(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
    count: int = 10,
) -> DataFrame:
    """Return the highest-value reallocations in each state, to prioritise store resets."""
    return recommend.get_top_reallocations_by_state(
        _load_dataset(spark, data_dir, policy).moves, count
    )


def opportunity_summary(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Aggregate reallocations by state, price zone and recommended brand, under both calculation methods."""
    reallocations_df = _load_dataset(spark, data_dir, policy).moves
    return recommend.opportunity_summary(
        reallocations_df, ["state", "price_zone", "recommended_brand"]
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
    margins: Sequence[int] = (10, 20, 30, 40, 50),
) -> DataFrame:
    """Measure how the recommendation changes as the two index thresholds move away from 100."""
    return recommend.threshold_sweep(
        Chain(spark, data_dir).stored_units, policy, margins
    )


def priority_brand_scenarios(
    spark: SparkSession,
    data_dir: str,
    policy: ReallocationPolicy = ReallocationPolicy(),
) -> DataFrame:
    """Compute the dollar opportunity with each brand in turn as the priority brand."""
    return recommend.compute_priority_scenarios(
        Chain(spark, data_dir).stored_units, policy
    )


def _load_dataset(
    spark: SparkSession, data_dir: str, policy: ReallocationPolicy
) -> Chain:
    return Chain(spark, data_dir, Settings(policy=policy))
