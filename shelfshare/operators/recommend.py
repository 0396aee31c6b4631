"""Recommend shelf space reallocations for each unit and estimate their dollar opportunity.

Units in which the priority brand over-indexes form the ``priority`` cohort and allocate space to it.
The ``other`` cohort allocates space to the brand with the highest index. The space comes from *donors*,
under-indexing brands that are neither prioritised nor protected, and is calculated in one of two ways:

* by cohort: a brand that is a donor in any unit of a cohort loses all its space across that cohort;
* by excess: a unit's own donors lose only the space that exceeds their sales share.

The dollar opportunity is gross: only ``add_net_opportunity`` subtracts the donors' lost sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from shelfshare.config import ReallocationPolicy
from shelfshare.functions.arrays import brand_entry, brand_sum
from shelfshare.functions.numbers import to_hundredths
from shelfshare.functions.text import text_array
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.operators.units import UNIT_KEY, explode_brands

REALLOCATION_COLUMNS = (
    *UNIT_KEY,
    "pog",
    "cohort",
    "recommended_brand",
    "rate",
    "space_allocation",
    "dollar_opportunity",
)
INDEX_COLUMNS = (
    *UNIT_KEY,
    "brand",
    "geography",
    "pog",
    "sales_share",
    "space_share",
    "brand_index",
)

# Brands are sorted by name and the comparison is strict, so ties resolve to the first brand by name.
_TOP_BRAND_EXPR = """
    aggregate(brands, brands[0], (top, b) ->
        if(coalesce(b.brand_index, 0D) > coalesce(top.brand_index, 0D), b, top))"""
_SURPLUS_INCHES_EXPR = "total_space * (b.space_share - b.sales_share)"


def classify_index(index: Column, policy: ReallocationPolicy) -> Column:
    """Classify an index as ``over``, ``under`` or ``even`` (thresholds are inclusive), or ``none`` if null."""
    return (
        when(index.isNull(), "none")
        .when(index >= policy.over_index, "over")
        .when(index <= policy.under_index, "under")
        .otherwise("even")
    )


def filter_over_indexed(
    fact: DataFrame, policy: ReallocationPolicy, brand: str | None = None
) -> DataFrame:
    """Return rows at or above the over-index threshold, optionally for a single brand key."""
    return _filter_by_brand(fact, brand).filter(col("brand_index") >= policy.over_index)


def filter_under_indexed(
    fact: DataFrame, policy: ReallocationPolicy, brand: str | None = None
) -> DataFrame:
    """Return rows at or below the under-index threshold, optionally for a single brand key."""
    return _filter_by_brand(fact, brand).filter(
        col("brand_index") <= policy.under_index
    )


def get_top_brands(units: DataFrame) -> DataFrame:
    """Return the brand with the highest index in each unit, treating a null index as 0."""
    return units.selectExpr(*UNIT_KEY, f"{_TOP_BRAND_EXPR} AS top").selectExpr(
        *UNIT_KEY, "top.brand", "coalesce(top.brand_index, 0D) AS top_index"
    )


def has_priority_index(policy: ReallocationPolicy) -> Column:
    """Check whether a unit has an index for the priority brand. Only such units are assigned a cohort."""
    return exists(
        "brands",
        lambda b: (b.brand == policy.priority_brand) & b.brand_index.isNotNull(),
    )


def assess_units(
    units: DataFrame, policy: ReallocationPolicy, **overrides: Column
) -> DataFrame:
    """Apply the policy to each unit independently, dropping units with no index for the priority brand.

    Adds ``priority_index``, ``cohort``, ``own_donors`` (entries of ``brands``), ``total_space``,
    ``recommended_brand`` and its ``rate`` in dollars per inch. ``overrides`` can replace the policy's
    ``priority_brand``, ``over_index`` and ``under_index`` with columns, to evaluate many policies at once.
    """
    policy_cols = {
        "priority_brand": lit(policy.priority_brand),
        "protected_brands": text_array(policy.protected_brands),
        "over_index": lit(policy.over_index),
        "under_index": lit(policy.under_index),
    }
    return (
        units.withColumns(policy_cols | overrides)
        .selectExpr("*", f"{brand_entry('priority_brand')} AS priority")
        .filter("priority.brand_index IS NOT NULL")
        .selectExpr(
            "* EXCEPT (priority)",
            "priority.brand_index AS priority_index",
            "if(priority.brand_index >= over_index, 'priority', 'other') AS cohort",
            f"if(priority.brand_index >= over_index, priority, {_TOP_BRAND_EXPR}) AS winner",
            f"{brand_sum('b.space')} AS total_space",
            """filter(brands, b -> b.brand_index <= under_index
                                   AND b.brand <> priority_brand
                                   AND NOT array_contains(protected_brands, b.brand)) AS own_donors""",
        )
        .selectExpr(
            "* EXCEPT (winner)",
            "winner.brand AS recommended_brand",
            "coalesce(winner.dollars_per_inch, 0D) AS rate",
        )
    )


def compute_excess_shares(assessed_units: DataFrame) -> DataFrame:
    """Return the donor flag and excess space share for each unit and brand."""
    return (
        assessed_units.selectExpr(
            *UNIT_KEY, "cohort", "own_donors.brand AS donors", "brands"
        )
        .selectExpr("*", "inline(brands)")
        .selectExpr(
            *UNIT_KEY,
            "brand",
            "cohort",
            "array_contains(donors, brand) AS is_donor",
            "if(array_contains(donors, brand), space_share - sales_share, 0D) AS excess_share",
        )
    )


def reallocate_by_cohort(
    assessed_units: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``cohort_donors``, ``space_allocation`` and ``dollar_opportunity`` using the cohort method.

    A first pass finds the donors by partially aggregating each partition to one short list per
    cohort, which avoids shuffling the units into just two groups. This reads ``assessed_units`` twice,
    so it should be derived from stored or checkpointed units.
    """
    cohort_key = [*scope, "cohort"]
    donors = (
        assessed_units.selectExpr(
            *cohort_key, "explode_outer(own_donors.brand) AS brand"
        )
        .groupBy(*cohort_key)
        .agg(expr("sort_array(collect_set(brand)) AS cohort_donors"))
    )
    with_donors = join_lookup(
        assessed_units, broadcast_if_small(donors), cohort_key, "left"
    )
    return _add_dollar_opportunity(
        with_donors,
        brand_sum("if(array_contains(cohort_donors, b.brand), b.space, 0D)"),
    )


def reallocate_by_excess(assessed_units: DataFrame) -> DataFrame:
    """Add ``space_allocation`` and ``dollar_opportunity`` using the excess method."""
    return _add_dollar_opportunity(
        assessed_units, brand_sum(_SURPLUS_INCHES_EXPR, "own_donors")
    )


def compute_wasted_space_by_cohort(reallocations: DataFrame) -> DataFrame:
    """Explode ``reallocate_by_cohort`` output to one row per unit and cohort donor ``brand``, with ``wasted_space``."""
    return explode_brands(reallocations, "cohort_donors").selectExpr(
        "*", "coalesce(entry.space, 0D) AS wasted_space"
    )


def compute_wasted_space_by_excess(assessed_units: DataFrame) -> DataFrame:
    """Explode ``assess_units`` output to one row for each of a unit's own donors, with its surplus inches."""
    return assessed_units.selectExpr("*", "inline(own_donors)").selectExpr(
        "*", "total_space * (space_share - sales_share) AS wasted_space"
    )


def add_net_opportunity(reallocations: DataFrame) -> DataFrame:
    """Add ``lost_sales``, at each donor's own rate, and ``net_opportunity`` to ``reallocate_by_excess`` output."""
    lost_sales_expr = brand_sum(
        f"{_SURPLUS_INCHES_EXPR} * b.dollars_per_inch", "own_donors"
    )
    return reallocations.selectExpr(
        "*",
        f"{lost_sales_expr} AS lost_sales",
        "dollar_opportunity - lost_sales AS net_opportunity",
    )


def compute_target_space(fact: DataFrame) -> DataFrame:
    """Compute the inches that would give each brand an index of 100 across all stores of a planogram.

    A planogram is reset for all its stores at once, so their sales are pooled. A brand without
    positive pooled sales gets no space, and the target is null if no brand has any.
    """
    pooled = fact.groupBy("dbkey", "brand").agg(
        expr("count(dollar_sales) AS selling_stores"),
        expr("coalesce(sum(dollar_sales), 0D) AS pooled_sales"),
        expr("coalesce(max(space), 0D) AS space"),
    )
    planogram_window = "OVER (PARTITION BY dbkey)"
    share_expr = f"try_divide(greatest(pooled_sales, 0D), sum(greatest(pooled_sales, 0D)) {planogram_window})"
    targets = pooled.selectExpr(
        "*", f"{share_expr} * sum(space) {planogram_window} AS target_space"
    )
    return targets.selectExpr("*", "target_space - space AS space_change")


def threshold_sweep(
    units: DataFrame, policy: ReallocationPolicy, margins: Sequence[int]
) -> DataFrame:
    """Compute cohort totals for thresholds of 100 plus and minus each margin. Reads ``units`` twice."""
    margin = col("margin")
    scenarios = units.withColumn("margin", explode(lit(sorted(set(margins)))))
    return _aggregate_scenarios(
        assess_units(
            scenarios, policy, over_index=100 + margin, under_index=100 - margin
        ),
        "margin",
    )


def compute_priority_scenarios(
    units: DataFrame, policy: ReallocationPolicy
) -> DataFrame:
    """Compute cohort totals with each brand in turn as the priority brand. Reads ``units`` twice."""
    scenarios = units.selectExpr("*", "explode(brands.brand) AS candidate")
    return _aggregate_scenarios(
        assess_units(scenarios, policy, priority_brand=col("candidate")),
        "priority_brand",
    )


def get_top_reallocations_by_state(reallocations: DataFrame, top_n: int) -> DataFrame:
    """Return each state's ``top_n`` reallocations by dollar opportunity, with their ``state_rank``.

    Spark applies the row number limit within each partition before the shuffle, so large states
    do not skew it.
    """
    state_window = Window.partitionBy("state").orderBy(
        desc("dollar_opportunity"), *UNIT_KEY
    )
    return (
        reallocations.withColumn("state_rank", row_number().over(state_window))
        .filter(col("state_rank") <= top_n)
        .select(
            "state",
            "state_rank",
            *UNIT_KEY,
            "geography",
            "recommended_brand",
            "dollar_opportunity",
        )
    )


def opportunity_summary(
    reallocations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate ``reallocate_by_cohort`` output per group, alongside the totals for the excess method."""
    renamed = reallocations.withColumnsRenamed(
        {"space_allocation": "cohort_inches", "dollar_opportunity": "cohort_dollars"}
    )
    return (
        reallocate_by_excess(renamed)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS units"),
            expr("count(DISTINCT store_number) AS stores"),
            expr("sum(cohort_inches) AS cohort_allocation"),
            expr("sum(cohort_dollars) AS cohort_opportunity"),
            expr("sum(space_allocation) AS excess_allocation"),
            expr("sum(dollar_opportunity) AS excess_opportunity"),
        )
    )


def _filter_by_brand(fact: DataFrame, brand: str | None) -> DataFrame:
    return fact if brand is None else fact.filter(col("brand") == brand)


def _add_dollar_opportunity(
    assessed_units: DataFrame, allocation_expr: str
) -> DataFrame:
    return assessed_units.selectExpr(
        "*", f"{allocation_expr} AS space_allocation"
    ).withColumn("dollar_opportunity", to_hundredths(expr("rate * space_allocation")))


def _aggregate_scenarios(assessed_units: DataFrame, scenario_col: str) -> DataFrame:
    return (
        reallocate_by_cohort(assessed_units, [scenario_col])
        .groupBy(scenario_col, "cohort")
        .agg(
            expr("count(*) AS units"),
            expr("bigint(max(size(cohort_donors))) AS donor_brands"),
            expr("sum(space_allocation) AS total_allocation"),
            expr("sum(dollar_opportunity) AS total_opportunity"),
        )
    )
