"""Tests for recommendations against a hand-calculated example."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfshare.config import Settings
from shelfshare.operators import recommend, units
from shelfshare.plans.chain import Chain
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import WORKED_EXAMPLE_POLICY

RECOMMENDATION_COLUMNS = (
    "store_number",
    "cohort",
    "recommended_brand",
    "rate",
    "space_allocation",
    "dollar_opportunity",
)


@pytest.fixture(scope="module")
def chain(spark, worked_example) -> Chain:
    return Chain(spark, worked_example, Settings(policy=WORKED_EXAMPLE_POLICY))


def test_brand_index_is_ratio_of_sales_share_to_space_share(chain):
    indexes = dict(
        collect_sorted_rows(chain.stored_units, "store_number", "brands.brand_index")
    )
    assert indexes == {
        1: pytest.approx([200, 50, 50, 100]),
        2: pytest.approx([150, 50, 100, 87.5]),
        3: pytest.approx([50, 100, 200, 50]),
        4: pytest.approx([110, 110, 70, None]),
        5: pytest.approx([None, 50, 50, None]),
    }


def test_cohort_reallocation_applies_donors_to_every_store_in_cohort(chain):
    assert collect_sorted_rows(chain.moves, *RECOMMENDATION_COLUMNS) == [
        (1, "priority", "ACME", 20, 30, 600),
        (2, "priority", "ACME", 15, 30, 450),
        (3, "other", "CORE", 20, 70, 1400),
        (4, "other", "ACME", 13.75, 40, 550),
    ]


def test_excess_reallocation_uses_only_surplus_from_store_level_donors(chain):
    moves_df = recommend.reallocate_by_excess(
        recommend.assess_units(chain.stored_units, WORKED_EXAMPLE_POLICY)
    )
    assert collect_sorted_rows(moves_df, *RECOMMENDATION_COLUMNS) == [
        (1, "priority", "ACME", 20, pytest.approx(15), 300),
        (2, "priority", "ACME", 15, 0, 0),
        (3, "other", "CORE", 20, pytest.approx(20), 400),
        (4, "other", "ACME", 13.75, pytest.approx(12), 165),
    ]


def test_handles_empty_cohort_and_no_donors(chain):
    policy = replace(WORKED_EXAMPLE_POLICY, over_index=1_000, under_index=1)
    moves_df = recommend.reallocate_by_cohort(
        recommend.assess_units(chain.stored_units, policy)
    )
    assert (
        collect_sorted_rows(
            moves_df, "cohort", "space_allocation", "dollar_opportunity"
        )
        == [("other", 0, 0)] * 4
    )


def test_unprotected_brand_becomes_donor(chain):
    policy = replace(WORKED_EXAMPLE_POLICY, protected_brands=())
    moves_df = recommend.reallocate_by_cohort(
        recommend.assess_units(chain.stored_units, policy)
    )
    assert dict(collect_sorted_rows(moves_df, "cohort", "cohort_donors")) == {
        "priority": ["BOLT", "CORE"],
        "other": ["CORE", "DUNE"],
    }


def test_index_thresholds_are_inclusive(spark, odd_chain):
    fact_df = (
        Chain(spark, odd_chain)
        .fact.filter("dbkey = 1 AND brand = 'ZORVI' AND store_number IN (1, 2)")
        .cache()
    )
    assert collect_sorted_rows(
        recommend.filter_over_indexed(fact_df, WORKED_EXAMPLE_POLICY),
        "store_number",
        "brand_index",
    ) == [(1, 120)]
    assert collect_sorted_rows(
        recommend.filter_under_indexed(fact_df, WORKED_EXAMPLE_POLICY),
        "store_number",
        "brand_index",
    ) == [(2, 80)]
    fact_df.unpersist()


def test_fact_table_round_trip_preserves_recommendations(chain, output):
    output.write("fact", units.units_to_fact(chain.stored_units).repartition(3))
    moves_df = recommend.reallocate_by_cohort(
        recommend.assess_units(
            units.fact_to_units(output.read("fact")), WORKED_EXAMPLE_POLICY
        )
    )
    assert_same_rows(
        moves_df.select(*RECOMMENDATION_COLUMNS),
        chain.moves.select(*RECOMMENDATION_COLUMNS),
    )


def test_duplicate_key_raises(chain):
    with pytest.raises(ValueError, match="more than once.*101"):
        units.require_unique(chain.stored_units, ["dbkey"])
