"""Test built-in queries against expected values calculated by hand from ``tables.worked_example_rows``."""

from __future__ import annotations

from functools import partial, update_wrapper

import pytest

from shelfshare.queries.index import QUERIES
from tests import tables
from tests.comparing import run_queries

POLICY_OPTIONS = {"policy": tables.WORKED_EXAMPLE_POLICY}
# Maps each query name to its options and the expected first rows of its sorted result.
WORKED_EXAMPLE_CASES = {
    # Store 1 loses 15 inches of CORE at $5/inch, store 3 loses 20 of DUNE at $5, and store 4 loses 12 of CORE at $8.75.
    "net_opportunity": (
        POLICY_OPTIONS,
        [
            (1, 101, "ACME", 15, 300, 75, 225),
            (2, 101, "ACME", 0, 0, 0, 0),
            (3, 101, "CORE", 20, 400, 100, 300),
            (4, 102, "ACME", 12, 165, 105, 60),
        ],
    ),
    # The three stores using planogram 101 total $3,000 in sales on its 100 inches of shelf space.
    "planogram_target_space": (
        {},
        [
            (101, "ACME", 3, 800, 20, 80 / 3, 20 / 3),
            (101, "BOLT", 3, 200, 10, 20 / 3, -10 / 3),
            (101, "CORE", 3, 1050, 30, 35, 5),
            (101, "DUNE", 3, 950, 40, 95 / 3, -25 / 3),
            (102, "ACME", 1, 275, 20, 22, 2),
        ],
    ),
    "threshold_sweep": (
        {**POLICY_OPTIONS, "margins": (20, 60)},
        [
            (20, "other", 2, 2, 110, 1950),
            (20, "priority", 2, 1, 60, 1050),
            (60, "other", 3, 0, 0, 0),
        ],
    ),
    # With BOLT as the priority brand, no store over-indexes on it, and ACME, CORE and DUNE
    # are all donor brands: 90, 90, 90, 60 and 20 inches.
    "priority_brand_scenarios": (
        POLICY_OPTIONS,
        [
            ("ACME", "other", 2, 2, 110, 1950),
            ("ACME", "priority", 2, 1, 60, 1050),
            ("BOLT", "other", 5, 3, 350, 90 * (20 + 15 + 20) + 60 * 13.75 + 20 * 12.5),
        ],
    ),
    "opportunity_summary": (
        POLICY_OPTIONS,
        [
            ("North", "Metro", "ACME", 3, 3, 100, 1600, 27, 465),
            ("North", "Metro", "CORE", 1, 1, 70, 1400, 20, 400),
        ],
    ),
    "best_opportunities_by_state": (
        POLICY_OPTIONS,
        [
            ("North", 1, 3, 101, "Kelm #3", "CORE", 1400),
            ("North", 2, 1, 101, "Kelm #1", "ACME", 600),
        ],
    ),
    "store_funnel": (
        POLICY_OPTIONS,
        [
            *((n, "recommended", 1, 1) for n in range(1, 5)),
            (5, "no_priority_index", 1, 0),
            (6, "no_planogram", 0, 0),
        ],
    ),
    "brand_coverage": (
        POLICY_OPTIONS,
        [("ACME", 5, 2, 1, 1, 250, 0, 0), ("BOLT", 5, 0, 3, 0, 0, 0, 0)],
    ),
    "brand_ranks": (
        POLICY_OPTIONS,
        [
            ("ACME", 1, 4, 127.5),
            ("BOLT", 2, 4, 77.5),
            ("CORE", 3, 4, 105),
            ("DUNE", 4, 4, 59.375),
        ],
    ),
    "over_indexed_stores": (
        {"brand": "Co re"},
        [(3, 101, "CORE", "Kelm #3", "POG 101", 0.6, 0.3, 200)],
    ),
    "sales_share_histogram": ({"bins": 3}, [("ACME", 1, 0.1, 0.2, 1)]),
    "pivot_sales": (
        {"brands": ["ACME"]},
        [(1, "Kelm #1", "Metro", 400, 0.4, 600, 0.6)],
    ),
    "pivot_space": (
        {"brands": ["ACME"]},
        [(101, 20, 0.2, 80, 0.8), (102, 20, 0.25, 60, 0.75), (103, None, None, 40, 1)],
    ),
    "compare_space_editions": (
        {},
        [
            (101, "ACME", "both", 10, 1, 20, 0.2, 10),
            (101, "BOLT", "planned_only", None, None, 10, 0.1, 10),
        ],
    ),
    "extraction_audit": ({}, [("spreads-101.pdf", 6, 2, 1, 2, 1)]),
    "unmatched_upcs": (
        {},
        [("0005", "no_width", 1, 1, 1), ("9999", "unknown", 1, 1, 3)],
    ),
    "select_space_columns": ({}, [(7, 12, 3.5, None, None, None, None, 15.5)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    lines = [
        tables.PLANOGRAM_HEADERS,
        *[tables.line("1", "0001", "4")] * 2,
        tables.line("2", "7777", "1"),
    ]
    extra_tables = {
        "pog_tokens": tables.page("spreads-101.pdf", 1, lines),
        "ready_space": [(7, 12.0, 0.8, 3.5, 0.2)],
    }
    input_dir = tables.write(
        tmp_path_factory.mktemp("worked"),
        **tables.worked_example_rows(),
        **extra_tables,
    )
    queries = [
        update_wrapper(
            partial(QUERIES[name], **WORKED_EXAMPLE_CASES[name][0]), QUERIES[name]
        )
        for name in WORKED_EXAMPLE_CASES
    ]
    return run_queries(spark, input_dir, queries)


@pytest.mark.parametrize("name", WORKED_EXAMPLE_CASES)
def test_query_returns_expected_rows(results, name):
    expected = WORKED_EXAMPLE_CASES[name][1]
    rows = sorted(tuple(row.values()) for row in results[name].result().to_pylist())
    assert rows[: len(expected)] == [pytest.approx(row) for row in expected]
