"""SQL expression builders for array columns of brands, words or cells."""

from __future__ import annotations


def select_with_pushdown_barrier(expression: str, alias: str) -> str:
    """Build SQL that selects an expensive ``expression`` as ``alias`` and blocks predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression, so the
    expression would be evaluated once per filter. Filters on generator output are not pushed down.
    """
    return f"explode(array({expression})) AS {alias}"


def brand_entry(name: str, names: str = "brands.brand") -> str:
    """Build SQL that looks up a brand in ``brands`` (null if absent). ``names`` may be a column of brand names."""
    return f"get(brands, int(array_position({names}, {name})) - 1)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Build a SQL division that is null for a zero divisor. In a lambda, ``try_divide`` has exception overhead."""
    return f"if({divisor} = 0, NULL, ({dividend}) / ({divisor}))"


def brand_sum(expression: str, brands: str = "brands") -> str:
    """Build SQL that sums ``expression`` over each element ``b`` of an array of brands, skipping nulls.

    Values are added in array order. Floating-point addition is order-dependent, and an index
    exactly at a threshold must be classified the same way on every run.
    """
    return (
        f"aggregate({brands}, 0D, (so_far, b) -> so_far + coalesce({expression}, 0D))"
    )
