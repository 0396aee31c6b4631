"""Knee detection for decreasing curves, based on Satopää et al., "Finding a Kneedle in a Haystack" (2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Depths that differ by less than this are treated as equal.
_TIE_TOLERANCE = "1e-9"


def with_knee(curves: DataFrame, values_col: str) -> DataFrame:
    """Add ``knee``, the 1-based index of the knee in the array column ``values_col``, or null if there is none.

    With both axes scaled to 0..1, a point's *depth* is its vertical distance below the descending diagonal.
    The knee is the first local maximum of depth after which the depth drops by more than one x-axis step
    before the next local maximum. For example, 100, 40, 10, 8, 6, 5 gives 3, and a straight line gives null.
    """
    depths_expr = f"""
        CASE WHEN size({values_col}) >= 3 AND highest > lowest THEN
            transform({values_col}, (value, n) -> 1 - (value - lowest) / (highest - lowest) - n / (size({values_col}) - 1))
        END"""
    knee_expr = f"""
        aggregate(
            transform(depths, (depth, n) -> n),
            struct(int(NULL) AS peak, false AS confirmed),
            (state, n) -> CASE
                WHEN state.confirmed THEN state
                WHEN get(depths, n - 1) - depths[n] < {_TIE_TOLERANCE} AND get(depths, n + 1) - depths[n] < {_TIE_TOLERANCE}
                    THEN struct(n AS peak, false AS confirmed)
                WHEN get(depths, state.peak) - 1 / (size(depths) - 1) - depths[n] >= {_TIE_TOLERANCE}
                    THEN struct(state.peak AS peak, true AS confirmed)
                ELSE state
            END,
            state -> if(state.confirmed, state.peak + 1, NULL))"""
    return (
        curves.selectExpr(
            "*",
            f"array_min({values_col}) AS lowest",
            f"array_max({values_col}) AS highest",
        )
        .selectExpr("* EXCEPT (lowest, highest)", f"{depths_expr} AS depths")
        .selectExpr("* EXCEPT (depths)", f"{knee_expr} AS knee")
    )


def find_sales_curve_knees(stores: DataFrame) -> DataFrame:
    """Return each store's number of brands sold and the knee of its brand sales in descending order."""
    curves = stores.selectExpr(
        "store_number", "sort_array(sold.dollar_sales, false) AS curve"
    )
    return with_knee(curves, "curve").selectExpr(
        "store_number", "size(curve) AS points", "knee"
    )
