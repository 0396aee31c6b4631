"""Exploratory queries: control totals, lookups and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from shelfshare.functions.numbers import finite, is_finite
from shelfshare.functions.text import equals_ignore_case_and_accents
from shelfshare.operators.joins import broadcast_if_small, join_lookup


def compute_control_total(sales: DataFrame) -> DataFrame:
    """Sum the finite sales amounts and count the rows included and skipped."""
    return sales.select(finite(col("dollar_sales")).alias("amount")).selectExpr(
        "sum(amount) AS total_sales",
        "count(amount) AS summed_rows",
        "count_if(amount IS NULL) AS skipped_rows",
    )


def count_above(sales: DataFrame, threshold: float) -> DataFrame:
    """Count the finite sales amounts above ``threshold``. The comparison is pushed down to the file scan."""
    amount = col("dollar_sales")
    return sales.filter((amount > threshold) & is_finite(amount)).selectExpr(
        "count(*) AS large_rows"
    )


def filter_items_by_brand(item_master: DataFrame, brand: str) -> DataFrame:
    """Return the item master rows that match ``brand``, ignoring case and accents but not spaces."""
    return item_master.filter(
        equals_ignore_case_and_accents(col("brand"), brand)
    ).selectExpr("upc AS item_code", "brand AS brand_name", "width AS width_text")


def stores_with_prefix(sales: DataFrame, prefix: str, limit: int) -> DataFrame:
    """Return the first ``limit`` stores whose label starts with ``prefix`` (case-insensitive), ordered by label."""
    label, first_char = col("geography"), prefix[:1]
    # The first-character predicate can be pushed down to the file scan; the lowercase comparison cannot.
    first_char_matches = label.startswith(first_char.upper()) | label.startswith(
        first_char.lower()
    )
    return (
        sales.filter(first_char_matches & lower(label).startswith(prefix.lower()))
        .select("store_number", "geography")
        .dropna()
        .distinct()
        .orderBy("geography", "store_number")
        .limit(limit)
    )


def compute_histogram(
    df: DataFrame, column: str, keys: Sequence[str], bins: int
) -> DataFrame:
    """Compute a histogram of ``column`` per group, with ``bins`` equal-width bins from the group's min to its max.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are retained.
    If all values in a group are equal, a range of width 1 is centered on that value. Scans ``df`` twice.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = df.select(*keys, finite(col(column)).alias("value")).filter(
        "value IS NOT NULL"
    )
    bin_edges = (
        values.groupBy(*keys)
        .agg(expr("min(value) AS low"), expr("max(value) AS high"))
        .selectExpr(
            *keys,
            "if(low = high, low - 0.5D, low) AS low",
            "if(low = high, high + 0.5D, high) AS high",
        )
        .selectExpr(
            *keys,
            f"transform(sequence(0, {bins}), n -> if(n = {bins}, high, low + n * (high - low) / {bins})) AS edges",
        )
    )
    cumulative_counts_sql = ", ".join(
        f"count_if(value >= edges[{edge_index}])" for edge_index in range(bins)
    )
    return (
        join_lookup(values, broadcast_if_small(bin_edges), keys)
        .groupBy(*keys, "edges")
        .agg(expr(f"array({cumulative_counts_sql}, 0L) AS reaching"))
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            "edges[bin_no - 1] AS lower_edge",
            "edges[bin_no] AS upper_edge",
            "reaching[bin_no - 1] - reaching[bin_no] AS count",
        )
    )
