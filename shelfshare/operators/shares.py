"""Compute a brand's share of store sales or planogram shelf space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def brand_share(measure: str, group_cols: Sequence[str]) -> Column:
    """Divide ``measure`` by its group total, or return null if that is 0. Expects one row per group and brand.

    The total is summed in brand order for determinism. Floating-point addition is order-dependent, and
    an index right on a threshold must be classified the same way in every run.
    """
    window = Window.partitionBy(*group_cols).orderBy("brand")
    total = F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return try_divide(measure, total)
