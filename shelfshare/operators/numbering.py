"""Assign sequential row indexes without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from shelfshare.workspace import materialize


def add_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add a consecutive zero-based ``index_col`` ordered by ``order_by``. The result is stable across reads."""
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _place",
    )
    sorted_df = materialize(df.orderBy(*order_by).selectExpr("*", *id_exprs))
    # Only one row per partition of the sorted data.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_place").alias("first"), count("*").alias("size")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size - first AS _shift"
    )
    with_offsets = sorted_df.join(broadcast(offsets), "_range")
    return with_offsets.selectExpr(
        "* EXCEPT (_range, _place, _shift)", f"_place + _shift AS {index_col}"
    )
