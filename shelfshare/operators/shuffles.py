"""Repartition once to avoid repeated shuffles, keeping partition size stable as a table grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from shelfshare.operators.joins import broadcast_if_small, join_lookup

# Number of narrow rows that one task can sort and aggregate in memory.
ROWS_PER_TASK = 500_000


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key_cols``, deriving the number of partitions from ``row_count``.

    Aggregations and windows whose keys include ``key_cols`` then run without another shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(math.ceil(row_count / ROWS_PER_TASK / cores), 1), *key_cols
    )


def transform_by_key(
    df: DataFrame, key_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations and windows that must process each key independently.

    Non-skewed keys are repartitioned first, so that all steps share one shuffle. Skewed keys, with more than
    ``ROWS_PER_TASK`` rows, stay spread across partitions and are reduced with a separate shuffle per step.

    ``df`` is counted first, so it should come from a stored table.
    """
    key_counts = df.groupBy(*key_cols).count()
    observation = Observation()
    metrics = expr("coalesce(sum(count), 0) AS total"), expr(
        "coalesce(max(count), 0) AS largest"
    )
    key_counts.observe(observation, *metrics).write.format("noop").mode("append").save()
    total_rows = observation.get["total"]
    max_key_rows = observation.get["largest"]
    if max_key_rows <= ROWS_PER_TASK:
        return transform(repartition_by_key(df, key_cols, total_rows))
    skewed_keys = broadcast_if_small(key_counts.filter(col("count") > ROWS_PER_TASK))
    non_skewed_df, skewed_df = (
        join_lookup(df, skewed_keys, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(
        repartition_by_key(non_skewed_df, key_cols, total_rows)
    ).unionByName(transform(skewed_df))
