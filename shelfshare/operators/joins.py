"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelfshare.workspace import materialize

# Broadcast threshold for lookup tables, measured as their size when serialized to JSON.
BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 16


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions across tasks. However, skew join optimization only applies when both sides are read
    directly from a shuffle and nothing downstream relies on the join's partitioning, so an upstream
    or downstream aggregation on the same key would disable it. Adding a hash of the key to the join
    keys gives the join its own partitioning, which keeps it eligible anywhere in the plan.
    """
    # Equal numbers of different types hash differently, so cast both sides to the key types of ``rows`` first.
    dtypes = dict(rows.dtypes)
    cast_keys_sql = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in on)
    key_hash_sql = f"hash({cast_keys_sql}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash_sql).join(
        lookup.selectExpr("*", key_hash_sql), [*on, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_lookup`` with the join keys salted by the ``salt_by`` column to spread each key across tasks.

    AQE detects skew in data size, but not in the compute cost of a lookup row. Use this for
    lookups that are expensive to apply and small enough to replicate for every salt bucket.
    """
    salted_rows = rows.selectExpr(
        "*", f"pmod(hash({salt_by}), {NUM_SALT_BUCKETS}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return join_lookup(salted_rows, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def materialize_lookup(
    lookup: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **metric_exprs: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a lookup table and add a broadcast hint if its measured size is within the threshold.

    Knowing the size up front avoids even the shuffle write on the large side of a join.
    ``metric_exprs`` are aggregate expressions that are evaluated in the same pass and returned by name.
    """
    observation = Observation()
    metric_exprs = {
        **metric_exprs,
        "bytes": "coalesce(sum(octet_length(to_json(struct(*)))), 0)",
    }
    metric_columns = [
        F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()
    ]
    materialized = materialize_fn(lookup.observe(observation, *metric_columns))
    metrics = observation.get
    return broadcast_if_within_limit(materialized, metrics["bytes"]), metrics


def broadcast_if_within_limit(lookup: DataFrame, upper_bound_bytes: int) -> DataFrame:
    """Add a broadcast hint if a known upper bound on the table's size is within ``BROADCAST_BYTES``."""
    return broadcast(lookup) if upper_bound_bytes <= BROADCAST_BYTES else lookup


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Call ``materialize_lookup`` and return only the DataFrame, discarding the metrics."""
    return materialize_lookup(lookup)[0]


def collect_distinct_values(rows: DataFrame, column: str, limit: int) -> list[Any]:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as brand.

    At most ``limit`` + 1 values are collected to the driver. Raises ``ValueError`` if there are more than ``limit``.
    """
    distinct_rows = (
        rows.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .limit(limit + 1)
        .collect()
    )
    if len(distinct_rows) > limit:
        raise ValueError(f"expected at most {limit} different values of {column}")
    return [row[0] for row in distinct_rows]
