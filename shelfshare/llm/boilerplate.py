"""Candidate pruning for shingle sets that overlap only in boilerplate.

A shingle is *rare* if it occurs in at most ``HOT_KEY_THRESHOLD`` sets, which form its *candidate group*.
Consider two sets that share no rare shingle, each with ``r`` rare and ``c`` common shingles. Their intersection
is at most ``min(c1, c2)``, and their union exceeds it by at least ``r1 + r2``. They can therefore only reach a
Jaccard threshold ``t`` if ``r1 + r2 <= min(c1, c2) * (1 - t) / t``.

A set is *isolated* if ``2 * r > c * (1 - t) / t``. Two isolated sets only need to be compared if they share a
candidate group. This also applies to pages from the same template, provided each has enough unique content.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshare.llm.arrays import (
    deduplicate_sequences,
    from_list_array,
    find_runs,
    to_list_array,
)
from shelfshare.llm.exchange import Exchange
from shelfshare.llm.frames import get_shuffle_partitions
from shelfshare.llm.shared_keys import (
    HOT_KEY_THRESHOLD,
    KeyOccurrences,
    find_shared_keys,
)

SHINGLES_PER_BUCKET = 2**19


def find_isolated_sets(
    sizes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``text_id`` and ``circles`` (candidate group ids) for the isolated sets among those in ``sizes``."""
    total_shingles = sizes.selectExpr("sum(size)").first()[0]
    if not total_shingles:
        return sizes.selectExpr("text_id", "CAST(array() AS array<bigint>) AS circles")
    exchange = Exchange.with_buckets(
        max(total_shingles // SHINGLES_PER_BUCKET + 1, get_shuffle_partitions(sets))
    )
    selected_df = sets.join(sizes, "text_id", "left_semi")
    schema = "text_id bigint, common bigint, circles array<bigint>"
    shared_df = find_shared_keys(
        selected_df,
        exchange,
        _extract_shingle_keys,
        _summarize_shared_shingles,
        schema,
        with_groups=True,
        sliced_by="shingles",
    )
    numerator, denominator = threshold.as_integer_ratio()
    counts_df = sizes.join(shared_df, "text_id", "left").fillna(0, "common")
    isolated_df = counts_df.filter(
        f"2 * (size - common) * {numerator} > common * {denominator - numerator}"
    )
    return isolated_df.selectExpr("text_id", "coalesce(circles, array()) AS circles")


def _extract_shingle_keys(sets: pa.RecordBatch) -> KeyOccurrences:
    shingles, sizes = from_list_array(sets["shingles"])
    return KeyOccurrences(
        np.repeat(sets["text_id"].to_numpy(), sizes), np.zeros_like(shingles), shingles
    )


def _summarize_shared_shingles(
    text_id: np.ndarray, tag: np.ndarray, count: np.ndarray, group: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(text_id, kind="stable")
    starts, lengths = find_runs(text_id[order])
    is_rare = count[order] <= HOT_KEY_THRESHOLD
    rare_counts = np.add.reduceat(is_rare, starts, dtype=np.int64)
    group_ids = to_list_array(
        *deduplicate_sequences(group[order[is_rare]], rare_counts)
    )
    return pa.record_batch(
        {
            "text_id": text_id[order[starts]],
            "common": lengths - rare_counts,
            "circles": group_ids,
        }
    )
