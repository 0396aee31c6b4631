"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from shelfshare.llm.arrays import (
    from_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelfshare.llm.maxscore import NO_SCORE, find_top_k_in_shard
from shelfshare.workspace import store

# Each task loads one vector shard and one query block, with roughly these numbers of components.
SHARD_COMPONENTS = 2**22
BLOCK_COMPONENTS = 2**20
HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_LARGE_MAGNITUDE_THRESHOLD = 2**24


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if the vector is null or contains null, NaN or infinity.

    Components that overflow 64 bits are clamped to the int64 range.
    """
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by
    ascending ``vec_id``, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Shorter vectors are zero-padded. Duplicate ids are deduplicated by keeping the
    lexicographically greatest vector. Scores are exact within the int64 range and saturate on overflow,
    so a large-magnitude vector affects only its own scores.

    Runs MaxScore on every pair of vector shard and query block, then merges the per-shard results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = store(_get_valid_vectors(queries))
    vectors = store(_get_valid_vectors(vectors))
    n_blocks = _components(queries) // BLOCK_COMPONENTS + 1
    min_shards = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(_components(vectors) // SHARD_COMPONENTS + 1, min_shards)

    queries = queries.select(
        "*",
        _explode_buckets(n_shards).alias("shard"),
        _hash_bucket(n_blocks).alias("block"),
    )
    vectors = vectors.select(
        "*",
        _hash_bucket(n_shards).alias("shard"),
        _explode_buckets(n_blocks).alias("block"),
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(query_block, shard, k)

    cogrouped = queries.groupBy("shard", "block").cogroup(
        vectors.groupBy("shard", "block")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = cogrouped.applyInArrow(search_shard, HITS_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return hits.filter(col("rank") <= k)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), n_buckets).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.groupBy(col("vec_id").cast("bigint")).agg(
        F.max("vector").cast("array<bigint>").alias("vector")
    )


def _components(df: DataFrame) -> int:
    """Return the total component count with every vector padded to the longest one."""
    return df.selectExpr("count(*) * greatest(max(size(vector)), 1)").first()[0]


def _search(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    for (query_ids, queries), (ids, vectors) in product(
        _split_by_magnitude(query_block), _split_by_magnitude(shard)
    ):
        n_dims = min(queries.shape[1], vectors.shape[1])
        scores, row_indices = find_top_k_in_shard(
            query_ids, queries[:, :n_dims], ids, vectors[:, :n_dims], k
        )
        query_idx, hit_idx = np.nonzero(scores != NO_SCORE)
        hits.append(
            np.stack(
                [
                    query_ids[query_idx],
                    ids[row_indices[query_idx, hit_idx]],
                    scores[query_idx, hit_idx],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _split_by_magnitude(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (ids, vectors) groups sorted by id, isolating large-magnitude vectors as they need slower arithmetic."""
    if not table.num_rows:
        return []
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["vector"])
    is_large = (
        (vectors > _LARGE_MAGNITUDE_THRESHOLD) | (vectors < -_LARGE_MAGNITUDE_THRESHOLD)
    ).any(axis=1)
    return [(ids[mask], vectors[mask]) for mask in (~is_large, is_large) if mask.any()]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix
