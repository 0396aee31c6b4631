"""MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995) within one shard.

Each dimension is a term whose posting list holds the vectors that are non-zero in that dimension. A term's upper
bound is the query weight times the list's maximum value, or its minimum for a negative weight. The terms with the
lowest bounds are *non-essential* as long as their combined bound cannot exceed the threshold, which is the current
k-th best score. Only the essential lists are traversed; the non-essential ones are then probed one
at a time for candidates that can still exceed the threshold. The shard is processed in segments, each with its own
bounds, and the thresholds rise from one segment to the next.

Pruning effectiveness depends on the vectors: most postings are skipped if frequent terms have low weights, and
about a fifth if the vectors are dense and all terms are similar.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from shelfshare.llm.arrays import lengths_to_offsets, concat_ranges

VECTORS_PER_SEGMENT = 2048
QUERIES_PER_BATCH = 256
# Fraction of the threshold that non-essential bounds may sum to. Results are exact for any fraction;
# a value below 1 is fastest because traversal is far cheaper per posting than probing.
NON_ESSENTIAL_SHARE = 0.5
# Posting lists containing more than this fraction of a segment's vectors are traversed as dense rows.
LONG_POSTING_LIST_RATIO = 1 / 16
NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max


def find_top_k_in_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    read_counts: Counter | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and their rows in ``vectors``, best first and padded with ``NO_SCORE``.

    Ties are broken by lowest row index. Self-matches (same id) are excluded. Scores are clipped to
    plus or minus ``MAX_SCORE``. ``read_counts`` accumulates the number of postings ``traversed`` and ``probed``.
    """
    dtype = _select_exact_dtype(queries, vectors)
    scores = np.full((len(queries), k), NO_SCORE)
    rows = np.zeros((len(queries), k), np.int64)
    start = 0
    while start < len(vectors):
        # Nothing can be pruned before there are k scores, so the first segments are short.
        end = start + min(max(start, 2 * k), VECTORS_PER_SEGMENT)
        segment = Segment(
            np.ascontiguousarray(vectors[start:end].T, dtype),
            Counter() if read_counts is None else read_counts,
        )
        for batch_start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + QUERIES_PER_BATCH)
            query, row, score = segment.competitive(
                queries[batch].astype(dtype), scores[batch, -1]
            )
            not_self = query_ids[batch][query] != vector_ids[start + row]
            _update_top_k(
                scores[batch],
                rows[batch],
                query[not_self],
                start + row[not_self],
                score[not_self],
            )
        start = end
    return scores, rows


class Segment:
    """Posting lists for a block of vectors. ``values`` has one row per term, giving probes random access."""

    def __init__(self, values: np.ndarray, read_counts: Counter) -> None:
        self._values, self._read = values, read_counts
        terms, self._holders = np.nonzero(values)
        self._lengths = np.bincount(terms, minlength=len(values))
        self._highest = values.max(axis=1)
        self._lowest = values.min(axis=1)

    def competitive(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, vector index and exact score of every pair above the query's threshold."""
        if queries.dtype == object:
            thresholds = np.where(
                thresholds == NO_SCORE, -np.inf, thresholds.astype(object)
            )
        bounds = np.maximum(queries * self._highest, queries * self._lowest).clip(min=0)
        sorted_terms = np.argsort(bounds, axis=1)
        # prefix_bounds[q, n] is the sum of the n smallest term upper bounds of query q.
        prefix_bounds = np.hstack(
            [
                np.zeros((len(queries), 1), bounds.dtype),
                np.take_along_axis(bounds, sorted_terms, 1).cumsum(1),
            ]
        )
        non_essential_limit = np.maximum(thresholds * NON_ESSENTIAL_SHARE, -1)
        num_non_essential = (prefix_bounds[:, 1:] <= non_essential_limit[:, None]).sum(
            axis=1
        )
        is_essential = np.argsort(sorted_terms, axis=1) >= num_non_essential[:, None]

        partial_scores = self._traverse(queries, is_essential & (queries != 0))
        partial_thresholds = (
            thresholds - prefix_bounds[np.arange(len(queries)), num_non_essential]
        )
        query, vector = np.nonzero(partial_scores > partial_thresholds[:, None])
        # next_rank[q, n] is the highest 1-based rank among those n terms with a non-zero query weight, or 0.
        term_ranks = (
            np.take_along_axis(queries, sorted_terms, axis=1) != 0
        ) * np.arange(1, sorted_terms.shape[1] + 1)
        next_rank = np.maximum.accumulate(np.pad(term_ranks, ((0, 0), (1, 0))), axis=1)
        score = partial_scores[query, vector]
        probe_rank = next_rank[query, num_non_essential[query]]
        active = np.flatnonzero(probe_rank)
        while len(active):
            self._read["probed"] += len(active)
            active_query = query[active]
            position = probe_rank[active] - 1
            term, probe_rank[active] = (
                sorted_terms[active_query, position],
                next_rank[active_query, position],
            )
            score[active] += (
                queries[active_query, term] * self._values[term, vector[active]]
            )
            active = active[
                (probe_rank[active] > 0)
                & (
                    score[active] + prefix_bounds[active_query, position]
                    > thresholds[active_query]
                )
            ]
        above_threshold = (probe_rank == 0) & (score > thresholds[query])
        return (
            query[above_threshold],
            vector[above_threshold],
            score[above_threshold].clip(-MAX_SCORE, MAX_SCORE).astype(np.int64),
        )

    def _traverse(self, queries: np.ndarray, term_mask: np.ndarray) -> np.ndarray:
        """Compute partial scores for all query-vector pairs, reading only the posting lists in ``term_mask``."""
        partial_scores = np.zeros((len(queries), self._values.shape[1]), queries.dtype)
        is_long = self._lengths > LONG_POSTING_LIST_RATIO * partial_scores.shape[1]
        for query, dense_terms in enumerate(map(np.flatnonzero, term_mask & is_long)):
            dense_rows = self._values.take(dense_terms, axis=0)
            partial_scores[query] = queries[query, dense_terms] @ dense_rows
            self._read["traversed"] += dense_rows.size
        query, term = np.nonzero(term_mask & ~is_long)
        vector = self._holders[
            concat_ranges(lengths_to_offsets(self._lengths)[term], self._lengths[term])
        ]
        query, term = np.repeat([query, term], self._lengths[term], axis=1)
        np.add.at(
            partial_scores,
            (query, vector),
            queries[query, term] * self._values[term, vector],
        )
        self._read["traversed"] += len(vector)
        return partial_scores


def _update_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    score: np.ndarray,
) -> None:
    num_queries, k = scores.shape
    query = np.concatenate([np.repeat(np.arange(num_queries), k), query])
    row = np.concatenate([rows.ravel(), row])
    score = np.concatenate([scores.ravel(), score])
    top_indices = np.lexsort([row, ~score, query])[
        lengths_to_offsets(np.bincount(query))[:-1, None] + np.arange(k)
    ]
    scores[:], rows[:] = score[top_indices], row[top_indices]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that avoids rounding and overflow, falling back to Python integers."""
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**61}
    return next(
        (dtype for dtype, limit in limits.items() if score_bound < limit), object
    )
