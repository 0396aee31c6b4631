"""Rank and select queries on marked bytes, using a Fenwick tree (Fenwick, 1994) over fixed-size blocks.

There are several kinds of mark, such as the first bytes of units and of code points, and each tree node
stores a count per kind. A select query for one kind therefore also computes the rank of every other kind
in the same traversal. All methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 128


class FenwickTree:
    """A rank/select index over ``marks``, a boolean matrix with one row per kind and one column per byte."""

    def __init__(self, marks: np.ndarray) -> None:
        n_kinds, length = marks.shape
        padded = np.pad(marks, ((0, 0), (0, BLOCK_BYTES - length % BLOCK_BYTES)))
        self._blocks = padded.reshape(n_kinds, -1, BLOCK_BYTES)
        # Node n covers the n & -n (lowest set bit) blocks up to and including block n - 1.
        self._tree = np.pad(np.count_nonzero(self._blocks, axis=2), ((0, 0), (1, 0)))
        self._strides = [2**bit for bit in range(self._blocks.shape[1].bit_length())]
        for stride in self._strides:
            parents = self._tree[:, 2 * stride :: 2 * stride]
            parents += self._tree[:, stride :: 2 * stride][:, : parents.shape[1]]

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the marks of each kind before each offset (a rank query)."""
        block, offset_in_block = np.divmod(offsets, BLOCK_BYTES)
        counts = self._in_block(block, offset_in_block)
        node = block
        while node.any():
            counts += self._tree[:, node]
            node = node & (node - 1)
        return counts

    def find(self, kind: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select marks of one kind by zero-based rank. Return their offsets and the ``before`` counts there."""
        block = np.zeros(len(ranks), np.int64)
        prefix_sums = np.zeros((len(self._tree), len(ranks)), np.int64)
        for stride in reversed(self._strides):
            node_counts = self._tree.take(block + stride, axis=1, mode="clip")
            can_advance = (block + stride < self._tree.shape[1]) & (
                prefix_sums[kind] + node_counts[kind] <= ranks
            )
            block += stride * can_advance
            prefix_sums += node_counts * can_advance
        offset_in_block = (
            self._blocks[kind, block].cumsum(axis=1)
            > (ranks - prefix_sums[kind])[:, None]
        ).argmax(axis=1)
        return block * BLOCK_BYTES + offset_in_block, prefix_sums + self._in_block(
            block, offset_in_block
        )

    def _in_block(self, block: np.ndarray, offset_in_block: np.ndarray) -> np.ndarray:
        return np.count_nonzero(
            self._blocks[:, block]
            & (np.arange(BLOCK_BYTES) < offset_in_block[:, None]),
            axis=2,
        )
