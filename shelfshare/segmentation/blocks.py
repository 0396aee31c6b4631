"""Pack points into blocks of bounded size so that tasks can process them as matrices.

Each population is hash-partitioned into as many blocks as its size requires. Blocks are summarised
independently and the summaries are merged by tree reduction, so no task needs to hold a whole population.
Block contents and merge order are both independent of the input partitioning, which
makes the results deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr, first, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType

from shelfshare.operators.joins import broadcast_if_within_limit, join_lookup
from shelfshare.segmentation.features import Features
from shelfshare.workspace import materialize

VECTOR_TYPE = ArrayType(DoubleType())
MATRIX_TYPE = ArrayType(VECTOR_TYPE)
LABELS_TYPE = ArrayType(IntegerType())

BLOCK_SIZE = 4_096
BLOCKS_PER_TASK = 64
# A Python worker receives a task's blocks in one batch, so tasks get fewer blocks for high-dimensional points.
BYTES_PER_TASK = 8 * 2**20
# Above this limit, scheduling overhead outweighs the benefit of shorter tasks.
MAX_TASKS = 200_000
# Number of summaries merged in each step of the tree reduction.
FAN_IN = 32
# Per-vector allowance for a few scalar values and Spark's memory layout overhead.
_VALUES_PER_VECTOR = 8


def make_block_udf(
    kernel: Callable[..., Any], return_type: DataType = MATRIX_TYPE
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that passes it each row's array columns as NumPy arrays.

    The kernel returns an array, or a tuple of arrays for a struct. Data is passed as buffers in both directions:
    PyArrow's converters would import pandas in every worker, which takes longer than running most kernels.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (kernel(*map(_from_arrow, row)) for row in zip(*columns))
        return pa.chunked_array(
            [_to_arrow(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(apply, return_type)


def _to_arrow(
    result: np.ndarray | tuple[np.ndarray, ...], kind: pa.DataType
) -> pa.Array:
    """Convert ``result`` to a single-element Arrow array of type ``kind``."""
    if not pa.types.is_struct(kind):
        return _to_arrow_array(result[None], kind)
    fields = [_to_arrow(value, field.type) for value, field in zip(result, kind)]
    return pa.Array.from_buffers(kind, 1, [None], children=fields)


def _to_arrow_array(cells: np.ndarray, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind):
        return pa.Array.from_buffers(
            kind,
            len(cells),
            [None, pa.py_buffer(np.ascontiguousarray(cells, str(kind)))],
        )
    offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
    items = _to_arrow_array(
        cells.reshape(offsets[-1], *cells.shape[2:]), kind.value_type
    )
    return pa.Array.from_buffers(
        kind, len(cells), [None, pa.py_buffer(offsets)], children=[items]
    )


def _from_arrow(cell: pa.Scalar) -> Any:
    """Convert an Arrow value to a Python scalar, vector, matrix or list of matrices, based on nesting depth."""
    if not pa.types.is_list(cell.type):
        return cell.as_py()
    items = cell.values
    if not pa.types.is_list(items.type):
        return np.from_dlpack(items)
    if not pa.types.is_list(items.type.value_type):
        return np.from_dlpack(items.flatten()).reshape(len(items), -1)
    return [_from_arrow(item) for item in items]


@dataclass(frozen=True)
class PointBlocks:
    """One row per block: ``population``, ``block_no``, and the parallel arrays ``members`` and ``points``."""

    frame: DataFrame
    populations: int
    total_blocks: int
    # Number of blocks in the largest population.
    most_blocks: int
    # Upper bound on the dimensionality of any point.
    dimensions: int

    @classmethod
    def pack(cls, features: Features, scaled: bool = False) -> PointBlocks:
        """Shuffle the points into blocks. Checkpoint them with ``stored`` before making multiple passes."""
        points = features.points.withColumnRenamed(
            "scaled" if scaled else "shares", "point"
        )
        return cls.of(
            points,
            features.populations,
            features.total_size,
            features.largest_size,
            features.most_brands,
        )

    @classmethod
    def of(
        cls,
        points: DataFrame,
        populations: int,
        total_size: int,
        largest_size: int,
        dimensions: int,
    ) -> PointBlocks:
        """Build blocks from any DataFrame with ``population``, ``population_size``, ``member`` and ``point``."""
        total_blocks = populations + total_size // BLOCK_SIZE
        block_no_expr = (
            f"pmod(xxhash64(member), ceil(population_size / {BLOCK_SIZE})) AS block_no"
        )
        entries_df = points.selectExpr(
            "population", block_no_expr, "struct(member, point) AS entry"
        )
        blocks_df = (
            _group_by_block(entries_df, total_blocks, total_size * dimensions)
            .agg(expr("sort_array(collect_list(entry)) AS entries"))
            .selectExpr(
                "population",
                "block_no",
                "entries.member AS members",
                "entries.point AS points",
            )
        )
        return cls(
            blocks_df,
            populations,
            total_blocks,
            math.ceil(largest_size / BLOCK_SIZE),
            dimensions,
        )

    def meet(self, models_df: DataFrame) -> PointBlocks:
        """Join ``models_df`` to the blocks on ``population``, dropping blocks with no matching model."""
        return replace(self, frame=join_lookup(self.frame, models_df, ["population"]))

    def hand_out(self, models_df: DataFrame, max_vectors: int) -> DataFrame:
        """Broadcast ``models_df`` for a single ``meet`` join if its estimated size is within the limit.

        Each model must hold at most ``max_vectors`` vectors with a few scalars each. This bounds their size
        without evaluating them, so the models can be built and used in a single query.
        """
        return broadcast_if_within_limit(
            models_df,
            self.populations * max_vectors * 8 * (self.dimensions + _VALUES_PER_VECTOR),
        )

    def with_column(self, name: str, value: Column) -> PointBlocks:
        """Add or replace a column of the blocks."""
        return replace(self, frame=self.frame.withColumn(name, value))

    def stored(self, *extra: str) -> PointBlocks:
        """Checkpoint the blocks with their ``extra`` columns, dropping any other columns joined by ``meet``."""
        selected_df = self.frame.selectExpr(
            "population", "block_no", "members", "points", *extra
        )
        return replace(self, frame=materialize(selected_df))

    def reduce(
        self,
        summary: Column,
        merge_fn: Callable[[list[np.ndarray]], np.ndarray],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Tree-reduce the per-block ``summary`` matrices, in block order, to one matrix per population.

        ``carry`` names columns that are constant within a population. They are passed through to avoid a join.
        """
        merge_udf = make_block_udf(
            lambda parts: parts[0] if len(parts) == 1 else merge_fn(parts)
        )
        summaries_df = self.frame.select(
            "population", "block_no", *carry, summary.alias("summary")
        )
        passthrough_aggs = [first(name).alias(name) for name in carry]
        blocks_per_summary = 1
        while blocks_per_summary < self.most_blocks:
            blocks_per_summary *= FAN_IN
            partials_df = summaries_df.withColumn("part", struct("block_no", "summary"))
            partials_df = partials_df.selectExpr(
                "population", *carry, "part", f"block_no div {FAN_IN} AS block_no"
            )
            # A group holds many summaries, and each may be as large as a block.
            num_values = (
                self.total_blocks
                * FAN_IN
                // blocks_per_summary
                * BLOCK_SIZE
                * self.dimensions
            )
            summaries_df = (
                _group_by_block(
                    partials_df,
                    self.populations + self.total_blocks // blocks_per_summary,
                    num_values,
                )
                .agg(
                    expr("sort_array(collect_list(part)).summary AS parts"),
                    *passthrough_aggs,
                )
                .select(
                    "population",
                    "block_no",
                    *carry,
                    merge_udf("parts").alias("summary"),
                )
            )
        return summaries_df.drop("block_no")


def _group_by_block(rows: DataFrame, num_blocks: int, num_values: int) -> GroupedData:
    """Repartition and group by block, sizing tasks by ``num_blocks`` for run time and ``num_values`` for memory."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    required_tasks = max(
        num_blocks // BLOCKS_PER_TASK, math.ceil(8 * num_values / BYTES_PER_TASK)
    )
    num_tasks = max(
        min(num_blocks, parallelism), min(num_blocks, required_tasks, MAX_TASKS), 1
    )
    assigned_df = rows.selectExpr(
        "*", f"int(pmod(hash(population) + block_no, {num_tasks})) AS task"
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", "population", "block_no"
    )
