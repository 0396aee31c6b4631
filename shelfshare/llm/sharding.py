"""Uniformly shuffle rows into exact-size shards (Gustedt, "Efficient sampling of random permutations", 2008).

Rows move from *source* blocks to a sequence of *targets*. Under a uniform permutation, the row counts sent
from each source to each target follow a multivariate hypergeometric distribution. This communication matrix
is sampled from the block sizes alone. Each source then permutes its rows and splits them according to its row
of the matrix, and each target permutes the rows it receives. Shards are contiguous ranges of the resulting order.

When there are too many blocks for one matrix, each target spans several consecutive blocks and is shuffled
recursively with its own matrix. Block and matrix sizes stay bounded, and only the number of levels grows.

Rows are processed with built-in Spark functions only. No task sorts an entire shard, and only one count per
block is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfshare.functions.text import column_named
from shelfshare.operators.joins import broadcast_if_within_limit
from shelfshare.sources.files import StoragePath
from shelfshare.workspace import create_temp_dir

# Approximate rows per block. Blocks are smaller when needed to produce at least ``MIN_BLOCKS`` blocks.
BLOCK_ROWS = 2**20
MIN_BLOCKS = 256
# Maximum number of targets per communication matrix.
FANOUT = 512
_ROUTES_PER_FILE = 1024


def assign_shards(
    rows: DataFrame, shards: int, identity: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` columns. Shard sizes differ by at most one row.

    The result depends only on the seed and the ``identity`` columns, not on input partitioning or order.
    Every row gets a unique slot, including rows with nulls; rows with the same identity may swap positions
    between runs. If there are more shards than rows, the trailing shards are empty. Text content is not
    inspected, but all columns pass through two shuffles (three from about 500 million rows), so drop
    unneeded columns first.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    identity_hash = xxhash64(lit(seed), *map(column_named, identity))
    hashed_df = rows.select(
        struct(*map(column_named, rows.columns)).alias("row"),
        identity_hash.alias("place"),
    )
    total_rows = hashed_df.count()
    num_blocks = max(MIN_BLOCKS, -(-total_rows // BLOCK_ROWS))
    block_rows = total_rows // num_blocks + 1
    blocks_df = hashed_df.withColumn("block", pmod("place", num_blocks))
    source_sizes = np.zeros(num_blocks, np.int64)
    for block, count in blocks_df.groupBy("block").count().collect():
        source_sizes[block] = count

    target_sizes = (total_rows - block_rows * np.arange(num_blocks)).clip(0, block_rows)
    rng = np.random.default_rng(seed)
    span = FANOUT
    while span < num_blocks:
        span *= FANOUT
    while span > 1:
        routes = _build_route_table(
            rows.sparkSession, _generate_routes(source_sizes, target_sizes, span, rng)
        )
        ranked_df = _with_random_rank(blocks_df, seed, span).join(routes, "block")
        position = (
            col("rank") + col("shifts")[_bisect_right(col("cuts"), col("rank"), FANOUT)]
        )
        blocks_df = ranked_df.select("row", position.alias("place")).withColumn(
            "block", expr(f"place div {block_rows}")
        )
        source_sizes, span = target_sizes, span // FANOUT

    ordered_df = _with_random_rank(blocks_df, seed, span).selectExpr(
        "row", f"block * {block_rows} + rank AS place"
    )
    size, remainder = divmod(total_rows, shards)
    shard_expr = f"if(place < {remainder * (size + 1)}, place div {size + 1}, (place - {remainder}) div {max(size, 1)})"
    sharded_df = ordered_df.selectExpr(
        "row",
        f"{shard_expr} AS shard",
        f"place - shard * {size} - least(shard, {remainder}) AS slot",
    )
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("slot"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source sends to each target under a uniform random permutation."""
    remaining, columns = source_sizes.copy(), []
    for size in target_sizes:
        columns.append(_sample_hypergeometric(remaining, size, rng))
        remaining -= columns[-1]
    return np.column_stack(columns)


def _sample_hypergeometric(
    population: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample exactly ``num_draws`` items without replacement and return the count per category.

    NumPy's own sampler is limited to a billion items, so this uses repeated Bernoulli sampling. If a round
    selects too many items, sampling continues within that selection; otherwise they are accepted and sampling
    continues among the rest. Each round treats all items equally, so every subset is equally likely.
    """
    accepted = np.zeros_like(population)
    while num_draws:
        sampled = rng.binomial(population, num_draws / population.sum())
        if sampled.sum() > num_draws:
            population = sampled
        else:
            accepted = accepted + sampled
            population = population - sampled
            num_draws = num_draws - sampled.sum()
    return accepted


def _generate_routes(
    source_sizes: np.ndarray,
    target_sizes: np.ndarray,
    span: int,
    rng: np.random.Generator,
) -> Iterator[dict]:
    """Yield a route for each source block within its group of ``span`` consecutive blocks.

    ``cuts`` holds the ranks at which the block is split, and ``shifts`` holds the offsets that map each
    segment's ranks to global positions.
    """
    group_offset = 0
    for first_block in range(0, len(source_sizes), span):
        block_sizes = target_sizes[first_block : first_block + span]
        target_totals = np.add.reduceat(
            block_sizes, np.arange(0, len(block_sizes), span // FANOUT)
        )
        matrix = communication_matrix(
            source_sizes[first_block : first_block + span], target_totals, rng
        )
        offsets = group_offset + target_totals.cumsum() - target_totals
        for block, counts in enumerate(matrix, first_block):
            offsets += counts
            yield {
                "block": block,
                "cuts": counts.cumsum().tolist(),
                "shifts": (offsets - counts.cumsum()).tolist(),
            }
        group_offset += target_totals.sum()


def _build_route_table(spark: SparkSession, routes: Iterator[dict]) -> DataFrame:
    """Load the routes into a DataFrame via JSON files in shared storage, so no task needs a Python worker."""
    temp_dir = create_temp_dir(spark, "routes")
    num_routes = 0
    for batch in batched(routes, _ROUTES_PER_FILE):
        StoragePath(spark, f"{temp_dir}/{num_routes}.json").write_text(
            "\n".join(map(json.dumps, batch))
        )
        num_routes += len(batch)
    routes_df = spark.read.schema(
        "block bigint, cuts array<int>, shifts array<bigint>"
    ).json(temp_dir)
    return broadcast_if_within_limit(routes_df, num_routes * FANOUT * 16)


def _with_random_rank(df: DataFrame, seed: int, span: int) -> DataFrame:
    """Add each row's zero-based ``rank`` in a seeded random ordering of its block."""
    window = Window.partitionBy("block").orderBy(
        xxhash64(lit(seed), lit(span), "place"), "place"
    )
    return df.withColumn("rank", row_number().over(window) - 1)


def _bisect_right(sorted_array: Column, value: Column, length: int) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([2**bit for bit in reversed(range(length.bit_length()))]), lit(0), advance
    )
