"""Prefilter with a Bloom filter to avoid shuffling rows that a later join would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum bitmap size in 64-bit words. With a million keys, the false positive rate is 3%.
BLOOM_FILTER_WORDS = 2**19


def sieve(df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus some false positives. Key types must match on both sides.

    The keys are hashed into a bitmap of bounded size, which can be broadcast regardless of key cardinality.
    """
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0"),
        "left_semi",
    )
