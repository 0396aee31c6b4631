"""Benchmark contamination detection, including partial, fragmented and reordered matches."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfshare.functions.text import column_named
from shelfshare.llm.arrays import deduplicate_sequences, to_list_array
from shelfshare.llm.frames import (
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from shelfshare.llm.seed_index import (
    LEAKS_TYPE,
    NormalizedTexts,
    MatchConfig,
    SeedIndex,
)
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.workspace import store

# Bloom filter size for large benchmarks. The false positive rate is about 10% at 14 million seeds.
BLOOM_FILTER_BYTES = 2**24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    min_words: int = 3,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``leaks``, the benchmark items (``item_id``, ``text``) found in each document, and ``contaminated``.

    An item has leaked if tiles of at least ``min_tile`` words cover at least ``min_coverage`` of its words.
    Each leak has ``item_id``, ``coverage`` and ``tiles``; leaks are sorted by descending coverage, then by
    id. Words are runs of letters and digits in any script, compared case-insensitively. In Chinese,
    Japanese, Thai and other scripts without spaces, each character counts as a word.

    An item shorter than a tile must match in full. Items with fewer than ``min_words`` words would match
    everywhere, so they are skipped; ``find_unmatchable_items`` lists them. Null text is treated as empty.
    Items are deduplicated, and each document is checked independently and in full, regardless of its id.

    A benchmark of at most ``block_bytes`` is sent to the executors, so the documents are scanned once with no
    shuffle. A larger one is joined to them on seeds. Both strategies give the same result, and neither
    copies the corpus.
    """
    if not 0 < min_coverage <= 1 or min(min_tile, min_words) < 1:
        raise ValueError(
            "the coverage must be above 0 and at most 1, and a tile and an item need a word"
        )
    matching = MatchConfig(min_coverage, min_tile, min_words)
    items = store(
        benchmark.select(
            col("item_id").cast("bigint"), _valid_utf8_bytes().alias("text")
        ).distinct()
    )
    if (items.agg(F.sum(F.length("text") + 8)).first()[0] or 0) <= block_bytes:
        index = SeedIndex(*items.toArrow().to_pydict().values(), matching)
        docs = docs.withColumn(
            "leaks",
            make_text_udf(index.leaks, from_arrow_type(LEAKS_TYPE))(
                _valid_utf8_bytes()
            ),
        )
    else:
        docs = _with_leaks(
            docs,
            _find_leaks_by_join(
                docs.select(_valid_utf8_bytes().alias("text")), items, matching
            ),
        )
    sortable_leaks = transform(
        "leaks", lambda leak: struct(-leak["coverage"], leak.alias("leak"))
    )
    return docs.withColumns(
        {"leaks": sort_array(sortable_leaks)["leak"], "contaminated": size("leaks") > 0}
    )


def find_unmatchable_items(benchmark: DataFrame, min_words: int = 3) -> DataFrame:
    """Return the benchmark rows too short for ``find_contamination`` to match, with their ``n_words``."""
    count_words = make_text_udf(
        lambda texts: pa.array(NormalizedTexts(texts).words.counts), "bigint"
    )
    return benchmark.withColumn("n_words", count_words(_valid_utf8_bytes())).where(
        col("n_words") < min_words
    )


def _valid_utf8_bytes() -> Column:
    return text_bytes(make_valid_utf8("text"))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _with_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    digest_col = unique_column_name(docs, "digest")
    leaks_col = unique_column_name(docs, "found")
    leaks = broadcast_if_small(leaks.toDF(digest_col, leaks_col))
    joined = join_lookup(
        docs.withColumn(digest_col, _digest(_valid_utf8_bytes())),
        leaks,
        [digest_col],
        "left",
    )
    reordered = joined.select(*map(column_named, docs.columns), leaks_col)
    return reordered.withColumn("leaks", coalesce(leaks_col, array())).drop(leaks_col)


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``digest`` and ``leaks`` for each distinct contaminated text. Only candidate pairs are tiled."""
    seeds_udf = make_text_udf(
        partial(_extract_item_seeds, matching),
        "seed_length bigint, needed bigint, seeds array<bigint>",
    )
    items = store(
        with_struct_fields(items, seeds_udf("text")).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    texts = texts.withColumn("digest", _digest(col("text")))
    pairs = store(_find_candidate_pairs(texts, items))
    candidate_texts = join_lookup(
        texts,
        broadcast_if_small(pairs.select("digest").distinct()),
        ["digest"],
        "left_semi",
    )
    text_pairs = join_lookup(
        pairs, candidate_texts.dropDuplicates(["digest"]), ["digest"]
    )
    text_pairs = join_lookup(
        text_pairs, items.selectExpr("item", "item_id", "text AS item_text"), ["item"]
    )
    tile_udf = make_text_udf(
        partial(_tile_pairs, matching), from_arrow_type(LEAKS_TYPE)
    )
    leaks = text_pairs.select(
        "digest", explode(tile_udf("text", "item_id", "item_text")).alias("leak")
    )
    return leaks.groupBy("digest").agg(collect_list("leak").alias("leaks"))


def _find_candidate_pairs(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the (text, item) pairs that share enough seeds.

    Each item's most frequent seeds, up to half the required number, are excluded from the join and assumed to
    match. This stops a boilerplate phrase from producing a cross product of the texts and items that contain it.
    """
    item_seeds = items.select("item", "needed", explode("seeds").alias("seed"))
    lengths = [
        length
        for (length,) in items.where("size(seeds) > 0")
        .select("seed_length")
        .distinct()
        .collect()
    ]
    seeds_udf = make_text_udf(
        partial(_extract_filtered_seeds, lengths, _build_bloom_filter(item_seeds)),
        "array<bigint>",
    )
    filtered = store(texts.select("digest", seeds_udf("text").alias("seeds")))
    text_seeds = (
        filtered.where("size(seeds) > 0")
        .dropDuplicates(["digest"])
        .selectExpr("digest", "explode(seeds) AS seed")
    )
    rare_seeds = (
        join_lookup(item_seeds, text_seeds.groupBy("seed").count(), ["seed"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY item ORDER BY count DESC, seed) > needed div 2 AS kept",
        )
        .where("kept")
    )
    overlaps = (
        join_lookup(text_seeds, rare_seeds.select(*item_seeds.columns), ["seed"])
        .groupBy("digest", "item", "needed")
        .count()
    )
    return overlaps.where("count >= needed - needed div 2").select("digest", "item")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Set one bit per seed. Bits are aggregated on the cluster, so the collected data is bounded by the filter size."""
    word_index = expr(f"shiftright(seed, 6) & {BLOOM_FILTER_BYTES // 8 - 1} AS word")
    nonzero_words = (
        seeds.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_BYTES // 8, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_item_seeds(matching: MatchConfig, texts: list[bytes]) -> pa.Array:
    """Return each item's ``seeds``, its ``seed_length`` and the seed matches ``needed`` for the minimum coverage."""
    items = NormalizedTexts(texts)
    (item_indices, _, fingerprints), lengths = items.item_seeds(
        matching
    ), matching.seed_lengths(items.words.counts)
    required_words = (
        np.floor(items.words.counts * matching.min_coverage)
        .astype(np.int64)
        .clip(min=1)
    )
    seeds = to_list_array(fingerprints, np.bincount(item_indices, minlength=len(texts)))
    columns = {
        "seed_length": lengths,
        "needed": -(-required_words // lengths.clip(min=1)),
        "seeds": seeds,
    }
    return pa.record_batch(columns).to_struct_array()


def _extract_filtered_seeds(
    lengths: list[int], sieve: np.ndarray, texts: list[bytes]
) -> pa.Array:
    text_indices, _, fingerprints = NormalizedTexts(texts).sifted(lengths, sieve)
    return to_list_array(
        *deduplicate_sequences(
            fingerprints, np.bincount(text_indices, minlength=len(texts))
        )
    )


def _tile_pairs(
    matching: MatchConfig, texts: list[bytes], item_ids: pa.Array, items: pa.Array
) -> pa.Array:
    pairs = zip(texts, item_ids.to_pylist(), items.to_pylist())
    return pa.concat_arrays(
        [
            SeedIndex([item_id], [item], matching).leaks([text])
            for text, item_id, item in pairs
        ]
    )
