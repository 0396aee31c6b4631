"""Deduplicate boilerplate lines, such as menus and footers, across documents."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
)

from shelfshare.llm.frames import (
    get_shuffle_partitions,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from shelfshare.llm.sorted_runs import SortedRuns
from shelfshare.operators.joins import join_lookup
from shelfshare.workspace import store

NULL_ID_SENTINEL = -(2**63)
LINES_PER_BUCKET = 2**23


def remove_common_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fanout: int = 2,
) -> DataFrame:
    """Drop each common line from every document containing it except the one with the largest ``doc_id``.

    Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lower-casing A-Z.
    A normalized line is common if it has at least ``min_length`` characters and appears in at least
    ``min_documents`` documents. Adds ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines, unchanged).

    Null or empty text counts as one empty line. Rows with the same ``doc_id`` count as one document, as do
    all rows with a null id, which sorts lowest. Every input row is still returned.

    Documents are processed in ``batches`` by descending id. Each batch is checked against sorted runs of the
    128-bit hashes seen so far and then adds its own, so a line is kept in the first document seen with it.
    ``batches`` and ``fanout`` control sort size and compaction frequency; they do not affect the result.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    join_keys = {
        unique_column_name(docs, "document"): coalesce(
            col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)
        ),
        unique_column_name(docs, "text_hash"): F.hash("text"),
    }
    hash_lines_udf = make_text_udf(partial(_hash_lines, min_length), "array<binary>")
    # Keep this projection separate from the explode, or the whole text is rehashed for every line.
    hashed = docs.select(*join_keys.values(), hash_lines_udf("text")).toDF(
        "document", "text_hash", "hashes"
    )
    lines = store(
        hashed.select("document", "text_hash", explode("hashes").alias("hash"))
    )
    lines_to_drop = _find_lines_to_drop(
        lines, _get_max_document_per_hash(lines, batches, fanout), min_documents
    )

    drop_hashes_col = unique_column_name(docs, "found")
    result = docs.withColumns(join_keys).join(
        lines_to_drop.toDF(*join_keys, drop_hashes_col), list(join_keys), "left"
    )
    drop_lines_udf = make_text_udf(
        _drop_lines, "n_lines bigint, n_dropped bigint, kept_text binary"
    )
    result = with_struct_fields(result, drop_lines_udf("text", drop_hashes_col)).drop(
        *join_keys, drop_hashes_col
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


def _find_lines_to_drop(
    lines: DataFrame, max_doc_per_hash: DataFrame, min_documents: int
) -> DataFrame:
    """Return the line hashes to drop for each ``document`` and ``text_hash``.

    Hashes are grouped per text because many rows may have the same id or a null id. The result is materialized
    because a join directly after an aggregation on the same key cannot split a skewed key across tasks.
    """
    duplicates = store(
        lines.join(max_doc_per_hash, ["hash", "document"], "left_anti").distinct()
    )
    duplicate_counts = duplicates.groupBy("hash").agg(
        count_distinct("document").alias("holders")
    )
    lines_to_drop = join_lookup(
        duplicates,
        duplicate_counts.filter(col("holders") + 1 >= min_documents),
        ["hash"],
        "left_semi",
    )
    return store(
        lines_to_drop.groupBy("document", "text_hash").agg(
            collect_list("hash").alias("hashes")
        )
    )


def _get_max_document_per_hash(
    lines: DataFrame, batches: int, fanout: int
) -> DataFrame:
    """Return the largest ``document`` for each ``hash``."""
    quantiles = percentile_approx("document", [i / batches for i in range(batches)])
    line_count, lower_bounds = lines.agg(count("*"), quantiles).first()
    num_buckets = max(line_count // LINES_PER_BUCKET + 1, get_shuffle_partitions(lines))
    with SortedRuns(lines.sparkSession, num_buckets, fanout) as seen:
        batch_results = [
            seen.add(
                lines.filter(batch_filter)
                .groupBy("hash")
                .agg(F.max("document").alias("document"))
            )
            for batch_filter in _descending_range_filters(
                col("document"), (lower_bounds or [])[1:]
            )
        ]
    return reduce(DataFrame.union, batch_results)


def _descending_range_filters(column: Column, boundaries: list[int]) -> list[Column]:
    lower_bounds = sorted({NULL_ID_SENTINEL, *boundaries}, reverse=True)
    return [
        column.between(start, end - 1)
        for start, end in zip(lower_bounds, [-NULL_ID_SENTINEL, *lower_bounds])
    ]


def _normalize_lines(text: bytes) -> map:
    return map(bytes.strip, text.lower().split(b"\n"))


def _hash_lines(min_length: int, texts: list[bytes]) -> pa.Array:
    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )

    hashes = [
        [
            xxhash.xxh3_128_digest(key)
            for key in dict.fromkeys(_normalize_lines(text))
            if meets_min_length(key)
        ]
        for text in texts
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _drop_lines(texts: list[bytes], unwanted: pa.Array) -> pa.Array:
    results = []
    for text, hashes in zip(texts, unwanted.to_pylist()):
        kept_lines = lines = text.split(b"\n")
        if hashes := set(hashes or ()):
            kept_lines = [
                line
                for line, key in zip(lines, _normalize_lines(text))
                if xxhash.xxh3_128_digest(key) not in hashes
            ]
        results.append(
            (len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines))
        )
    return pa.array(
        results,
        pa.struct(
            {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.binary()}
        ),
    )
