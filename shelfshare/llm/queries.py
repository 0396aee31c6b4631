"""Corpus audit queries. Each takes a Spark session and a data directory and returns one compact row per finding.

When an operator returns text or token ids, the audit reports their SHA-256 instead, so two runs can be
compared without transferring the corpus.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    translate,
    when,
)

from shelfshare.llm.additive_model import AdditiveModel
from shelfshare.llm.bpe import BytePairCodec, read_ranks
from shelfshare.llm.decontamination import find_contamination
from shelfshare.llm.frames import text_bytes, with_struct_fields
from shelfshare.llm.infilling import fill_in_middle, restore_text
from shelfshare.llm.jaccard import group_near_duplicates
from shelfshare.llm.licenses import scan_licenses
from shelfshare.llm.lines import remove_common_lines
from shelfshare.llm.manifest import Manifest
from shelfshare.llm.quality import score_quality, train_quality_model
from shelfshare.llm.search import quantize, top_inner_products
from shelfshare.llm.sharding import assign_shards
from shelfshare.llm.substrings import remove_repeats
from shelfshare.llm.url_rules import site_rule
from shelfshare.llm.urls import classify_urls
from shelfshare.llm.warc import read_archives, resolve_revisits, write_archives
from shelfshare.sources.inputs import Schema, read_input
from shelfshare.workspace import create_temp_dir

TABLE_SCHEMAS: dict[str, Schema] = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string"},
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SITE_RULES = (
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of at least 35 words and report the words removed per document."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), window=35, keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 75% Jaccard similarity threshold on five-word shingles."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle documents into shards balanced by row count and report each one's position, size and checksum.

    A record is an eight-byte id followed by the text. Changing the shard count produces an unrelated
    shuffle, so ``grown_shard`` is null.
    """
    metrics = {
        "size": length(text_bytes()).cast("bigint") + 8,
        "text_crc32": crc32(text_bytes()),
    }
    records = read_table(spark, data_dir, "documents").withColumns(metrics).drop("text")
    sharded = assign_shards(records, shards, identity=records.columns)
    return sharded.selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def top_k_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours of every twentieth vector by inner product, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 64)
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. The third marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_on_training_split(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences mentioned in each document and how restrictive they are."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents")).drop("text")
    return licenses.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting checksums of the tokens and the decoded bytes."""
    codec = load_multilingual_codec(tokenizer_dir)
    return with_struct_fields(
        read_table(spark, data_dir, "documents"), codec.checksums(codec.encode("text"))
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents covering at least half of a benchmark item, with the match count and highest-coverage item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = get("leaks", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the last one, and report the lines dropped per document."""
    deduplicated = remove_common_lines(
        read_table(spark, data_dir, "documents"), min_length=20, min_documents=3
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using its site rules, falling back to URL blocklist patterns."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus's Merkle manifest and verify each document against it, with simulated tampering.

    A fifth of the documents have A-Z lowercased before verification. Any that change as a result fail.
    """
    docs = read_table(
        spark, data_dir, "documents", source="string", lang="string", n_chars="bigint"
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = docs.withColumn(
        "text", when(_id_checksum() % 5 == 0, lowercased).otherwise(col("text"))
    )
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    results = (
        Manifest.build(docs, arity=16)
        .verify(tampered)
        .withColumn("proof_sha256", sha2(siblings, 256))
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through payload-deduplicated WARC files. Gaps go to a sibling ``quarantine`` directory."""
    temp_dir = create_temp_dir(spark, "web-archives")
    write_archives(
        read_table(spark, data_dir, "pages", html="string"),
        f"{temp_dir}/archives",
        min_revisit_bytes=0,
    )
    read_result = read_archives(spark, f"{temp_dir}/archives")
    read_result.gaps.write.parquet(f"{temp_dir}/quarantine")
    pages = resolve_revisits(read_result.records)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle example, and hash both the example and the restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, **extra_columns: str
) -> DataFrame:
    """Read a table using its schema in ``TABLE_SCHEMAS``, plus any ``extra_columns`` given as ``column=type``."""
    return read_input(
        spark, f"{data_dir}/{name}.parquet", {**TABLE_SCHEMAS[name], **extra_columns}
    )


def fit_on_training_split(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out evaluation split."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the codec from ``VOCABULARY_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            f"name the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR to it"
        )
    return BytePairCodec(read_ranks(Path(vocabulary_dir) / VOCABULARY_FILE))


def _is_held_out() -> Column:
    return (_id_checksum() % 3).eqNullSafe(1)


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))
