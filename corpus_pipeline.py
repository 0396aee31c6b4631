"""A five-stage pipeline that turns raw documents into training tokens. Each stage consumes the previous output.

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, so stages can be run, inspected and rerun independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelfshare.llm.bpe import tokenize
from shelfshare.llm.decontamination import find_contamination
from shelfshare.llm.jaccard import drop_near_duplicates
from shelfshare.llm.lines import remove_common_lines
from shelfshare.llm.quality import score_quality
from shelfshare.llm.queries import (
    load_multilingual_codec,
    fit_on_training_split,
    read_table,
)
from shelfshare.workspace import store_and_clean_up


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, and duplicate rows get the same result. Without labels, all documents are kept.
    Text is never truncated, and empty input produces empty output.
    """
    scored_df = score_quality(
        _with_original_row(docs), fit_on_training_split(docs, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("original.*")


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents from all but the last one, and update ``n_chars``.

    All rows are kept, even if every line is removed. Rows with no removed lines are unchanged, including null text.
    Duplicate rows count as one document, text is never truncated, and empty input produces empty output.
    """
    deduplicated_df = remove_common_lines(_with_original_row(docs))
    updated_row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("original"))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Texts that are null or have no words never match other documents and are kept. Duplicate rows are kept once.
    Text is never truncated, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain at least half of a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result. An empty benchmark keeps all documents.
    Text is never truncated, and empty input produces empty output.
    """
    flagged_df = find_contamination(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether decoding restores the text).

    All rows are kept. Null or empty text has no tokens. Existing columns with these three names are overwritten.
    Text is never truncated, duplicate rows get the same tokens, and empty input produces empty output.
    """
    return tokenize(docs, load_multilingual_codec()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the tokenized documents that pass all stages.

    Each stage's output is written to the shared directory and deleted once the next stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return spark.read.parquet(f"{sf_dir}/documents.parquet")
        _, stage = STAGES[num_stages - 1]
        return store_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original``, so result columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
