"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shelfshare.llm.arrays import to_list_array
from shelfshare.llm.components import connected_components
from shelfshare.llm.corpus import Corpus
from shelfshare.llm.frames import make_text_udf, unique_column_name
from shelfshare.llm.partenum import PartEnum, rarest_groups
from shelfshare.llm.shared_keys import KeyOccurrences, create_exchange, find_shared_keys
from shelfshare.llm.verification import count_links, find_verified_links
from shelfshare.llm.words import build_shingle_sets
from shelfshare.operators.joins import join_lookup
from shelfshare.workspace import store


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter
    document forms a single shingle. Two documents are linked if the Jaccard similarity of their shingle sets
    is at least ``threshold``. There are no false negatives. Shingles are compared as 64-bit hashes.

    Null texts and texts without words are never linked, even to each other. Rows that share a
    ``doc_id`` are each compared by their own text. Rows with a null ``doc_id`` are linked as usual, and
    ``component_id`` is null only if every id in the component is null.
    """
    count_shingles = make_text_udf(
        lambda texts: pa.array(build_shingle_sets(texts, shingle_words)[1]), "bigint"
    )
    corpus = Corpus(docs.withColumn("n_shingles", count_shingles("text")))
    result_col = unique_column_name(docs, "found")
    annotated = corpus.annotate(
        _find_component_representatives(corpus, threshold, shingle_words), result_col
    )
    return annotated.withColumn(
        "component_id", coalesce(col(result_col)["first"]["doc_id"], "doc_id")
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component found by ``group_near_duplicates``.

    Documents without words are kept. Rows with the same ``doc_id`` and text are deduplicated.
    """
    corpus = Corpus(docs)
    return corpus.without(
        _find_component_representatives(corpus, threshold, shingle_words).filter(
            "row_key != first"
        )
    )


def count_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_links``, the number of other rows that ``group_near_duplicates`` links directly to each row.

    Exact duplicates and repeated rows count regardless of ``doc_id``. Null texts and texts without words get 0.

    Exact duplicates add no comparisons and pairs are never materialized, but near duplicates are compared
    pairwise. Unlike grouping, the runtime is therefore quadratic in the largest cluster of distinct texts.
    """
    exact_threshold = _validate_threshold(threshold, shingle_words)
    corpus = Corpus(docs)
    copy_counts = corpus.catalogue.filter("representative").select("text_id", "copies")
    text_link_counts = count_links(
        _candidates(corpus, PartEnum(exact_threshold), shingle_words),
        copy_counts,
        exact_threshold,
    )
    row_link_counts = join_lookup(
        corpus.catalogue, text_link_counts, ["text_id"], "left"
    ).selectExpr(
        "row_key", "if(has_words, copies - 1, 0) + coalesce(n_links, 0) AS n_links"
    )
    result_col = unique_column_name(docs, "found")
    return (
        corpus.annotate(row_link_counts, result_col)
        .withColumn("n_links", col(result_col)["n_links"])
        .drop(result_col)
    )


def _validate_threshold(threshold: float, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _find_component_representatives(
    corpus: Corpus, threshold: float, shingle_words: int
) -> DataFrame:
    """Map the ``row_key`` of each document with words to ``first``, the key of its component's representative."""
    exact_threshold = _validate_threshold(threshold, shingle_words)
    roots = connected_components(
        find_verified_links(
            _candidates(corpus, PartEnum(exact_threshold), shingle_words),
            exact_threshold,
        )
    )
    members = join_lookup(
        corpus.catalogue.filter("has_words"),
        roots.toDF("text_id", "root"),
        ["text_id"],
        "left",
    )
    members = members.select("row_key", coalesce("root", "text_id").alias("root"))
    nulls_last_key = struct(col("row_key.doc_id").isNull(), "row_key")
    representatives = members.groupBy("root").agg(
        F.min(nulls_last_key)["row_key"].alias("first")
    )
    return join_lookup(members, representatives, ["root"]).drop("root")


def _candidates(corpus: Corpus, scheme: PartEnum, shingle_words: int) -> DataFrame:
    """Return the candidate texts that pass signature filtering, with their shingles and groups."""

    def compute_signatures(batch: pa.RecordBatch) -> KeyOccurrences:
        return scheme.sign(
            batch["text_id"].to_numpy(),
            *build_shingle_sets(batch["text"].to_pylist(), shingle_words),
        )

    schema = "text_id bigint, weight bigint, groups array<bigint>"
    groups = find_shared_keys(
        corpus.texts(),
        create_exchange(corpus),
        compute_signatures,
        rarest_groups,
        schema,
        with_groups=True,
    )
    shingles_udf = make_text_udf(
        lambda texts: to_list_array(*build_shingle_sets(texts, shingle_words)),
        "array<bigint>",
    )
    return store(
        corpus.texts(groups).withColumn("shingles", shingles_udf("text")).drop("text")
    )
