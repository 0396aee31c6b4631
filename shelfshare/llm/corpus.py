"""A view of a document table deduplicated by text, so that exact duplicates are processed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shelfshare.functions.text import column_named
from shelfshare.llm.frames import text_bytes, unique_column_name
from shelfshare.operators.joins import join_lookup
from shelfshare.workspace import store


class Corpus:
    """Assigns an id to each distinct text in ``docs`` and joins results back to the original rows.

    ``catalogue`` is a materialized metadata table that excludes the text. It has one row per distinct document:
    its ``row_key`` (``doc_id`` and a hash of the text), ``text_id``, ``has_words``, the number of ``copies``
    of that text and whether the document is their ``representative``. Null text is treated as empty.

    Texts are always joined on ``row_key``. This avoids skew by spreading duplicates across tasks, and lets
    the steps of one query reuse a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame) -> None:
        # Stored fields are nullable. Cast up front: an implicit cast in the join would hide its
        # partitioning from later steps.
        stored_type = (
            f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>"
        )
        row_key = struct("doc_id", xxhash64("text")).cast(stored_type)
        self._columns = docs.columns
        self._key = unique_column_name(docs, "row_key")
        self._keyed = docs.withColumn(self._key, row_key).drop("doc_id")

        metadata = {
            "digest": unhex(sha2(text_bytes(), 256)),
            "size": length(text_bytes()),
            "has_words": text_bytes().cast("string").rlike(r"\S"),
        }
        rows = store(
            docs.select(
                row_key.alias("row_key"),
                *(expr.alias(name) for name, expr in metadata.items()),
            )
        )
        texts = rows.groupBy(*metadata).agg(
            F.min("row_key").alias("first"), count("*").alias("copies")
        )
        # The generated ids depend on row order, so materialize them before anything reads them.
        texts = store(texts.withColumn("text_id", monotonically_increasing_id()))
        self.distinct_bytes: int = texts.agg(F.sum("size")).first()[0] or 0
        joined = join_lookup(
            rows.select("row_key", "digest").distinct(), texts, ["digest"]
        )
        self.catalogue = store(
            joined.selectExpr(
                "row_key",
                "text_id",
                "has_words",
                "copies",
                "row_key = first AS representative",
            )
        )

    def texts(self, results: DataFrame | None = None) -> DataFrame:
        """Return ``text_id`` and binary ``text`` for each distinct text, inner-joined with ``results`` if given."""
        selected = self.catalogue.filter("representative").select("row_key", "text_id")
        if results is not None:
            selected = selected.join(results, "text_id")
        joined = self._keyed.select("text", self._key).join(
            selected.withColumnRenamed("row_key", self._key), self._key
        )
        return self._once(joined).drop(self._key).withColumn("text", text_bytes())

    def annotate(self, results: DataFrame, name: str) -> DataFrame:
        """Left-join ``results`` to the documents on ``row_key``, nesting its columns in the struct ``name``."""
        nested = results.select(
            col("row_key").alias(self._key),
            struct(*results.drop("row_key")).alias(name),
        )
        return self._restore(self._keyed.join(nested, self._key, "left"), name)

    def without(self, row_keys: DataFrame) -> DataFrame:
        """Return the documents whose ``row_key`` is not in ``row_keys``, deduplicated by that key."""
        excluded_keys = row_keys.select(col("row_key").alias(self._key))
        return self._restore(
            self._once(self._keyed.join(excluded_keys, self._key, "left_anti"))
        )

    def _once(self, df: DataFrame) -> DataFrame:
        row_number_col = unique_column_name(df, "copy")
        numbered = df.withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(self._key).orderBy(lit(0))),
        )
        return numbered.filter(col(row_number_col) == 1).drop(row_number_col)

    def _restore(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        df = df.withColumn("doc_id", col(self._key)["doc_id"])
        return df.select(*map(column_named, self._columns), *extra_cols)
