"""A supervised document quality classifier that uses only text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfshare.llm.additive_model import AdditiveModel, BoostingConfig, fit
from shelfshare.llm.arrays import from_list_array, to_list_array
from shelfshare.llm.frames import make_text_udf
from shelfshare.llm.text_features import extract_text_features

FEATURES = tuple(extract_text_features([]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on ``FEATURES`` using ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    Samples at most ``max_rows`` labelled documents by id hash. Features are extracted on the executors,
    so no text is collected to the driver. Labels that are null, are neither 0 nor 1, or have no matching
    document are ignored. Duplicate rows count once, and a document with both labels counts towards both
    classes. If there are no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "quality")
        .limit(max_rows)
    )
    features_udf = make_text_udf(_build_feature_lists, "array<double>")
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = sample.select(
        "doc_id", "quality", features_udf("text").alias("features")
    ).distinct()
    table = sample.orderBy(id_hash, "quality", "features").limit(max_rows).toArrow()
    return fit(
        from_list_array(table["features"])[0].reshape(-1, len(FEATURES)),
        table["quality"].to_numpy(),
        boosting_config,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full text, so identical texts score the same. Null text is treated as empty.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _build_feature_lists(texts: list[bytes]) -> pa.Array:
    return to_list_array(
        _build_feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
    )
