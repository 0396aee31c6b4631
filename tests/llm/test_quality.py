from __future__ import annotations

import math
import zlib
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfshare.llm.additive_model import BoostingConfig, fit
from shelfshare.llm.quality import score_quality, train_quality_model
from shelfshare.llm.queries import quality_scores
from shelfshare.llm.text_features import extract_text_features
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    generate_words,
    text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, medium_chain):
    scored_df = quality_scores(spark, medium_chain).join(
        spark.read.parquet(f"{medium_chain}/labels.parquet"), "doc_id"
    )
    recall_df = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
    )
    assert [recall > 0.95 for _, recall in collect_sorted_rows(recall_df)] == [
        True,
        True,
    ]


def test_held_out_labels_have_no_effect(spark, small_chain, tmp_path):
    labels = collect_sorted_rows(
        spark.read.parquet(f"{small_chain}/labels.parquet"), "doc_id", "quality"
    )
    held_out_ids = {
        doc_id for doc_id in range(10_000) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in labels
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{small_chain}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_rows = collect_sorted_rows(quality_scores(spark, str(tmp_path)))
    assert scored_rows == collect_sorted_rows(quality_scores(spark, small_chain))
    assert all(
        is_held_out == (doc_id in held_out_ids)
        for doc_id, is_held_out, _, _ in scored_rows
    )


def test_pairwise_interactions_learn_xor_but_main_effects_do_not():
    rows = np.random.default_rng(0).random((4000, 4))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.5)).astype(int)
    pairwise_model, main_effects_model = (
        fit(rows[:3000], labels[:3000], BoostingConfig(pairs=pairs, bins=8))
        for pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        (pairwise_model.probabilities(rows[3000:]) >= 0.5) == labels[3000:]
    ).mean() > 0.95
    assert (
        (main_effects_model.probabilities(rows[3000:]) >= 0.5) == labels[3000:]
    ).mean() < 0.6


def reference_boosting(train_rows, labels, test_rows, config):
    """Fit and apply boosted trees row by row, using exhaustive split search without binning or lookup tables."""
    all_rows = [*train_rows, *test_rows]
    train_indices = range(len(train_rows))
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        all_rows
    )
    thresholds = [
        [(a + b) / 2 for a, b in pairwise(sorted(set(column)))]
        for column in zip(*train_rows)
    ]

    def fit_leaf(indices):
        predictions = [
            (labels[n], 1 / (1 + math.exp(-log_odds[n])))
            for n in indices
            if n in train_indices
        ]
        residual = sum(label - prob for label, prob in predictions)
        return (
            residual / (sum(prob * (1 - prob) for _, prob in predictions) + 1),
            residual,
        )

    def compute_gain(leaves):
        return sum(math.prod(fit_leaf(indices)) for indices in leaves)

    def split_node(indices, feature, threshold):
        return [
            [n for n in indices if (all_rows[n][feature] > threshold) == side]
            for side in (False, True)
        ]

    def grow_tree(indices, feature, candidates, depth):
        if not depth or not candidates:
            return [indices]
        best = max(
            range(len(candidates)),
            key=lambda i: compute_gain(split_node(indices, feature, candidates[i])),
        )
        left, right = split_node(indices, feature, candidates[best])
        return grow_tree(left, feature, candidates[:best], depth - 1) + grow_tree(
            right, feature, candidates[best + 1 :], depth - 1
        )

    def find_best_quadrants(pair):
        threshold_pairs = product(
            *([*thresholds[feature], math.inf] for feature in pair)
        )
        splits = (
            (split_node(range(len(all_rows)), pair[0], first), second)
            for first, second in threshold_pairs
        )
        return max(
            (
                [
                    leaf
                    for node in nodes
                    for leaf in split_node(node, pair[1], threshold)
                ]
                for nodes, threshold in splits
            ),
            key=compute_gain,
        )

    def update_log_odds(leaves):
        for indices, (value, _) in [(indices, fit_leaf(indices)) for indices in leaves]:
            for n in indices:
                log_odds[n] += config.learning_rate * value

    for feature in list(range(len(thresholds))) * config.rounds:
        update_log_odds(
            grow_tree(range(len(all_rows)), feature, thresholds[feature], config.depth)
        )
    pairs = sorted(
        combinations(range(len(thresholds)), 2),
        key=lambda pair: -compute_gain(find_best_quadrants(pair)),
    )
    for pair in pairs[: config.pairs] * config.rounds:
        update_log_odds(find_best_quadrants(pair))
    return [1 / (1 + math.exp(-value)) for value in log_odds]


def test_lookup_table_predictions_match_reference_boosting():
    rng = np.random.default_rng(1)
    config = BoostingConfig(rounds=5, learning_rate=0.3, pairs=2)
    train_rows = rng.integers(0, 5, (200, 3)).astype(float)
    test_rows = rng.uniform(-1, 6, (50, 3))
    labels = (
        rng.random(200)
        < 0.1 * train_rows[:, 0]
        + 0.5 * ((train_rows[:, 1] > 1) ^ (train_rows[:, 2] > 2))
    ).astype(int)
    expected = reference_boosting(
        train_rows.tolist(), labels.tolist(), test_rows.tolist(), config
    )
    assert fit(train_rows, labels, config).probabilities(
        np.vstack([train_rows, test_rows])
    ) == pytest.approx(expected)


def test_text_features_match_hand_computed_values():
    features = {
        name: values[1]
        for name, values in extract_text_features(
            [b"", b"Go go go!\nGo go go!\n# 12 12"]
        ).items()
    }
    expected = {
        "words": 9,
        "doubled_words": 1 / 9,
        "repeated_words": 4 / 9,
        "repeated_trigrams": 1 / 7,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "digits": 4 / 27,
        "symbols": 1 / 27,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_documents_and_labels(spark):
    # Synthetic spam: a single repeated word.
    train_rows = [
        (1000 + n, text(generate_words(n, 40)) if n % 2 else f"BUY{n}!! " * 40)
        for n in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in train_rows]
    labels += [(None, 1), (1, None), (2, 7), (9999, 0), (100, 1), (100, 1)]
    docs_df = create_documents_df(spark, edge_case_documents() + train_rows)
    scored_rows = score_quality(
        docs_df,
        train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    ).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored_rows
        if row.doc_id in range(1000, 1060)
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize(
    ("labelled", "max_rows", "score"), [(0, 10, 0.5), (8, 10, 0.9), (8, 3, 0.8)]
)
def test_single_class_or_no_labels_predicts_smoothed_prior_of_capped_sample(
    spark, labelled, max_rows, score
):
    docs_df = create_documents_df(
        spark, [(n, text(generate_words(n, 5))) for n in range(8)]
    )
    model = train_quality_model(
        docs_df,
        spark.createDataFrame([(n, 1) for n in range(labelled)], LABELS_SCHEMA),
        max_rows,
    )
    assert (
        collect_sorted_rows(score_quality(docs_df, model), "score", "predicted")
        == [(pytest.approx(score), 1)] * 8
    )
