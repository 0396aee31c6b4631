"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log-odds are a sum of lookup table entries: one table per feature, indexed by the feature's bin, and
one per selected feature pair. The tables are fitted by cyclic gradient boosting, which adds one shallow tree
to each in round-robin order, so that feature order does not determine how effects are attributed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to a leaf's Hessian sum to shrink the values of leaves with few samples.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    rounds: int = 80
    learning_rate: float = 0.1
    depth: int = 2
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 24


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features; ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to samples with 0/1 labels. If either class is missing, it predicts the smoothed base rate."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    bin_edges = [_compute_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [
        _init_term((feature,), bin_edges) for feature in range(len(bin_edges))
    ]
    _boost(
        main_effects,
        lambda histogram: _tree(histogram, config.depth),
        samples,
        labels,
        log_odds,
        config,
    )
    interactions = _select_top_interactions(
        samples, _compute_loss_derivatives(labels, log_odds), config
    )
    _boost(
        interactions,
        lambda histogram: _fit_interaction_tree(histogram)[0],
        samples,
        labels,
        log_odds,
        config,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-50, 50)))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
    )
    lower_idx = (
        np.unique(lower_idx.clip(max=len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _compute_loss_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the logistic loss for each sample."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], table: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians per table cell and stack the two along the first axis."""
    return np.stack(
        [
            np.bincount(cells, derivative, table.size).reshape(table.shape)
            for derivative in derivatives
        ]
    )


def _boost(
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_per_term = [term.cells(samples) for term in terms]
    for _ in range(config.rounds):
        for term, cells in zip(terms, cells_per_term):
            step = config.learning_rate * fit_tree(
                _build_histogram(
                    cells, _compute_loss_derivatives(labels, log_odds), term.table
                )
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    bins = histogram.shape[1]
    if depth == 0 or bins == 1:
        return np.repeat(_leaf_value(total), bins)
    left = histogram.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left) + _gain(total - left)) + 1
    return np.concatenate(
        [_tree(histogram[:, :split], depth - 1), _tree(histogram[:, split:], depth - 1)]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features. Return the leaf value per cell and the gain."""
    both_low = histogram.cumsum(axis=1).cumsum(axis=2)
    first_low = both_low[:, :, -1:] - both_low
    second_low = both_low[:, -1:, :] - both_low
    neither_low = both_low[:, -1:, -1:] - both_low - first_low - second_low
    quadrant_sums = np.stack([both_low, first_low, second_low, neither_low], axis=1)
    gains = _gain(quadrant_sums).sum(axis=0)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    quadrant_idx = 2 * (np.arange(gains.shape[0]) > row)[:, None] + (
        np.arange(gains.shape[1]) > column
    )
    return (
        _leaf_value(quadrant_sums[:, :, row, column])[quadrant_idx],
        gains[row, column],
    )


def _select_top_interactions(
    samples: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> list[Term]:
    """Select the feature pairs whose quadrant splits have the highest gain on the main-effect residuals."""
    bin_edges = [_compute_bin_edges(column, config.pair_bins) for column in samples.T]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)
    ]

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _fit_interaction_tree(_build_histogram(cells, derivatives, term.table))[
            1
        ]

    candidates = [
        _init_term(features, bin_edges)
        for features in combinations(range(len(bin_edges)), 2)
    ]
    return sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]
