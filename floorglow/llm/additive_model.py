"""A generalised additive model with pairwise interactions for binary classification.

Follows Lou, Caruana, Gehrke and Hooker, *Accurate Intelligible Models with Pairwise Interactions* (2013). Shallow
trees are boosted cyclically on one binned feature at a time and summed into one lookup table per feature. The
feature pairs that best explain the residuals are then fitted in the same way, as two-dimensional tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks the updates of leaves with little data."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 20
    learning_rate: float = 0.1
    ridge: float = 5.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over the bins of one or two ``features``; ``cuts`` holds each feature's bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. The log-odds of the positive class are the intercept plus one table lookup per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.reshape(-1)[term.cells(samples)]
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model to samples with finite features and 0/1 labels. With no samples, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def build_histograms(
        term: Term, cells: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood per table cell."""
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term], cycles: int, fit_tree) -> None:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                step = (
                    config.learning_rate
                    * fit_tree(
                        build_histograms(term, cells, _sigmoid(log_odds)), config.ridge
                    )[0]
                )
                term.table[...] += step
                log_odds[...] += step.reshape(-1)[cells]

    def init_terms(num_bins: int, order: int) -> list[Term]:
        bin_edges = {
            feature: edges
            for feature, column in enumerate(samples.T)
            if len(edges := _compute_bin_edges(column, num_bins))
        }
        return [
            Term(
                features,
                tuple(bin_edges[f] for f in features),
                np.zeros([len(bin_edges[f]) + 1 for f in features]),
            )
            for features in combinations(bin_edges, order)
        ]

    main_effects = init_terms(config.bins, 1)
    boost(main_effects, config.cycles, _fit_single_feature_tree)
    probs = _sigmoid(log_odds)
    interactions = sorted(
        init_terms(config.pair_bins, 2),
        key=lambda term: -_fit_interaction_tree(
            build_histograms(term, term.cells(samples), probs), config.ridge
        )[1],
    )[: config.pairs]
    boost(interactions, config.pair_cycles, _fit_interaction_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints between observed values. Half are quantile-based and half are equal-width, so
    that rare extreme values get their own bins.
    """
    values = np.unique(column)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.append(
        np.quantile(column, fractions), values[0] + fractions * (values[-1] - values[0])
    )
    upper_indices = np.unique(np.searchsorted(values, candidates, "right"))
    upper_indices = upper_indices[upper_indices < len(values)]
    return (values[upper_indices - 1] + values[upper_indices]) / 2


def _split_gains(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the gain of splitting after each bin on the last axis. The last entry corresponds to no split."""
    left = sums.cumsum(axis=-1)
    return sum(
        side[0] ** 2 / (side[1] + ridge) for side in (left, left[..., -1:] - left)
    )


def _fit_stump(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Fit the best decision stump and return its Newton step for each bin."""
    leaves = np.split(sums, [_split_gains(sums, ridge).argmax() + 1], axis=-1)
    return np.concatenate(
        [
            np.full(leaf.shape[1], leaf[0].sum() / (leaf[1].sum() + ridge))
            for leaf in leaves
        ]
    )


def _fit_single_feature_tree(
    sums: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree on one feature and return its per-bin steps and the gain of the root split."""
    gains = _split_gains(sums, ridge)
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    return (
        np.concatenate([_fit_stump(child, ridge) for child in children if child.size]),
        gains.max(),
    )


def _fit_interaction_tree(sums: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Return the steps and gain of the best tree that splits on one feature, then on the other in each child."""

    def split_rows_first(histograms: np.ndarray) -> tuple[np.ndarray, float]:
        upper = histograms.cumsum(axis=1)
        lower = upper[:, -1:] - upper
        gains = _split_gains(upper, ridge).max(axis=1) + _split_gains(lower, ridge).max(
            axis=1
        )
        best_split = gains.argmax()
        is_upper = np.arange(len(gains))[:, None] <= best_split
        return (
            np.where(
                is_upper,
                _fit_stump(upper[:, best_split], ridge),
                _fit_stump(lower[:, best_split], ridge),
            ),
            gains[best_split],
        )

    (steps, gain), (transposed_steps, transposed_gain) = split_rows_first(
        sums
    ), split_rows_first(sums.transpose(0, 2, 1))
    return (
        (steps, gain)
        if gain >= transposed_gain
        else (transposed_steps.T, transposed_gain)
    )
