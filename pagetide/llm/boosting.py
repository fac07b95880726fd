"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    feature_share: float = 0.5
    l2_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble of complete binary trees, one per row of each array.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. A sample goes right if its feature value exceeds the
    threshold, which is infinite for nodes that do not split.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Each level is vectorized over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.prior
            + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> str:
        """Serialize the forest to JSON that round-trips exactly through :meth:`from_json`."""
        return json.dumps(
            [
                self.prior,
                self.features.tolist(),
                self.thresholds.tolist(),
                self.leaves.tolist(),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> Forest:
        """Deserialize a forest from the output of :meth:`to_json`."""
        prior, *arrays = json.loads(text)
        return cls(prior, *map(np.array, arrays))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimizing logistic loss on ``labels`` in [0, 1]. With no samples, it always predicts 0.5."""
    num_internal_nodes = 2**config.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest

    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    rng = np.random.default_rng(config.seed)
    margins = np.full(len(samples), forest.prior)
    for tree in range(config.trees):
        predictions = _sigmoid(margins)
        grad_hess = (predictions - labels, predictions * (1 - predictions))
        candidates = rng.permutation(len(bin_edges))[
            : max(1, round(config.feature_share * len(bin_edges)))
        ]
        node_ids = np.zeros(len(samples), np.intp)
        for level in range(config.depth):
            best, split_bin = _find_best_splits(
                binned[candidates], node_ids, 2**level, grad_hess, config.l2_penalty
            )
            feature = candidates[best]
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, nodes], forest.thresholds[tree, nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], np.arange(len(samples))] > split_bin[node_ids]
            )
        gradient, hessian = (
            np.bincount(node_ids, weights, num_internal_nodes + 1)
            for weights in grad_hess
        )
        forest.leaves[tree] = (
            -config.learning_rate * gradient / (hessian + config.l2_penalty)
        )
        margins += forest.leaves[tree, node_ids]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: the midpoints between adjacent quantiles, padded with infinity."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature index and the left child's last bin."""
    histogram_indices = node_ids * _NUM_BINS + binned
    gradient, hessian = (
        np.stack(
            [
                np.bincount(idx, weights, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for idx in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for weights in grad_hess
    )
    left_score = gradient**2 / (hessian + l2_penalty)
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + l2_penalty
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
