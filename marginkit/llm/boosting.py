"""Gradient-boosted trees with monotonic constraints, stored as flat arrays of nodes."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
# Added to a node's Hessian sum to shrink the values of nodes with few samples.
_L2_PENALTY = 1.0
# A split must lower the loss by more than chance alone typically would.
_MIN_SPLIT_GAIN = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node i has children 2i+1 and 2i+2.

    A sample goes right if its value of `features[tree, node]` exceeds `thresholds[tree, node]`.
    Unsplit nodes have an infinite threshold. `values` holds each leaf's log-odds contribution.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 with a vectorised, level-by-level tree traversal."""
        trees = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), int)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return logistic(
            self.bias + self.values[trees, nodes - num_internal].sum(axis=1)
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit the log odds of label 1 by Newton boosting on binned features.

    Args:
        constraints: Monotonic constraint per feature: 1 non-decreasing, -1 non-increasing, 0 none.
    """
    quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
    bin_edges = np.quantile(
        samples if len(samples) else np.zeros((1, len(constraints))), quantiles, axis=0
    ).T
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds, trees = np.full(len(samples), bias), []
    for _ in range(num_trees):
        predictions = logistic(log_odds)
        residuals = labels - predictions
        hessians = predictions * (1 - predictions)
        features, splits, values, leaves = _grow_tree(
            bins, residuals, hessians, constraints, depth
        )
        log_odds += learning_rate * values[leaves]
        thresholds = np.column_stack([bin_edges, np.full(len(bin_edges), np.inf)])[
            features, splits
        ]
        trees.append((features, thresholds, learning_rate * values))
    return Forest(bias, *map(np.array, zip(*trees)))


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features, split bins, leaf values and each sample's leaf.

    A split bin is the last bin that goes left. After a split on a constrained feature, the mean of
    the two child values bounds both subtrees, so deeper splits cannot violate monotonicity.
    """
    num_internal = 2**depth - 1
    features = np.zeros(num_internal, int)
    splits = np.full(num_internal, _NUM_BINS - 1)
    values = np.full(
        2 * num_internal + 1, residuals.sum() / (hessians.sum() + _L2_PENALTY)
    )
    bounds = np.tile([-np.inf, np.inf], (len(values), 1))
    nodes = np.zeros(len(bins), int)
    for node in range(num_internal):
        node_rows, children = np.flatnonzero(nodes == node), [
            2 * node + 1,
            2 * node + 2,
        ]
        residual_sums, hessian_sums = (
            _split_weight_sums(bins[node_rows], weights[node_rows])
            for weights in (residuals, hessians)
        )
        child_values = np.clip(
            residual_sums / (hessian_sums + _L2_PENALTY), *bounds[node]
        )
        parent_gain = _gain(
            residual_sums.sum(axis=0), hessian_sums.sum(axis=0), values[node]
        )
        gains = (
            _gain(residual_sums, hessian_sums, child_values).sum(axis=0) - parent_gain
        )
        gains[constraints[:, None] * (child_values[1] - child_values[0]) < 0] = 0
        feature, split = np.unravel_index(gains.argmax(), gains.shape)

        values[children], bounds[children] = values[node], bounds[node]
        if gains[feature, split] > _MIN_SPLIT_GAIN:
            features[node], splits[node] = feature, split
            values[children] = child_values[:, feature, split]
            if constraints[feature]:
                lower, higher = children[:: constraints[feature]]
                bounds[lower, 1] = bounds[higher, 0] = values[children].mean()
        nodes[node_rows] = children[0] + (
            bins[node_rows, features[node]] > splits[node]
        )
    return features, splits, values[num_internal:], nodes - num_internal


def _split_weight_sums(bins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights left and right of each candidate split, indexed by side, feature and bin."""
    left = np.array(
        [np.bincount(column, weights, _NUM_BINS) for column in bins.T]
    ).cumsum(axis=1)
    return np.stack([left, left[:, -1:] - left])


def _gain(
    residual_sum: np.ndarray, hessian_sum: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Return the second-order approximation of the loss reduction for a node with this value."""
    return value * (residual_sum - value * (hessian_sum + _L2_PENALTY) / 2)
