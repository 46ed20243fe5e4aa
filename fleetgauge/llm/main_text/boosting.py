"""Gradient-boosted trees for a yes-or-no label, as plain arrays that a task can evaluate."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_ROWS_PER_TREE = 6_000
_LEARNING_RATE = 0.4
_L2_PENALTY = 2.0


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. Node ``i`` has the children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """For ``values`` with one row per feature and one column per case."""
        cases = values.shape[1]
        width = self.leaves.shape[1]
        flat = values.ravel()
        case = np.arange(cases)
        total = np.zeros(cases)
        for starts, thresholds, leaves in zip(
            self.features * cases, self.thresholds, self.leaves
        ):
            node = np.ones(cases, np.int64)
            for _ in range(width.bit_length() - 1):
                node += node + (flat[starts[node] + case] > thresholds[node])
            total += leaves[node - width]
        return total


def fit_trees(
    values: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 6
) -> TreeEnsemble:
    """Newton boosting of the logistic loss on binned features. Equal input gives equal trees.

    Each tree looks at a weighted draw of the cases, which favours those that are still wrong.
    """
    cuts = np.array([_compute_bin_edges(feature) for feature in values])
    bins = np.array([np.searchsorted(*pair) for pair in zip(cuts, values)], np.uint8)
    random = np.random.default_rng(0)
    log_odds, grown = np.zeros(len(labels)), []
    for _ in range(trees):
        belief = 1 / (1 + np.exp(-log_odds))
        slope = belief - labels
        curve = belief * (1 - belief)
        interest = np.abs(slope) + np.abs(slope).mean()
        chance = np.minimum(_ROWS_PER_TREE * interest / interest.sum(), 1)
        drawn = random.random(len(labels)) < chance
        tree = _grow_tree(
            bins[:, drawn],
            cuts,
            (slope / chance)[drawn],
            (curve / chance)[drawn],
            depth,
        )
        log_odds += tree.log_odds(values)
        grown.append(tree)
    return TreeEnsemble(*map(np.concatenate, zip(*grown)))


def _compute_bin_edges(feature: np.ndarray) -> np.ndarray:
    """The upper ends of a feature's bins; the last is infinite."""
    distinct = np.unique(feature)
    if len(distinct) >= _NUM_BINS:
        raised = feature[feature > distinct[0]]
        distinct = np.append(
            distinct[0], np.quantile(raised, np.linspace(0, 1, _NUM_BINS)[1:-1])
        )
    return np.pad(
        distinct, (0, _NUM_BINS - len(distinct)), constant_values=np.inf
    ).astype(np.float32)


def _grow_tree(
    bins: np.ndarray, cuts: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int
) -> TreeEnsemble:
    features, borders = np.zeros((2, 2**depth), np.int64)
    node = np.zeros(len(slope), np.int64)
    for level in (2**step for step in range(depth)):
        cells = node * _NUM_BINS + bins
        left_slope, left_curve = (
            np.array([np.bincount(row, amount, level * _NUM_BINS) for row in cells])
            .reshape(len(bins), level, _NUM_BINS)
            .cumsum(2)
            for amount in (slope, curve)
        )
        right_slope, right_curve = (
            left[:, :, -1:] - left for left in (left_slope, left_curve)
        )
        gain = left_slope**2 / (left_curve + _L2_PENALTY) + right_slope**2 / (
            right_curve + _L2_PENALTY
        )
        feature, border = np.divmod(
            gain.transpose(1, 0, 2).reshape(level, -1).argmax(1), _NUM_BINS
        )
        features[level : 2 * level], borders[level : 2 * level] = feature, border
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > border[node])
    step = -np.bincount(node, slope, 2**depth) / (
        np.bincount(node, curve, 2**depth) + _L2_PENALTY
    )
    return TreeEnsemble(
        features[None], cuts[features, borders][None], _LEARNING_RATE * step[None]
    )
