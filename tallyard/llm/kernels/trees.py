"""Histogram-based decision tree ensembles, stored as arrays and scored in NumPy or Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128


@dataclass(frozen=True)
class Ensemble:
    """Complete binary trees, one per array row, whose leaf values are summed into a score.

    Node ``i`` sends an example to node ``2i + 2`` if the value of its ``feature`` exceeds its
    ``threshold``, and otherwise to ``2i + 1``. A node that does not split has an infinite
    threshold. If ``logistic``, the sum is the score's log-odds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float
    logistic: bool

    def score(self, examples: np.ndarray) -> np.ndarray:
        """Score all examples by traversing all trees at once, one level per step."""
        trees = np.arange(len(self.leaf))
        rows = np.arange(len(examples))[:, None]
        node = np.zeros((len(examples), len(trees)), np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            goes_right = (
                examples[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + goes_right
        total = self.bias + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return _sigmoid(total) if self.logistic else total.clip(0, 1)

    def to_sql(self, feature_cols: Sequence[str]) -> str:
        """Return a Spark SQL expression that computes :meth:`score` from ``feature_cols``."""
        n_splits = self.feature.shape[1]

        def render_node(tree: int, node: int) -> str:
            if node >= n_splits:
                return f"{float(self.leaf[tree, node - n_splits])!r}D"
            threshold = float(self.threshold[tree, node])
            left = render_node(tree, 2 * node + 1)
            if threshold == np.inf:
                return left
            name = feature_cols[self.feature[tree, node]]
            return f"if(`{name}` > {threshold!r}D, {render_node(tree, 2 * node + 2)}, {left})"

        # Aggregate over an array so codegen doesn't put all trees in a method too large to compile.
        trees = ", ".join(render_node(tree, 0) for tree in range(len(self.leaf)))
        total = (
            f"aggregate(array({trees}), {self.bias!r}D, (_sum, _leaf) -> _sum + _leaf)"
        )
        return (
            f"1 / (1 + exp(-{total}))"
            if self.logistic
            else f"least(greatest({total}, 0D), 1D)"
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway between two observed values."""
    distinct = np.unique(values)
    edge_idx = np.arange(len(distinct))
    if len(distinct) > _NUM_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        edge_idx = np.unique(np.searchsorted(distinct, quantiles))
    edge_idx = edge_idx[edge_idx < len(distinct) - 1]
    edges = (distinct[edge_idx] + distinct[edge_idx + 1]) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


class _TreeGrower:
    """Grows trees level by level on examples whose features are binned once."""

    def __init__(self, examples: np.ndarray, depth: int):
        self._depth = depth
        self._width = examples.shape[1]
        self._edges = np.stack([_bin_edges(values) for values in examples.T])
        self._bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, examples.T)]
        )

    def _sums_up_to_each_bin(
        self, node: np.ndarray, n_nodes: int, values: np.ndarray
    ) -> np.ndarray:
        """Return cumulative histograms of ``values``, indexed by node, feature and bin."""
        base = node * _NUM_BINS
        sums = [
            np.bincount(base + bins, values, n_nodes * _NUM_BINS) for bins in self._bins
        ]
        return (
            np.reshape(sums, (self._width, n_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def grow(
        self,
        residual: np.ndarray,
        weight: np.ndarray,
        l2_reg: float,
        feature_mask: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Fit one tree by weighted least squares.

        Leaf values are ``sum(residual) / (sum(weight) + l2_reg)``. ``feature_mask`` selects the
        features each node may split on. Returns the tree's split features, thresholds and leaf
        values, and the leaf index of each example.
        """
        node, rows = np.zeros(len(residual), np.int64), np.arange(len(residual))
        features, thresholds = [], []
        for n_nodes in (2**level for level in range(self._depth)):
            left_residual, left_weight = (
                self._sums_up_to_each_bin(node, n_nodes, v) for v in (residual, weight)
            )
            total_residual = left_residual[..., -1:]
            total_weight = left_weight[..., -1:]
            gain = (
                left_residual**2 / (left_weight + l2_reg)
                + (total_residual - left_residual) ** 2
                / (total_weight - left_weight + l2_reg)
                - total_residual**2 / (total_weight + l2_reg)
            )
            if feature_mask is not None:
                gain *= feature_mask[n_nodes - 1 : 2 * n_nodes - 1, :, None]
            gain = gain.reshape(n_nodes, -1)
            best_split = np.where(
                gain.max(axis=1) > 1e-6, gain.argmax(axis=1), _NUM_BINS - 1
            )
            feature, split_bin = np.divmod(best_split, _NUM_BINS)
            features.append(feature)
            thresholds.append(self._edges[feature, split_bin])
            node = 2 * node + (self._bins[feature[node], rows] > split_bin[node])
        n_leaves = 2**self._depth
        leaf = np.bincount(node, residual, n_leaves) / (
            np.bincount(node, weight, n_leaves) + l2_reg
        )
        return np.concatenate(features), np.concatenate(thresholds), leaf, node


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Ensemble:
    """Fit gradient-boosted trees to the logistic loss using Newton steps.

    With no training examples, the model predicts 0.5.
    """
    grower = _TreeGrower(examples, depth)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    fitted_trees = []
    for _ in range(trees):
        score = _sigmoid(log_odds)
        feature, threshold, leaf, leaf_idx = grower.grow(
            labels - score, score * (1 - score), 1.0
        )
        fitted_trees.append((feature, threshold, learning_rate * leaf))
        log_odds += learning_rate * leaf[leaf_idx]
    return Ensemble(*map(np.stack, zip(*fitted_trees)), bias=bias, logistic=True)


def fit_random_forest(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 30,
    depth: int = 7,
    seed: int = 0,
) -> Ensemble:
    """Fit a random forest on bootstrap samples, using a random third of the features per node.

    The score is the mean fraction of positive labels in the leaves reached. With no training
    examples, the model predicts 0.5.
    """
    grower = _TreeGrower(examples, depth)
    rng = np.random.default_rng(seed)
    base_mask = np.tile(np.arange(examples.shape[1]) % 3 == 0, (2**depth - 1, 1))
    fitted_trees = []
    for _ in range(trees):
        weight = rng.poisson(size=len(labels)).astype(float)
        feature_mask = rng.permuted(base_mask, axis=1)
        feature, threshold, leaf, _ = grower.grow(
            weight * (labels - 0.5), weight, 1e-9, feature_mask
        )
        fitted_trees.append((feature, threshold, leaf / trees))
    return Ensemble(*map(np.stack, zip(*fitted_trees)), bias=0.5, logistic=False)
