"""Reference gradient boosting: trees built recursively on dense arrays, one class at a time."""

import numpy as np

from featuresweep.learners.boosting.params import BoostingParams
from tests.datasets import DenseDataset, softmax


def fit_boosted_trees(
    data: DenseDataset, params: BoostingParams, holdout_fold: int | None = None
):
    """Fit boosted trees and return all tree nodes and the per-row margins after each round."""
    n_classes = data.y.max() + 1
    n_features = data.x.shape[1]
    margins = np.zeros((len(data.y), n_classes))
    nodes = []
    history = []

    def soft_threshold(g):
        return np.sign(g) * np.maximum(abs(g) - params.reg_alpha, 0)

    def score(g, h):
        return soft_threshold(g) ** 2 / (h + params.reg_lambda + 1e-300)

    def build_subtree(node_id, node_mask):
        g_sum = g[node_mask].sum()
        h_sum = h[node_mask].sum()
        depth = node_id.bit_length() - 1
        candidates = params.drawn_features(
            np.arange(n_features), n_features, round_no, depth
        )
        g_right, h_right = (
            values[node_mask] @ data.x[node_mask][:, candidates] for values in (g, h)
        )
        gains = (
            score(g_right, h_right)
            + score(g_sum - g_right, h_sum - h_right)
            - score(g_sum, h_sum)
        )
        gains[np.minimum(h_right, h_sum - h_right) < 1] = 0
        if depth == params.max_depth or gains.max() <= 1e-6:
            leaf_value = (
                -params.learning_rate
                * soft_threshold(g_sum)
                / (h_sum + params.reg_lambda)
            )
            margins[node_mask, label] += leaf_value
            nodes.append((round_no, label, node_id, None, None, h_sum, leaf_value))
            return
        best = np.argmax(gains >= gains.max() * (1 - 1e-9))
        nodes.append(
            (round_no, label, node_id, int(candidates[best]), gains[best], h_sum, None)
        )
        build_subtree(2 * node_id, node_mask & ~data.x[:, candidates[best]])
        build_subtree(2 * node_id + 1, node_mask & data.x[:, candidates[best]])

    for round_no in range(1, params.n_estimators + 1):
        sample_mask = params.drawn_rows(data.ids, round_no) & (
            data.folds != holdout_fold
        )
        for label, p in enumerate(softmax(margins).T):
            g, h = sample_mask * (p - (data.y == label)), sample_mask * 2 * p * (1 - p)
            build_subtree(1, np.ones(len(p), bool))
        history.append(margins.copy())
    return nodes, history
