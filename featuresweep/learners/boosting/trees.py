"""Array-based tree representation and split selection.

A gradient g and its Hessian h are always summed together, so each *gradient pair* is packed into
the complex number g + ih. Within a level, nodes across all trees in a round are numbered from 0 in
class order; ``totals`` holds the sum of the gradient pairs over each node's rows.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from featuresweep.learners.boosting.params import BoostingParams

# A split's gain must exceed MIN_GAIN, and each child needs a Hessian sum of at least MIN_COVER.
MIN_GAIN = 1e-6
MIN_COVER = 1.0
# Gains within this relative tolerance are tied; ties are broken by lowest feature index.
GAIN_TOLERANCE = 1e-9

NODE_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "label": pa.int32(),
        "node_no": pa.int32(),
        "feature_index": pa.int64(),
        "gain": pa.float64(),
        "cover": pa.float64(),
        "leaf_value": pa.float64(),
    }
)

# Arrays needed for inference: the split feature of each node above the deepest level, and the value
# of the leaf at or above each position on that level.
SplitRules = tuple[np.ndarray, np.ndarray]


class Splits(NamedTuple):
    """Candidate splits: node, feature, gradient pair sum over rows with the feature, and gain."""

    node: np.ndarray
    feature: np.ndarray
    present: np.ndarray
    gain: np.ndarray

    @classmethod
    def allowed(
        cls,
        node: np.ndarray,
        feature: np.ndarray,
        present: np.ndarray,
        totals: np.ndarray,
        params: BoostingParams,
    ) -> Self:
        """Keep the splits where both children meet ``MIN_COVER`` and compute their gains."""
        is_valid = (
            np.minimum(present.imag, totals.imag[node] - present.imag) >= MIN_COVER
        )
        node, feature, present = node[is_valid], feature[is_valid], present[is_valid]
        right_score, left_score, parent_score = (
            _soft_threshold_gradient(sums, params) ** 2
            / _regularized_hessian(sums, params)
            for sums in (present, totals[node] - present, totals)
        )
        return cls(
            node, feature, present, right_score + left_score - parent_score[node]
        )

    def take(self, indices: np.ndarray) -> "Splits":
        """Select splits by index array or boolean mask."""
        return Splits(*[column[indices] for column in self])

    def contenders(self) -> "Splits":
        """Prune splits that can never be selected for their node; sort the rest by feature."""
        best_gain = np.zeros(self.node.max(initial=0) + 1)
        np.maximum.at(best_gain, self.node, self.gain)
        is_near_best = (self.gain > MIN_GAIN) & (
            self.gain >= best_gain[self.node] * (1 - GAIN_TOLERANCE)
        )
        indices = np.flatnonzero(is_near_best)
        indices = indices[self.feature[indices].argsort()]
        _, first_indices = np.unique(
            self.node[indices] + 1j * self.gain[indices], return_index=True
        )
        return self.take(indices[np.sort(first_indices)])


class Forest(NamedTuple):
    """Tree ensemble stored as arrays indexed by round, class and node.

    The root is node 1. Node n routes rows without its ``feature`` to 2n and the rest to 2n + 1.
    ``feature`` is -1 for leaves, and ``value`` is NaN for nodes that do not exist.
    """

    feature: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def bare(cls, n_rounds: int, n_classes: int, depth: int) -> Self:
        """Allocate a forest of empty trees."""
        return cls(
            *[
                np.full((n_rounds, n_classes, 2 << depth), x)
                for x in (-1, 0.0, 0.0, np.nan)
            ]
        )

    @classmethod
    def join(cls, forests: Iterable["Forest"]) -> Self:
        """Concatenate forests along the round axis."""
        return cls(*map(np.concatenate, zip(*forests)))

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Self:
        """Reconstruct a forest from a table produced by ``to_nodes``."""
        round_no, label, node_no, *columns = (
            nodes[name].to_numpy() for name in NODE_SCHEMA.names
        )
        depth = int(node_no.max(initial=1)).bit_length() - 1
        forest = cls.bare(round_no.max(initial=0), label.max(initial=-1) + 1, depth)
        for array, column, fill_value in zip(forest, columns, (-1, 0, 0, 0)):
            array[round_no - 1, label, node_no] = np.nan_to_num(column, nan=fill_value)
        return forest

    @property
    def n_rounds(self) -> int:
        """The number of trees per class."""
        return len(self.feature)

    def rounds(self, start: int, stop: int | None = None) -> "Forest":
        """Slice the forest by zero-based round index."""
        return Forest(*[array[start:stop] for array in self])

    def to_nodes(self) -> pa.Table:
        """Return one row per node. Leaves have a value; internal nodes have a feature and gain."""
        rounds, label, node_no = indices = np.nonzero(~np.isnan(self.value))
        is_leaf = self.feature[indices] < 0
        null_masks = (is_leaf, is_leaf, None, ~is_leaf)
        columns = [
            pa.array(array[indices], mask=mask) for array, mask in zip(self, null_masks)
        ]
        return pa.table([rounds + 1, label, node_no, *columns], NODE_SCHEMA.names).cast(
            NODE_SCHEMA
        )

    def grow(
        self, level: int, totals: np.ndarray, splits: Splits, params: BoostingParams
    ) -> np.ndarray:
        """Apply the best split to each node at ``level`` in the last round's trees.

        Returns the gradient pair totals for the next level, with 0 for nodes that do not exist.
        """
        if level == 0:
            self._add_nodes(np.arange(len(totals)), 1, totals, params)
        node_exists = ~np.isnan(self.value[-1, :, 1 << level : 2 << level].ravel())
        best_splits = splits.take(node_exists[splits.node]).contenders()
        node, feature, present, gain = best_splits.take(
            np.unique(best_splits.node, return_index=True)[1]
        )
        label = node >> level
        node_no = (1 << level) + node % (1 << level)
        self.feature[-1, label, node_no], self.gain[-1, label, node_no] = feature, gain
        child_sums = np.stack([totals[node] - present, present])
        self._add_nodes(label, 2 * node_no + [[0], [1]], child_sums, params)
        next_totals = np.zeros((len(totals), 2), complex)
        next_totals[node] = child_sums.T
        return next_totals.ravel()

    def rules(self) -> SplitRules:
        """Return the split features and leaf values that tasks use for inference."""
        outputs = self.value[..., 1:2]
        max_leaves = self.value.shape[-1] // 2
        while (start := 2 * outputs.shape[-1]) <= max_leaves:
            level_values = self.value[..., start : 2 * start]
            outputs = np.where(
                np.isnan(level_values), outputs.repeat(2, axis=-1), level_values
            )
        return self.feature[..., :max_leaves], outputs

    def _add_nodes(
        self,
        label: np.ndarray,
        node_no: np.ndarray | int,
        sums: np.ndarray,
        params: BoostingParams,
    ) -> None:
        step = _soft_threshold_gradient(sums, params) / _regularized_hessian(
            sums, params
        )
        self.value[-1, label, node_no] = 0.0 - params.learning_rate * np.copysign(
            step, sums.real
        )
        self.cover[-1, label, node_no] = sums.imag


def _soft_threshold_gradient(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return np.maximum(np.abs(sums.real) - params.reg_alpha, 0)


def _regularized_hessian(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums.imag + (params.reg_lambda or 1e-16)
