"""Naive Bayes likelihood computations for a single shard of rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuresweep.functions.scores import PROBABILITY_CLIP
from featuresweep.operators.matrix import BLOCKS, FeatureLayout

# Number of logits held in memory at once when scoring many candidates on the same rows.
_LOGITS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class BayesParams:
    """Naive Bayes hyperparameters: additive smoothing ``alpha`` and per-block likelihood powers.

    Powers below 1 temper the overconfidence caused by correlated features. Blocks missing from
    ``powers`` are excluded from fitting, the feature count and scoring.
    """

    alpha: float
    powers: Mapping[str, float]

    @classmethod
    def tempered(cls, alpha: float, weight: float, without: str | None = None) -> Self:
        """Create parameters with one power for all blocks, optionally excluding ``without``."""
        return cls(alpha, {block: weight for block in BLOCKS if block != without})

    def weights(self, layout: FeatureLayout) -> list[float]:
        """Return the weight of each term in ``FeatureCountBatch.log_terms``."""
        return [*(self.powers.get(block, 0.0) for block in layout.spans), 1.0]


@dataclass(frozen=True)
class ClassTotals:
    """A model's in-memory totals: ``rows[fold, label]`` and ``entries[block, fold, label]``."""

    layout: FeatureLayout
    rows: np.ndarray
    entries: np.ndarray

    def log_prior(self, folds: list[int]) -> np.ndarray:
        """Return class log priors over ``folds``, clipped to stay finite for absent classes."""
        class_counts = self.rows[folds].sum(axis=0)
        with np.errstate(divide="ignore"):
            return np.log(class_counts / class_counts.sum()).clip(-1e300)

    def log_normalizer(self, folds: list[int], params: BayesParams) -> np.ndarray:
        """Return the log of each class's smoothed entry count over ``folds``."""
        block_mask = np.array([block in params.powers for block in self.layout.spans])
        n_features = sum(
            len(self.layout.spans.get(block, ())) for block in params.powers
        )
        return np.log(
            self.entries[block_mask][:, folds].sum(axis=(0, 1))
            + params.alpha * max(n_features, 1)
        )


class FeatureCountBatch:
    """A batch of rows with their feature counts by fold and class."""

    def __init__(self, totals: ClassTotals, rows: pa.Table, counts: pa.Table):
        indices = rows["indices"].combine_chunks()
        flat_indices = indices.flatten().to_numpy()
        features, self._entries = np.unique(flat_indices, return_inverse=True)
        block_ends = [span.stop for span in totals.layout.spans.values()]
        self._totals = totals
        self._shape = (len(rows), len(block_ends) + 1)

        # Indices are sorted within each row, so entries for a (row, block) pair are contiguous.
        term_indices = indices.value_parent_indices().to_numpy() * self._shape[1]
        term_indices += np.searchsorted(block_ends, flat_indices, "right")
        self._run_starts = np.flatnonzero(np.diff(term_indices, prepend=-1))
        self._run_terms = term_indices[self._run_starts]

        batch_counts = counts.filter(
            pc.is_in(counts["feature_index"], pa.array(features))
        )
        tallies = batch_counts["tallies"].combine_chunks()
        positions = features.searchsorted(batch_counts["feature_index"])[
            tallies.value_parent_indices()
        ]
        self._folds, label, self._devices = (
            f.to_numpy() for f in tallies.flatten().flatten()
        )
        self._cells = (label, positions)
        self._n_features = len(features)

    def log_terms(self, folds: list[int], params: BayesParams) -> np.ndarray:
        """Return block log likelihoods, then the log prior, by class and row, fit on ``folds``."""
        counts = np.zeros((self._totals.rows.shape[1], self._n_features))
        np.add.at(counts, self._cells, self._devices * np.isin(self._folds, folds))
        log_probs = np.log(counts + params.alpha)
        log_probs -= self._totals.log_normalizer(folds, params)[:, None]
        terms = np.zeros((len(log_probs), *self._shape))
        for class_terms, feature_log_probs in zip(terms, log_probs):
            sums = np.add.reduceat(
                feature_log_probs.take(self._entries), self._run_starts
            )
            class_terms.put(self._run_terms, sums)
        terms[:, :, -1] = self._totals.log_prior(folds)[:, None]
        return terms


def sum_true_class_log_probs(
    terms: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the clipped true-class log probabilities for each weight vector in ``weights``.

    Logits are computed relative to the true class, so its probability is 1 / sum(exp). Overflow
    is safe to ignore because it only affects probabilities below the clipping threshold.
    """
    n_classes, n_rows, n_terms = terms.shape
    relative_terms = terms - terms[labels, np.arange(n_rows)]
    sums = np.zeros(len(weights))
    batch_size = max(1, _LOGITS_PER_BATCH // (n_classes * len(weights)))
    for start in range(0, n_rows, batch_size):
        logits = (
            relative_terms[:, start : start + batch_size].reshape(-1, n_terms)
            @ weights.T
        )
        with np.errstate(over="ignore"):
            p = 1 / np.exp(logits).reshape(n_classes, -1, len(weights)).sum(axis=0)
        sums += np.log(p.clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)).sum(axis=0)
    return sums
