"""Linear support vector machines (SVMs) on hashed text features.

Examples are hash-partitioned into shards of bounded size. Each task minimises its shard's hinge
loss by dual coordinate descent (Hsieh et al., 2008), and Spark averages the weights across shards.
A single shard gives the exact SVM solution. Model size depends only on the number of hash bits.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featuresweep.llm.sparse import SparseRows
from featuresweep.llm.texts import batch_by_bytes
from featuresweep.sources.workspace import materialize_with_size

# Target text bytes per shard, including ``_ROW_BYTES`` of overhead per row.
SHARD_BYTES = 8 << 20
_ROW_BYTES = 1024
_MAX_PASSES = 30
# Training has converged when no update in a full pass changes a margin by more than this.
_TOLERANCE = 0.05
# Value of the constant bias feature appended to every example to fit the intercept.
_CONSTANT = 0.5


class TrainingExamples(NamedTuple):
    """Materialised training ``rows`` with a ``text`` and a class index, ``label``."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def store(cls, df: DataFrame) -> Self:
        """Deduplicate and materialise labelled texts. Duplicates could skew and bias a shard."""
        deduplicated = df.select("text", "label").distinct()
        materialized, total_bytes = materialize_with_size(
            deduplicated, f"octet_length(text) + {_ROW_BYTES}L"
        )
        return cls(materialized, max(1, math.ceil(total_bytes / SHARD_BYTES)))


def compute_margins(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the margins, with one row per example and one column per SVM."""
    return rows.times(weights).astype(float) + weights[-1]


def fit_svms(
    examples: TrainingExamples,
    features: Callable[[pa.Array], SparseRows],
    n_features: int,
    signs: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Fit one SVM per column of ``signs``, which maps each class to a target of -1 or 1.

    Returns weights with one column per SVM, one row per feature, and a final row of intercepts.
    """
    weight_columns = [f"weight_{svm_index}" for svm_index in range(signs.shape[1])]

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        batches = [
            features(texts) for texts in batch_by_bytes(shard["text"].combine_chunks())
        ]
        weights = dual_coordinate_descent(
            batches, n_features, signs[shard["label"].to_numpy()], cost
        )
        feature_ids = np.flatnonzero(weights.any(axis=1))
        return pa.table(
            [feature_ids, *weights[feature_ids].T], ["feature", *weight_columns]
        )

    schema = ", ".join(
        ["feature bigint", *(f"{name} double" for name in weight_columns)]
    )
    sharded = examples.rows.selectExpr(
        "*", f"int(pmod(xxhash64(text), {examples.n_shards})) shard"
    )
    grouped = sharded.repartitionById(examples.n_shards, "shard").groupBy("shard")
    sums = (
        grouped.applyInArrow(fit_shard, schema)
        .groupBy("feature")
        .sum(*weight_columns)
        .toArrow()
    )
    feature_ids, *weight_sums = (column.to_numpy() for column in sums.columns)
    weights = np.zeros((n_features + 1, len(weight_columns)), np.float32)
    weights[feature_ids] = np.transpose(weight_sums) / examples.n_shards
    return weights


def dual_coordinate_descent(
    batches: list[SparseRows], n_features: int, signs: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise |w|² / 2 + cost * (summed hinge loss) for each column of ``signs``.

    Each step optimises one example's dual variables, with magnitudes between 0 and ``cost``.
    """
    examples = [
        (
            np.append(features[start:stop], n_features),
            np.append(values[start:stop], _CONSTANT),
        )
        for offsets, features, values in batches
        for start, stop in pairwise(offsets)
    ]
    squared_norms = [values @ values for _, values in examples]
    weights = np.zeros((n_features + 1, signs.shape[1]))
    duals = np.zeros(signs.shape)
    lower_bounds = np.minimum(signs * cost, 0)
    upper_bounds = np.maximum(signs * cost, 0)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_margin_change = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            active_weights = weights.take(features, axis=0)
            unclipped = (
                duals[i] + (signs[i] - values @ active_weights) / squared_norms[i]
            )
            step = (
                np.minimum(np.maximum(unclipped, lower_bounds[i]), upper_bounds[i])
                - duals[i]
            )
            if margin_change := abs(step).max() * squared_norms[i]:
                duals[i] += step
                weights[features] = active_weights + values[:, None] * step
                max_margin_change = max(max_margin_change, margin_change)
        if max_margin_change <= _TOLERANCE:
            break
    weights[-1] *= _CONSTANT
    return weights
