"""Boosted tree hyperparameters and deterministic row and feature sampling.

Sampling is determined by the seed, the boosting round and the row or feature id. It is independent
of row storage and partitioning, concurrent fits and task retries. All trees in a round (one per
class) use the same samples, so they can share a single pass over each feature.
"""

import math
import random
from dataclasses import dataclass

import numpy as np

# Trees are stored as dense arrays, which double in size with each level.
MAX_DEPTH = 10


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ``n_estimators`` rounds of one tree per class, up to ``max_depth`` deep.

    ``reg_alpha`` and ``reg_lambda`` are the L1 and L2 penalties on leaf values. ``subsample`` and
    ``colsample_bytree`` are the fractions of rows and features sampled per tree, and
    ``colsample_bylevel`` is the fraction of the tree's features sampled per level.
    """

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    reg_alpha: float = 1.0
    reg_lambda: float = 1.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    objective: str = "multi:softprob"
    seed: int = 0

    def __post_init__(self):
        fractions = (self.subsample, self.colsample_bytree, self.colsample_bylevel)
        checks = {
            "n_estimators must be positive": self.n_estimators > 0,
            f"max_depth must be 1 to {MAX_DEPTH}": 1 <= self.max_depth <= MAX_DEPTH,
            "learning_rate must be positive": self.learning_rate > 0,
            "penalties must not be negative": min(self.reg_alpha, self.reg_lambda) >= 0,
            "shares must be above 0 and at most 1": all(
                0 < fraction <= 1 for fraction in fractions
            ),
            "the objective must be multi:softprob": self.objective == "multi:softprob",
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError(f"Invalid {self}: {'; '.join(errors)}.")

    def drawn_rows(self, row_ids: np.ndarray, round_no: int) -> np.ndarray:
        """Return a mask of the rows sampled for a round, using a SplitMix64 hash of their ids."""
        x = row_ids.view(np.uint64) + np.uint64(
            self._random(round_no, "rows").getrandbits(64)
        )
        x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
        return x >> 32 < int(self.subsample * 2**32)

    def drawn_features(
        self, features: np.ndarray, n_features: int, round_no: int, level: int
    ) -> np.ndarray:
        """Return the positions in ``features`` sampled for a tree level.

        Applies a random affine permutation to all columns and keeps the leading fraction. This
        gives an exact sample size (at least one) while each task inspects only its own features.
        """
        positions = np.arange(len(features))
        ranks = features
        for fraction, stream_key in (
            (self.colsample_bytree, "tree"),
            (self.colsample_bylevel, level),
        ):
            if fraction < 1 and n_features > 1:
                rng = self._random(round_no, stream_key)
                while (
                    math.gcd(multiplier := rng.randrange(1, n_features), n_features) > 1
                ):
                    continue
                ranks = (ranks * multiplier + rng.randrange(n_features)) % n_features
                n_features = max(1, int(fraction * n_features))
                sampled = np.flatnonzero(ranks < n_features)
                positions = positions[sampled]
                ranks = ranks[sampled]
        return positions

    def _random(self, round_no: int, stream_key: int | str) -> random.Random:
        return random.Random(f"{self.seed}/{round_no}/{stream_key}")
