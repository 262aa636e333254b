"""Sparse hashed feature vectors for batches of texts."""

from typing import NamedTuple, Self

import numpy as np

from featuresweep.llm.texts import splitmix64


class Tokens(NamedTuple):
    """The ordered 64-bit token ``hashes`` of a text batch, with each token's row index."""

    hashes: np.ndarray
    rows: np.ndarray

    def ngrams(self, n: int) -> "Tokens":
        """Return hashed n-grams as tokens, excluding those that cross a text boundary."""
        count = max(0, len(self.hashes) - n + 1)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = splitmix64(hashes) + self.hashes[offset : offset + count]
        is_same_row = self.rows[:count] == self.rows[n - 1 :]
        return Tokens(hashes[is_same_row], self.rows[:count][is_same_row])


class SparseRows(NamedTuple):
    """CSR matrix: row i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, token_groups: list[Tokens], n_rows: int, bits: int) -> Self:
        """Count features per text, using the top ``bits`` of each token hash as the feature id."""
        keys = np.concatenate(
            [
                rows << bits | (hashes >> (64 - bits)).view(np.int64)
                for hashes, rows in token_groups
            ]
        )
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(starts, append=len(keys))
        keys = keys[starts]
        offsets = keys.searchsorted(np.arange(n_rows + 1) << bits)
        return cls(offsets, (keys & ((1 << bits) - 1)).astype(np.int32), counts)

    def unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return the same features with ``values`` L2-normalised per row. Zero rows stay zero."""
        norms = np.sqrt(segment_sums(np.square(values, dtype=float), self.offsets))
        divisors = np.where(norms > 0, norms, 1).repeat(np.diff(self.offsets))
        return self._replace(values=(values / divisors).astype(np.float32))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        return segment_sums(
            matrix.take(self.features, axis=0) * self.values[:, None], self.offsets
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(values, offsets[nonempty])
    return sums
