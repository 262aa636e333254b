"""Minimal perfect hashing: map n known keys to slots 0 to n - 1, with no probing at lookup.

Built with hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into
buckets, and each bucket, largest first, gets a displacement that maps all its keys to free slots.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from featuresweep.llm.texts import hash_values, splitmix64


@dataclass(frozen=True)
class PerfectHash:
    """Perfect hash with one displacement per bucket. Single-key buckets store ``~slot`` instead."""

    displacements: np.ndarray

    @classmethod
    def build(cls, keys: pa.Array) -> Self:
        """Build a minimal perfect hash from distinct string or binary keys."""
        hashes, size = hash_values(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        buckets = _modulo(hashes, size)
        bucket_sizes = np.bincount(buckets)[buckets]
        displacements = np.zeros(size, np.int64)
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            displacement = 0
            while len(pending):
                displacement += 1
                slots = _modulo(
                    splitmix64(hashes[pending] + np.uint64(displacement)), size
                )
                is_first = np.zeros(len(slots), bool)
                is_first[np.unique(slots, return_index=True)[1]] = True
                collision_free = ~np.isin(
                    buckets[pending], buckets[pending[occupied[slots] | ~is_first]]
                )
                (
                    displacements[buckets[pending[collision_free]]],
                    occupied[slots[collision_free]],
                ) = (displacement, True)
                pending = pending[~collision_free]
        displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(displacements)

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return each key's slot. Unknown keys also get one, so callers must check the stored key."""
        hashes = hash_values(keys)
        size = len(self.displacements)
        displacements = self.displacements[_modulo(hashes, size)]
        return np.where(
            displacements < 0,
            ~displacements,
            _modulo(splitmix64(hashes + displacements.view(np.uint64)), size),
        )


def _modulo(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).view(np.int64)
