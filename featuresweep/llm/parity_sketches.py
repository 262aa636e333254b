"""Word shingle sets and parity sketches for set similarity joins.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between their sketches is a lower bound on the size of their symmetric difference.
Likewise, sets that differ in d shingles differ in at most d of a sketch's 64-bit *parts*, so by the
pigeonhole principle, sketches with more than d parts must match in at least one.

The maximum distance between similar sets grows with their size. Sizes are therefore grouped into
*bands*, each with its own number of parts, and a pair is compared in the band of its larger set.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuresweep.llm.texts import hash_values, splitmix64, split_words

# Maximum set size of each band.
_BAND_TOPS = sorted({int(1.5**band) for band in range(64)})
# Allocate extra parts so that a set's most frequent parts can be excluded from the join.
_SPARE_PARTS = 1.25
# Sketches are XOR-folded to at most this many parts for comparison; this preserves the lower bound.
_COMPARED_PARTS = 128


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, with A-Z lowercased.

    A text with fewer than ``n_words`` words has one shingle, and a text with no words has none.
    """
    words, row_ids = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries and short texts fill a shingle.
    positions = np.arange(len(row_ids)) + row_ids * (n_words - 1)
    padded = np.zeros(len(row_ids) + (len(texts) + 1) * (n_words - 1), np.uint64)
    padded[positions] = hash_values(words)
    n_windows = len(padded) - n_words + 1
    hashes = padded[:n_windows]
    for offset in range(1, n_words):
        hashes = splitmix64(hashes) + padded[offset : offset + n_windows]

    shingle_sets = []
    bounds = row_ids.searchsorted(np.arange(len(texts) + 1)).tolist()
    for row_id, (start, stop) in enumerate(pairwise(bounds)):
        padded_start = start + row_id * (n_words - 1)
        size = max(stop - start - n_words + 1, int(stop > start))
        sorted_hashes = np.sort(hashes[padded_start : padded_start + size])
        is_first = np.ones(size, bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        shingle_sets.append(sorted_hashes[is_first])
    return shingle_sets


class ParitySketcher:
    """Build sketches for finding ``n_words``-word shingle sets that meet a Jaccard threshold."""

    def __init__(self, n_words: int, threshold: float):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )
        self.n_words = n_words
        self.threshold = Fraction(threshold).limit_denominator()
        self._layouts = {}

    def bands(self, size: int) -> range:
        """Return the bands that can contain an equal-sized or larger match for a set of ``size``."""
        max_size = size * self.threshold.denominator // self.threshold.numerator
        return range(
            bisect_left(_BAND_TOPS, size),
            bisect_left(_BAND_TOPS, max_size) + (size > 0),
        )

    def allowance(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference size between a set and a match in ``band``."""
        num, denom = self.threshold.as_integer_ratio()
        max_distance = size * (denom - num) // num
        return min(
            max_distance, (size + _BAND_TOPS[band]) * (denom - num) // (denom + num)
        )

    def could_link(self, distances: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether pairs that differ in ``distances`` shingles meet the Jaccard threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return distances * (denom + num) <= summed_sizes * (denom - num)

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute a set's parity sketch for ``band``, XOR-folded for comparison."""
        parts = self._xor_by_part(shingles, np.uint64(1) << (shingles & 63), band)
        if len(parts) <= _COMPARED_PARTS:
            return parts
        blocks = np.pad(parts, (0, -len(parts) % _COMPARED_PARTS)).reshape(
            -1, _COMPARED_PARTS
        )
        return np.bitwise_xor.reduce(blocks)

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one join key per part. Sets with the same shingles in a part share its key.

        Parts have only a few bits set, so unrelated parts would collide in a large corpus. To avoid
        this, the key XORs in each shingle's full hash in addition to its parity bit.
        """
        parts = self._xor_by_part(
            shingles, shingles ^ (np.uint64(1) << (shingles & 63)), band
        )
        return (parts ^ self._layout(band)[1]).view(np.int64)

    def _xor_by_part(
        self, shingles: np.ndarray, bitmasks: np.ndarray, band: int
    ) -> np.ndarray:
        prefix_xor = np.zeros(len(bitmasks) + 1, np.uint64)
        np.bitwise_xor.accumulate(bitmasks, out=prefix_xor[1:])
        part_xors = prefix_xor[shingles.searchsorted(self._layout(band)[0], "right")]
        part_xors[1:] ^= part_xors[:-1].copy()
        return part_xors

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum shingle hash and the join key salt for each part of ``band``."""
        if band not in self._layouts:
            n_parts = (
                math.ceil(_SPARE_PARTS * self.allowance(_BAND_TOPS[band], band)) + 1
            )
            upper_bounds = [
                (part << 64) // n_parts - 1 for part in range(1, n_parts + 1)
            ]
            salts = splitmix64(np.arange(n_parts) * len(_BAND_TOPS) + band)
            self._layouts[band] = np.array(upper_bounds, np.uint64), salts
        return self._layouts[band]
