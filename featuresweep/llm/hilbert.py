"""Hilbert curve indexing, in which consecutive indices always map to adjacent grid cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``.

    Each coordinate has ``bits`` bits, up to 63 in total per row. From the coarsest level down, the
    lower bits are reflected and swapped to match the orientation of their sub-cube. Interleaving
    them gives the Gray code of the index (Skilling, Programming the Hilbert curve, 2004).
    """
    axes = np.array(cells.T, np.int64)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1
            keys = keys << 1 | in_upper_half
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
