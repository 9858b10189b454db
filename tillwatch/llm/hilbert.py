"""Hilbert curve indexing. Consecutive indices always map to spatially adjacent cells."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`.

    Each coordinate has `bits` bits, and the total per row must not exceed 63.

    Uses the transform from Skilling, "Programming the Hilbert Curve": undo each level's rotations
    and reflections from coarsest to finest, then decode the interleaved bits as a Gray code.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
