"""Vectorized Hilbert curve indexing (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index (up to 63 bits) of each row of grid coordinates below ``2**bits``."""
    axes = np.ascontiguousarray(coordinates.T, np.int64)
    if len(axes) * bits > 63:
        raise ValueError("the position does not fit into 63 bits")
    axes = axes.astype(np.min_scalar_type(2**bits - 1))
    # From the highest bit down, reflect and swap the lower bits into the sub-cube's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask - reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    # The interleaved bits are the Gray code of the index; decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
