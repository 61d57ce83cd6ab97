"""Compute Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return a Hilbert sort key, as bytes, for each row of ``coordinates`` below ``2 ** bits``.

    Consecutive cells on the curve are adjacent, and the curve covers each aligned cube before
    leaving it. A contiguous key range therefore has a small bounding box.
    """
    axes = coordinates.T.astype(np.uint32, order="C")
    for bit in (np.uint32(1 << shift) for shift in range(bits - 1, 0, -1)):
        # Invert or swap the lower bits to undo the curve's rotation at this level.
        for axis in axes:
            is_set = axis & bit != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & bit - 1)
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    bit_planes = [
        (axes.T >> shift & 1).astype(np.uint8) for shift in range(bits - 1, -1, -1)
    ]
    gray_code = np.hstack(bit_planes)
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
