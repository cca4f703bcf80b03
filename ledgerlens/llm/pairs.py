"""Sorting pairs of numbers, the step that doubles the length of compared texts."""

from __future__ import annotations

import numpy as np


def sort_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pairs ``(left[i], right[i])`` of numbers from 0 up,
    equal ones by ``i``, and where in that order a new pair begins."""
    n = len(left)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    new = np.ones(n, bool)
    bits = int(max(left.max(), right.max(), n)).bit_length()
    if 3 * bits < 64:
        # Pair and place fit one number, and plain numbers sort several times faster.
        packed = np.sort(left << 2 * bits | right << bits | np.arange(n))
        order, packed = packed & ((1 << bits) - 1), packed >> bits
        new[1:] = packed[1:] != packed[:-1]
    else:
        order = np.lexsort((right, left))
        a, b = left[order], right[order]
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order, new
