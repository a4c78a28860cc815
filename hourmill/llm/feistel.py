"""A keyed permutation of ``range(size)`` that any task can evaluate at any index without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from hourmill.llm.words import splitmix64

_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation to ``indices``, or its inverse if ``inverse`` is set.

    A balanced Feistel network permutes the range rounded up to a power of four. Results outside ``range(size)``
    are permuted again until they are in range (cycle-walking), which takes under four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"numbers must lie in range({size})")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    results = indices.astype(np.uint64)
    pending = np.arange(len(results))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        results[pending] = right << half_bits | left
        pending = pending[results[pending] >= size]
    return results.astype(np.int64)
