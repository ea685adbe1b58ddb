"""A keyed permutation of 0 .. size - 1 that each task can evaluate independently."""

import numpy as np
import xxhash

from askmart.llm.words import mix64

_ROUNDS = 6


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Return the permuted position of each index.

    A Feistel network permutes integers of the required bit width, rounded up to an even number.
    Results of ``size`` or more are permuted again until they are in range (cycle-walking; Black
    and Rogaway, 2002), which takes at most four passes on average.
    """
    half_bits = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half_bits) - 1
    round_keys = [xxhash.xxh64_intdigest(key.encode(), seed) for seed in range(_ROUNDS)]

    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
