"""SuperMinHash signatures (Ertl, 2017).

In standard MinHash each element gets an independent hash value for every slot. In SuperMinHash each
element has its own permutation of the slots, and its value for a slot is that slot's rank plus a
random fraction. An element's values are therefore negatively correlated across slots, which lowers
the variance of the similarity estimate. Once every slot is filled, higher ranks cannot lower any
minimum, so the algorithm stops early.
"""

import math
from itertools import count

import numpy as np

from askmart.llm.words import GOLDEN_RATIO, RaggedArray, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def slot_count(min_slots: int) -> int:
    """Return the smallest valid signature size (a prime) that is at least ``min_slots``."""
    return next(
        n
        for n in count(max(min_slots, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def super_minhash(
    sets: RaggedArray, num_slots: int, stop_early: bool = True
) -> np.ndarray:
    """Compute the minimum hash value in each slot, with one row per set of 64-bit elements.

    Each element's permutation is defined by a random start and stride modulo ``num_slots``, which
    must be prime. Any two slots get a uniformly distributed pair of distinct ranks, exactly as in a
    full random permutation, so the variance is the same and no permutation has to be stored.
    """
    sizes = sets.sizes()
    min_hashes = np.full(len(sizes) * num_slots, _EMPTY_SLOT)
    is_unfilled = np.ones(len(min_hashes), bool)

    seeds = mix64(sets.values)
    slot = ((seeds >> 32) * num_slots >> 32).astype(np.uint32)
    stride = ((seeds & 0xFFFFFFFF) * (num_slots - 1) >> 32).astype(np.uint32) + 1
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * num_slots, sizes[active_sets])

    for rank in range(num_slots):
        cells = row_offsets + slot
        candidates = np.flatnonzero(is_unfilled[cells])
        cells = cells[candidates]
        salt = (rank + 1) * int(GOLDEN_RATIO) % 2**64
        fractions = mix64(seeds[candidates] + salt) >> (64 - _FRACTION_BITS)
        np.minimum.at(min_hashes, cells, fractions | rank << _FRACTION_BITS)
        slot += stride
        # Unsigned underflow wraps to a large value, so this reduces modulo ``num_slots``.
        np.minimum(slot, slot - num_slots, out=slot)
        if not stop_early:
            continue

        is_unfilled[cells] = False
        is_incomplete = is_unfilled.reshape(-1, num_slots)[active_sets].any(axis=1)
        if not is_incomplete.any():
            break
        # Completed sets cannot change; drop them once they hold enough elements to justify a copy.
        if 3 * sizes[active_sets[is_incomplete]].sum() < 2 * len(seeds):
            active_mask = np.repeat(is_incomplete, sizes[active_sets])
            seeds = seeds[active_mask]
            slot = slot[active_mask]
            stride = stride[active_mask]
            row_offsets = row_offsets[active_mask]
            active_sets = active_sets[is_incomplete]
    # Permute the slots: an element's lowest ranks are evenly spaced and would affect more LSH bands.
    return min_hashes.reshape(-1, num_slots)[
        :, np.argsort(mix64(np.arange(num_slots, dtype=np.uint64)))
    ]
