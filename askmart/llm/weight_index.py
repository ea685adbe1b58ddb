"""Candidate search for sliding windows of words that cover a given fraction of an item's weight."""

from collections.abc import Iterator, Mapping

import numpy as np

from askmart.llm.words import positions_within_segments

# Sort keys pack a word hash prefix or an item ID in the high bits and a position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_MAX_HITS_PER_BATCH = 1 << 18
# An item's most frequent words are assumed to match, up to this fraction of the coverage threshold.
# This prunes most hits and can only add false positives.
_ASSUMED_MATCH_FRACTION = 0.4
_ROUNDING_TOLERANCE = 1e-6


class WeightedWordIndex:
    """An index of each item's normalized word ``weights``, with a ``min_coverage`` threshold.

    A window for item i has ``window_sizes[i]`` words. Order is ignored and duplicates count once.
    """

    def __init__(
        self,
        weights: Mapping[int, Mapping[int, float]],
        window_sizes: np.ndarray,
        min_coverage: float,
    ):
        self.spans = window_sizes
        self._needed = np.full(len(window_sizes), min_coverage - _ROUNDING_TOLERANCE)
        entries = []
        for item_id, word_weights in weights.items():
            for word in sorted(word_weights, key=word_weights.get):
                if self._needed[item_id] - word_weights[word] >= min_coverage * (
                    1 - _ASSUMED_MATCH_FRACTION
                ):
                    self._needed[item_id] -= word_weights[word]
                else:
                    entries.append((word, item_id, word_weights[word]))
        self._entries = np.array(
            entries, [("word", "u8"), ("item", "i8"), ("share", "f8")]
        )

    def find(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a (position, item ID) in every qualifying window. May include false positives."""
        keys = np.sort(
            word_hashes & ~_POSITION_MASK | np.arange(len(word_hashes), dtype=np.uint64)
        )
        positions = (keys & _POSITION_MASK).astype(np.int64)
        gaps = np.minimum(np.diff(keys, prepend=~np.uint64(0)), _POSITION_MASK).astype(
            np.int64
        )
        entry_hashes = self._entries["word"]
        item_ids = self._entries["item"]
        starts, ends = np.searchsorted(
            keys, [entry_hashes & ~_POSITION_MASK, entry_hashes | _POSITION_MASK]
        )
        hit_counts = ends - starts

        batch_ids = (
            np.cumsum(np.bincount(item_ids, hit_counts)) // _MAX_HITS_PER_BATCH
        )[item_ids]
        for batch_id in np.unique(batch_ids):
            batch_entries = np.flatnonzero(batch_ids == batch_id)
            entry_idx = np.repeat(batch_entries, hit_counts[batch_entries])
            key_idx = starts[entry_idx] + positions_within_segments(
                hit_counts[batch_entries]
            )
            hit_items = item_ids[entry_idx]
            weights = self._entries["share"][entry_idx]
            # A hit counts toward windows that contain it and start after the word's previous hit.
            exit_keys = (hit_items << _POSITION_BITS) + positions[key_idx]
            enter_keys = exit_keys - np.minimum(gaps[key_idx], self.spans[hit_items])
            coverage = _sum_below_bounds(
                enter_keys, weights, exit_keys
            ) - _sum_below_bounds(exit_keys, weights, exit_keys)
            is_candidate = coverage >= self._needed[hit_items]
            yield from zip(
                positions[key_idx[is_candidate]].tolist(),
                hit_items[is_candidate].tolist(),
            )


def _sum_below_bounds(
    keys: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    order = np.argsort(keys)
    return np.append(0, np.cumsum(values[order]))[np.searchsorted(keys[order], bounds)]
