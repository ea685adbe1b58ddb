"""Exact word n-gram matching at any position in a batch of texts."""

from collections.abc import Iterator

import numpy as np

from askmart.llm.words import GOLDEN_RATIO, RaggedArray, positions_within_segments

# Leading hash bits used by the prefilter, which rejects most n-grams in one vectorised lookup.
_FILTER_BITS = 20
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


class NgramIndex:
    """Index of all n-grams of ``ngram_sizes[i]`` words in each text i, given one label per word."""

    def __init__(self, texts: RaggedArray, ngram_sizes: np.ndarray, labels: np.ndarray):
        lengths = texts.sizes()
        ngram_sizes = np.repeat(ngram_sizes, lengths)
        in_bounds = positions_within_segments(lengths) + ngram_sizes <= np.repeat(
            lengths, lengths
        )
        self._widths = np.unique(ngram_sizes[in_bounds]).tolist()
        self._labels: dict[int, set[int]] = {}
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        for ngram_size in self._widths:
            starts = np.flatnonzero(in_bounds & (ngram_sizes == ngram_size))
            hashes = _hash_ngrams(texts.values, ngram_size)[starts]
            self._may_hold[hashes >> _FILTER_SHIFT] = True
            for ngram_hash, label in zip(hashes.tolist(), labels[starts].tolist()):
                self._labels.setdefault(ngram_hash, set()).add(label)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, set[int]]]:
        """Yield each match's start position and the labels of the indexed n-gram's first word."""
        for ngram_size in self._widths:
            hashes = _hash_ngrams(words, ngram_size)
            candidates = np.flatnonzero(self._may_hold[hashes >> _FILTER_SHIFT])
            for position, ngram_hash in zip(
                candidates.tolist(), hashes[candidates].tolist()
            ):
                if ngram_hash in self._labels:
                    yield position, self._labels[ngram_hash]


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = words[: max(len(words) - ngram_size + 1, 0)].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO
        hashes += words[offset : offset + len(hashes)]
    return hashes
