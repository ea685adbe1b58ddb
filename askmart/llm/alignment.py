"""Measure word-level overlap between a benchmark item and a document region."""

from collections import defaultdict
from collections.abc import Sequence


def lcs_length(item: Sequence[int], region: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word in filter(position_masks.__contains__, region):
        matches = unmatched & position_masks[word]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(item) - unmatched.bit_count()


def has_common_ngram(
    item: Sequence[int], region: Sequence[int], ngram_size: int
) -> bool:
    """Check whether the item and region share an n-gram of ``ngram_size`` words."""
    ngrams = [
        zip(*[words[start:] for start in range(ngram_size)]) for words in (item, region)
    ]
    return not set(ngrams[0]).isdisjoint(ngrams[1])


def remove_first_occurrence(phrase: list[int], region: list[int]) -> list[int] | None:
    """Return ``region`` without the first occurrence of ``phrase``, or None if it is not found."""
    for start, word in enumerate(region):
        if word == phrase[0] and region[start : start + len(phrase)] == phrase:
            return region[:start] + region[start + len(phrase) :]
    return None


def matched_word_weight(weights: dict[int, float], region: set[int]) -> float:
    """Sum the weights of the words that appear in ``region``, regardless of order."""
    return sum(weights[word] for word in weights.keys() & region)
