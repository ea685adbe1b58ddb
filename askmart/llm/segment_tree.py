"""Segment tree of character and token counts over a text split at pre-token boundaries."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

TokenCounter = Callable[[str], int]

# No pre-token spans or looks across a transition from non-whitespace to whitespace. Splitting there
# is safe: encoding the two sides separately gives the same tokens as encoding them together.
_SPLIT_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")


@dataclass
class SegmentTree:
    """Complete binary tree whose leaves are the segments of a text.

    Node 1 is the root and node n has children 2n and 2n + 1. ``chars`` and ``tokens`` hold each
    node's subtree sum. Leaves may be empty; non-empty leaves are split only at safe boundaries.
    """

    segments: list[str]
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(
        cls, text: str, count_tokens: TokenCounter, segment_chars: int
    ) -> "SegmentTree":
        """Build a tree by splitting and encoding the full text."""
        segments = _split_text(text, segment_chars)
        return cls(
            *_build_tree_arrays(
                segments, [count_tokens(segment) for segment in segments]
            )
        )

    @classmethod
    def restore(cls, text: str, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Restore a tree from its text and precomputed sums."""
        offsets = accumulate(chars[len(chars) // 2 :], initial=0)
        return cls(
            [text[start:stop] for start, stop in pairwise(offsets)], chars, tokens
        )

    def edit(
        self,
        start: int,
        removed: int,
        inserted: str,
        count_tokens: TokenCounter,
        segment_chars: int,
    ) -> int:
        """Replace a range, clamped to the text, and return the number of re-encoded characters.

        Re-encodes from the segment containing the character before the range through the segment
        containing the character after it. The outer boundaries lie between unchanged characters,
        so they remain safe split points.
        """
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(removed, 0), self.chars[1])
        if start == stop and not inserted:
            return 0
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, _ = self._leaf_at(stop)
        old_text = "".join(self.segments[first_leaf : last_leaf + 1])
        new_text = (
            old_text[: start - region_start]
            + inserted
            + old_text[stop - region_start :]
        )

        num_leaves = last_leaf + 1 - first_leaf
        fits_in_place = len(new_text) <= 2 * segment_chars * num_leaves
        new_segments = _split_text(
            new_text,
            len(new_text) // num_leaves + 1 if fits_in_place else segment_chars,
        )
        token_counts = [count_tokens(segment) for segment in new_segments]
        if len(new_segments) <= num_leaves:
            padding = num_leaves - len(new_segments)
            self._overwrite(
                first_leaf, new_segments + [""] * padding, token_counts + [0] * padding
            )
        else:
            self._grow(first_leaf, last_leaf, new_segments, token_counts)
        return len(new_text)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, offset = 1, 0
        while node < len(self.segments):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self.segments), offset

    def _overwrite(
        self, first_leaf: int, new_segments: list[str], token_counts: list[int]
    ) -> None:
        """Replace consecutive leaves and recompute only their ancestors' sums."""
        low = len(self.segments) + first_leaf
        high = len(self.segments) + first_leaf + len(new_segments) - 1
        self.segments[first_leaf : first_leaf + len(new_segments)] = new_segments
        self.chars[low : high + 1], self.tokens[low : high + 1] = (
            map(len, new_segments),
            token_counts,
        )
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _grow(
        self,
        first_leaf: int,
        last_leaf: int,
        new_segments: list[str],
        token_counts: list[int],
    ) -> None:
        """Rebuild the tree to fit more segments, reusing the token counts of unchanged leaves."""
        leaves = list(zip(self.segments, self.tokens[len(self.segments) :]))
        leaves[first_leaf : last_leaf + 1] = zip(new_segments, token_counts)
        segments, tokens = zip(*[leaf for leaf in leaves if leaf[0]])
        self.segments, self.chars, self.tokens = _build_tree_arrays(
            list(segments), list(tokens)
        )


def _split_text(text: str, min_chars: int) -> list[str]:
    """Split text into segments ending at the first safe boundary after ``min_chars`` characters."""
    segments, start = [], 0
    while boundary := _SPLIT_BOUNDARY_PATTERN.search(text, start + min_chars):
        segments.append(text[start : boundary.start()])
        start = boundary.start()
    return [*segments, text[start:]]


def _build_tree_arrays(
    segments: list[str], token_counts: list[int]
) -> tuple[list[str], list[int], list[int]]:
    padding = (1 << (len(segments) - 1).bit_length()) - len(segments)
    segments = segments + [""] * padding
    return (
        segments,
        _subtree_sums(list(map(len, segments))),
        _subtree_sums(token_counts + [0] * padding),
    )


def _subtree_sums(leaves: list[int]) -> list[int]:
    sums = [0] * len(leaves) + leaves
    for node in range(len(leaves) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
