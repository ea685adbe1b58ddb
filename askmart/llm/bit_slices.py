"""Arithmetic and selection on bit-sliced integers (O'Neil and Quass, 1997; Rinfret et al., 2001).

An integer column is stored as one bitmap per bit position, so one machine word covers 64 rows.
The second-to-last array axis indexes slices, least significant first, and the last axis indexes
bitmap words. Integers use two's complement.
"""

import numpy as np

from askmart.llm.words import positions_within_segments

_MAX_SLICES = 64


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def required_slice_count(magnitude: float) -> int:
    """Return the number of slices needed for signed integers up to ``magnitude``."""
    return min(int(magnitude * (1 + 1e-9)).bit_length() + 1, _MAX_SLICES)


def slice_attributes(matrix: np.ndarray) -> np.ndarray:
    """Encode each column of an integer matrix as bit slices."""
    num_slices = required_slice_count(np.abs(matrix.astype(float)).max(initial=0))
    return np.stack(
        [pack_bitmaps((matrix.T >> bit) & 1 == 1) for bit in range(num_slices)], axis=1
    )


class WeightedSums:
    """Weighted sums of each row's attributes, for weights of at most ``weight_bits`` bits.

    Uses shift-and-add: each set bit of a weight adds its attribute, or the negated attribute,
    shifted by the bit's position. Sums wrap around at ``width`` slices, so intermediate overflow
    is harmless as long as the final sums fit.
    """

    def __init__(self, attributes: np.ndarray, width: int, weight_bits: int):
        num_attributes, num_slices, num_words = attributes.shape
        self.width, self.weight_bits = width, weight_bits
        sign_extended = attributes[:, np.minimum(np.arange(width), num_slices - 1)]
        # Zero padding below each attribute turns a left shift into a read at an earlier offset.
        # An extra all-zero attribute pads queries that have fewer terms than others in the batch.
        terms = np.zeros(
            (num_attributes + 1, 2, weight_bits + width, num_words), np.uint64
        )
        terms[1:, 0, weight_bits:], terms[1:, 1, weight_bits:] = (
            sign_extended,
            _negate_slices(sign_extended),
        )
        self._slices = terms.reshape(-1, num_words)

    def of(self, weights: np.ndarray) -> np.ndarray:
        """Compute the bit-sliced sums for each row of ``weights``."""
        shape = (self.width, len(weights), self._slices.shape[1])
        total = np.zeros(shape, np.uint64)
        carries = np.zeros(shape, np.uint64)
        bit_positions = np.arange(self.width)[:, None]
        # Carry-save addition: carries shift one slice per term and fully propagate only at the end.
        for start_offsets in self._terms(weights):
            term = self._slices.take(start_offsets + bit_positions, axis=0)
            generated_carries = total & term
            total ^= term
            np.bitwise_and(total, carries, out=term)
            total ^= carries
            np.bitwise_or(generated_carries[:-1], term[:-1], out=carries[1:])
        return _add_slices(total.swapaxes(0, 1), carries.swapaxes(0, 1))

    def _terms(self, weights: np.ndarray) -> np.ndarray:
        """Return the starting slice offset of each term, indexed by term and then by query."""
        shifts = np.arange(self.weight_bits, dtype=np.uint64)
        bits = np.abs(weights).view(np.uint64)[..., None] >> shifts & 1
        query, attribute, shift = np.nonzero(bits)
        signed_index = 2 * (attribute + 1) + (weights[query, attribute] < 0)
        term_counts = np.bincount(query, minlength=len(weights))
        offsets = np.zeros((term_counts.max(), len(weights)), np.intp)
        stride = self.weight_bits + self.width
        offsets[positions_within_segments(term_counts), query] = (
            signed_index * stride + self.weight_bits - shift
        )
        return offsets


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's top ``k`` eligible sums; earlier rows win ties.

    Scanning down from the sign slice, candidates become ``selected`` or stay ``tied`` with the k-th
    row. Rows still tied after the last slice equal the k-th sum and fill any remaining slots.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit in reversed(range(sums.shape[1])):
        higher = ~sums[:, bit] if bit == sums.shape[1] - 1 else sums[:, bit]
        candidates = selected | (tied & higher)
        within_k = _popcount(candidates)[:, None] <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~higher, higher)

    query, row = _find_set_bits(tied)
    keep_tied = (
        positions_within_segments(_popcount(tied)) < (k - _popcount(selected))[query]
    )
    selected_query, selected_row = _find_set_bits(selected)
    return np.concatenate([selected_query, query[keep_tied]]), np.concatenate(
        [selected_row, row[keep_tied]]
    )


def decode_sums(sums: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Decode the sums at the given query and row indices to integers."""
    width = sums.shape[1]
    bits = sums[query, :, row // 64] >> (row % 64).astype(np.uint64)[:, None] & 1
    left_aligned = (bits << np.arange(64 - width, 64, dtype=np.uint64)).sum(
        axis=1, dtype=np.uint64
    )
    return left_aligned.view(np.int64) >> (64 - width)


def _add_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left ^ right
    carry = np.zeros_like(left[:, 0])
    for bit in range(left.shape[1]):
        carry_out = (left[:, bit] & right[:, bit]) | (total[:, bit] & carry)
        total[:, bit] ^= carry
        carry = carry_out
    return total


def _negate_slices(slices: np.ndarray) -> np.ndarray:
    """Negate in two's complement by flipping every bit above the lowest set bit."""
    negated = slices.copy()
    negated[:, 1:] ^= np.bitwise_or.accumulate(slices, axis=1)[:, :-1]
    return negated


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    query, word = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[query, word].view(np.uint8), bitorder="little")
    )
    return query[bits // 64], word[bits // 64] * 64 + bits % 64
