"""Tokenize batches of texts into 64-bit hashes of words and word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Lookup tables that flag which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

_CHUNK_BYTES = 8


class RaggedArray(NamedTuple):
    """One segment of ``values`` per text; segment i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each segment."""
        return np.diff(self.offsets)

    def runs(self) -> list[np.ndarray]:
        """Return a view of each segment."""
        offsets = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    return _hash_words(pc.ascii_lower(texts), _NOT_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Hash lowercased alphanumeric tokens. Scripts without spaces are tokenized by character."""
    texts = pc.utf8_lower(texts)
    split_pattern = f"{_NON_ASCII_SEPARATOR}|({_UNSPACED_SCRIPT})"
    texts = pc.replace_substring_regex(texts, split_pattern, r" \1 ")
    # Case-fold "ß" to "ss", since its uppercase form is "SS".
    return _hash_words(pc.replace_substring(texts, "ß", "ss"), _ALPHANUMERIC)


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingles. A shorter text is one shingle."""
    lengths = words.sizes()
    # Zero-pad each text so that no shingle crosses into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for position in range(1, width):
        hashes *= GOLDEN_RATIO
        hashes += padded[position : position + len(hashes)]

    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    segments = [
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]
    shingles = np.concatenate(segments)
    offsets = sizes_to_offsets(counts)
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence)
    return RaggedArray(shingles[unique_idx[:-1]], np.searchsorted(unique_idx, offsets))


def _hash_words(texts: pa.Array, is_word_byte: bytes) -> RaggedArray:
    # Padding separates the texts and keeps full-chunk reads in bounds at the end of any word.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * _CHUNK_BYTES
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = padded.buffers()[2].to_pybytes()[: text_offsets[-1]]
    word_mask = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))

    def hash_chunks(
        byte_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        remaining_bytes = remaining_bytes.astype(np.uint64)
        excess_bits = (_CHUNK_BYTES - np.minimum(remaining_bytes, _CHUNK_BYTES)) * 8
        return mix64(
            (chunks[byte_offsets] << excess_bits) + remaining_bytes * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
    extra_chunks = (lengths[long_word_idx] - 1) // _CHUNK_BYTES
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = (positions_within_segments(extra_chunks) + 1) * _CHUNK_BYTES
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return RaggedArray(hashes, np.searchsorted(starts, text_offsets))
