"""Latent semantic analysis of TF-IDF passages via distributed randomised SVD (Halko et al., 2011).

Texts are split into *blocks* of 16 words, and a passage is two consecutive blocks. Term frequency
is the number of those blocks that contain the term, which dampens repeated words. The passage
matrix stays on the executors; only its products with a thin matrix are collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from askmart.llm.batches import sum_over_batches
from askmart.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    positions_within_segments,
    hash_alphanumeric_tokens,
)
from askmart.operators.skew import repartition_small_input

BLOCK_WORDS = 16

# Words are hashed to term IDs of this many bits. One extra zero-weight term pads the blocks.
_TERM_BITS = 18
_PADDING_TERM_ID = 1 << _TERM_BITS
# Cap IDF so that terms rarer than one block in 10,000 get equal weight, regardless of corpus size.
_MAX_IDF = math.log(10_000)

# The embedding matrix has a row for each benchmark term and for the most frequent corpus terms.
# If the vocabulary exceeds the row limit, terms share rows.
_NUM_FREQUENT_TERMS = 2_048
_MAX_ROWS = 32_768

_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_PASSAGE_BATCH_SIZE = 512
_SUMMANDS = 32
_ROUNDING_TOLERANCE = 1e-6


class Blocks(NamedTuple):
    """Fixed-size word blocks for a batch of texts; passage i consists of blocks i and i + 1.

    Attributes:
        terms: the distinct term IDs in each block, padded to a fixed width.
        text, first_word: the index of each block's source text, and its word offset in that text.
    """

    terms: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, word_hashes: RaggedArray) -> "Blocks":
        """Split texts into blocks, padding each text to at least two blocks (one passage)."""
        word_counts = word_hashes.sizes()
        block_counts = np.maximum(-(-word_counts // BLOCK_WORDS), 2)
        terms = np.full((block_counts.sum(), BLOCK_WORDS), _PADDING_TERM_ID, np.int32)
        shifts = (
            sizes_to_offsets(block_counts)[:-1] * BLOCK_WORDS - word_hashes.offsets[:-1]
        )
        terms.ravel()[np.arange(word_counts.sum()) + np.repeat(shifts, word_counts)] = (
            to_term_ids(word_hashes.values)
        )
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING_TERM_ID
        text_indices = np.repeat(np.arange(len(word_counts)), block_counts)
        return cls(
            terms, text_indices, positions_within_segments(block_counts) * BLOCK_WORDS
        )

    def passages_of(self, word_hashes: RaggedArray) -> np.ndarray:
        """Return the index of the last passage containing each word used to build these blocks."""
        word_counts = word_hashes.sizes()
        block_offsets = sizes_to_offsets(np.bincount(self.text))
        block_indices = (
            np.repeat(block_offsets[:-1], word_counts)
            + positions_within_segments(word_counts) // BLOCK_WORDS
        )
        return np.minimum(block_indices, np.repeat(block_offsets[1:] - 2, word_counts))

    def inverse_norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each passage's inverse L2 norm, or 0 if it is empty or spans two texts."""
        passage_terms = np.sort(np.hstack([self.terms[:-1], self.terms[1:]]), axis=1)
        squared_idf = np.square(idf.take(passage_terms))
        cross_terms = np.einsum(
            "ij,ij->i",
            squared_idf[:, 1:],
            passage_terms[:, 1:] == passage_terms[:, :-1],
        )
        norms = np.sqrt(squared_idf.sum(axis=1) + 2 * cross_terms)
        is_passage = (self.text[:-1] == self.text[1:]) & (norms > 0)
        return np.divide(1, norms, out=np.zeros_like(norms), where=is_passage)


class LatentSpace(NamedTuple):
    """Per-term ``idf`` weights and ``rows`` indexing the weighted embeddings in ``vectors``."""

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def rows_of(self, blocks: Blocks) -> RaggedArray:
        """Return each block's embedding row indices, skipping out-of-vocabulary terms."""
        rows = self.rows.take(blocks.terms)
        return RaggedArray(
            rows[rows > 0], sizes_to_offsets(np.count_nonzero(rows, axis=1))
        )

    def project(self, blocks: Blocks) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        block_vectors = _segment_sum(self.vectors, self.rows_of(blocks))
        return (block_vectors[:-1] + block_vectors[1:]) * blocks.inverse_norms(
            self.idf
        )[:, None]


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit word hashes to term IDs using their high bits."""
    return (word_hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int32)


def count_block_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the blocks containing each term; the last element is the total block count."""

    def accumulate_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        terms = Blocks.of(hash_alphanumeric_tokens(batch["text"])).terms
        np.add.at(totals, terms[terms != _PADDING_TERM_ID], 1)
        totals[_PADDING_TERM_ID] += len(terms)

    return sum_over_batches(
        repartition_small_input(docs.select("text")),
        accumulate_counts,
        (_PADDING_TERM_ID + 1,),
        np.int64,
    )


def fit_latent_space(
    docs: DataFrame, benchmark: DataFrame, frequencies: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a latent space to the top ``rank`` components of the benchmark and corpus passages.

    The corpus is downweighted so that its total weight does not exceed the benchmark's.
    ``frequencies`` is the result of ``count_block_frequencies(docs)``.
    """
    idf = np.minimum(
        np.log((frequencies[_PADDING_TERM_ID] + 2) / (frequencies + 1)), _MAX_IDF
    )
    idf[_PADDING_TERM_ID] = 0
    idf = idf.astype(np.float32)

    benchmark_frequencies = count_block_frequencies(benchmark)
    frequent_terms = np.argsort(-frequencies[:_PADDING_TERM_ID], kind="stable")[
        :_NUM_FREQUENT_TERMS
    ]
    vocabulary = np.union1d(
        np.flatnonzero(benchmark_frequencies[:_PADDING_TERM_ID]), frequent_terms
    )
    rows = np.zeros(_PADDING_TERM_ID + 1, np.int32)
    rows[vocabulary] = np.arange(len(vocabulary)) % _MAX_ROWS + 1

    row_weights = np.zeros((rows.max() + 1, 1), np.float32)
    row_weights[rows[vocabulary], 0] = idf[vocabulary]

    corpus_weight = math.sqrt(
        min(
            benchmark_frequencies[_PADDING_TERM_ID]
            / max(frequencies[_PADDING_TERM_ID], 1),
            1.0,
        )
    )
    corpus = repartition_small_input(docs.select("text")).withColumn(
        "weight", lit(corpus_weight)
    )
    texts = benchmark.select("text", lit(1.0).alias("weight")).union(corpus)
    basis = _randomized_svd(texts, idf, rows, row_weights, rank)
    return LatentSpace(idf, rows, basis * row_weights)


def _randomized_svd(
    texts: DataFrame,
    idf: np.ndarray,
    rows: np.ndarray,
    row_weights: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Compute right singular vectors of the passage matrix A by randomised subspace iteration.

    The last pass also yields singular values via the Nyström approximation (Algorithm 5.5).
    Each vector is divided by its singular value if that exceeds 1, the norm of a single passage.
    Otherwise the components for common words would dominate and make all passages look similar.
    """
    shape = (rows.max() + 1, rank + _OVERSAMPLING)
    sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = (
            _gram_times(texts, LatentSpace(idf, rows, basis * row_weights))
            * row_weights
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    factor = sketch @ (
        eigenvectors
        / np.sqrt(
            np.maximum(eigenvalues, _ROUNDING_TOLERANCE * eigenvalues.max(initial=1))
        )
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return (singular_vectors / np.maximum(singular_values, 1))[:, :rank]


def _gram_times(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Project all passages into ``space`` and accumulate the projections by term row.

    Once scaled by the row weights, this equals ``A.T @ A @ X`` for a thin matrix X. It takes one
    pass over the texts and two vector additions per word, regardless of the number of rows.
    """

    def accumulate_product(product: np.ndarray, batch: pa.RecordBatch) -> None:
        blocks = Blocks.of(hash_alphanumeric_tokens(batch["text"]))
        scales = (
            blocks.inverse_norms(space.idf)
            * batch["weight"].to_numpy()[blocks.text[:-1]]
        )
        rows = space.rows_of(blocks)
        block_vectors = _segment_sum(space.vectors, rows)
        passage_vectors = block_vectors[:-1] + block_vectors[1:]
        passage_vectors *= np.square(scales, dtype=np.float32)[:, None]
        block_vectors[0], block_vectors[-1] = passage_vectors[0], passage_vectors[-1]
        np.add(passage_vectors[:-1], passage_vectors[1:], out=block_vectors[1:-1])
        row_order = np.argsort(
            rows.values.astype(np.min_scalar_type(_MAX_ROWS)), kind="stable"
        )
        block_indices = np.repeat(np.arange(len(block_vectors)), rows.sizes())[
            row_order
        ]
        counts = np.bincount(rows.values)
        active_rows = np.flatnonzero(counts)
        product[active_rows] += _segment_sum(
            block_vectors,
            RaggedArray(block_indices, sizes_to_offsets(counts[active_rows])),
        )

    return sum_over_batches(texts, accumulate_product, space.vectors.shape, np.float32)


def _segment_sum(vectors: np.ndarray, indices: RaggedArray) -> np.ndarray:
    """Sum the rows of ``vectors`` selected by each segment of ``indices``.

    Adding the n-th vector is vectorised across segments, which is many times faster than NumPy's
    ``add.at``. Long segments are split into chunks to limit the number of iterations.
    """
    chunk_counts = np.maximum(-(-indices.sizes() // _SUMMANDS), 1)
    starts = (
        np.repeat(indices.offsets[:-1], chunk_counts)
        + positions_within_segments(chunk_counts) * _SUMMANDS
    )
    sizes = np.diff(starts, append=indices.offsets[-1])
    longest_first = np.argsort(-sizes)
    sums = np.empty((len(starts), vectors.shape[1]), np.float32)
    for batch_offset in range(0, len(starts), _PASSAGE_BATCH_SIZE):
        batch = longest_first[batch_offset : batch_offset + _PASSAGE_BATCH_SIZE]
        batch_starts = starts[batch]
        lengths = sizes[batch]
        batch_sums = np.zeros_like(sums[: len(batch)])
        for position in range(lengths[0]):
            row_indices = indices.values[batch_starts[lengths > position] + position]
            batch_sums[: len(row_indices)] += vectors.take(row_indices, axis=0)
        sums[batch] = batch_sums
    if len(starts) == len(chunk_counts):
        return sums
    chunk_offsets = sizes_to_offsets(chunk_counts)
    for segment in np.flatnonzero(chunk_counts > 1):
        sums[chunk_offsets[segment]] = sums[
            chunk_offsets[segment] : chunk_offsets[segment + 1]
        ].sum(axis=0)
    return sums[chunk_offsets[:-1]]
