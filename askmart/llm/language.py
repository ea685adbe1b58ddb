"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Texts are represented as unit vectors over hashed character n-grams. Spherical k-means fits several
centroids per language so that different registers and scripts are not averaged together. A text is
assigned the language of the most similar centroid by cosine, and rejected if it is too far from it.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    lit,
    row_number,
    size,
)

from askmart.llm.batches import (
    Batches,
    map_texts,
    split_batches,
    sum_over_batches,
    uniform_hash,
)
from askmart.sources.files import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
# Total weight split across a language's texts. Integers keep the sums order-independent.
_WEIGHT_PER_LANGUAGE = 1 << 48
# IDF smoothing: n-grams rarer than this get about the same weight, regardless of corpus size.
_MIN_DOC_FREQUENCY = 1 / 5_000
# Unit vectors are also summed as integers. This scale allows 2^35 texts before overflow.
_FIXED_POINT_SCALE = 1 << 28
# Number of histogram bins across which texts with the same feature count are spread.
_BINS_PER_SIZE = 64

_NGRAM_SCHEMA = "size int, gaps binary, counts binary"


class LanguageModel(NamedTuple):
    """Model parameters learned by ``fit_language_model``.

    Attributes:
        languages: the language of each centroid, in ascending order.
        centroids: a matrix with one unit-norm column per centroid.
        idf: the inverse document frequency of each feature.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int | None = None,
) -> LanguageModel:
    """Fit a language identification model on ``labelled_docs`` (``doc_id``, ``text``, ``lang``).

    Document frequencies and centroids are computed from all texts. N-grams are counted once and
    materialized for reuse across k-means iterations. ``sample_per_language`` optionally caps the
    texts clustered per language, sampled by id hash. Rows with no language or no letters add no
    n-grams, and empty input yields a model with no languages. To bound the model size, more than
    ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    sample_hash = uniform_hash("language sample", "doc_id").alias("draw")
    labelled_docs = labelled_docs.select(sample_hash, "text", "lang").filter(
        col("lang").isNotNull()
    )
    language_counts = labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    language_size = from_json(
        lit(json.dumps(dict(language_counts))), "map<string, long>"
    )[col("lang")]

    with materialized(
        map_texts(labelled_docs, _pack_ngrams, _NGRAM_SCHEMA, ["draw", "lang"])
    ) as ngrams:
        idf = _inverse_document_frequencies(ngrams, language_size)
        if sample_per_language is not None:
            ngrams = _sample_per_language(ngrams, language_size, sample_per_language)
        centroid_rows = _spherical_k_means(
            ngrams.filter("size > 0"), idf, centroids_per_language
        )
    centroid_rows.sort(key=lambda row: (row.lang, row.centroid))
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    centroids = np.ascontiguousarray(centroids.reshape(-1, _NUM_FEATURES).T)
    return LanguageModel([row.lang for row in centroid_rows], centroids, idf)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_distance: float = 0.8,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns and the language predicted from its full ``text``.

    Returns:
        lang_pred: the language of the nearest centroid, with ties broken alphabetically.
        score: the cosine similarity to that centroid, from 0 to 1.
        distance: 1 minus the ratio of the cosine to its upper bound for a text with the same number
            of distinct n-grams. Unlike the raw cosine, it does not penalize short texts.
        rejected: whether the distance exceeds ``max_distance``.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as are
    all texts if the model has no languages. Rows are scored independently, so duplicates are
    preserved and empty input returns no rows. Other columns are ignored, and result columns
    replace carried columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (*model, _cosine_upper_bounds(model.centroids))
    )

    def classify(texts: pa.Array) -> list[Sequence]:
        return list(
            zip(
                *[
                    _find_nearest_centroid(text, *broadcast_model.value)
                    for text in texts.to_pylist()
                ]
            )
        )

    scored = map_texts(
        docs, classify, "lang_pred string, score double, distance double", carry
    )
    is_rejected = (col("distance") > max_distance) | (col("score") == 0)
    return scored.withColumn("rejected", is_rejected)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed character n-grams and their counts, collapsing non-letters to single spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = is_letter.any()
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]

    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_SIZE):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    features = np.sort(np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS))
    is_boundary = np.ones(len(features) + 1, bool)
    is_boundary[1:-1] = features[1:] != features[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return features[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _pack_ngrams(texts: pa.Array) -> list[Sequence]:
    """Pack each text into its number of features, delta-encoded feature ids and their counts."""

    def pack(features: np.ndarray, counts: np.ndarray) -> tuple[int, bytes, bytes]:
        deltas = features.astype(np.uint16)
        deltas[1:] = features[1:] - features[:-1]
        count_dtype = np.min_scalar_type(counts.max(initial=0))
        return len(features), deltas.tobytes(), counts.astype(count_dtype).tobytes()

    return list(zip(*[pack(*_count_ngrams(text)) for text in texts.to_pylist()]))


def _unpack_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for deltas, counts in zip(batch["gaps"].to_pylist(), batch["counts"].to_pylist()):
        features = np.frombuffer(deltas, np.uint16).cumsum(dtype=np.intp)
        itemsize = len(counts) // len(features) if counts else 1
        yield features, np.frombuffer(counts, f"u{itemsize}")


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _find_nearest_centroid(
    text: str,
    languages: list[str],
    centroids: np.ndarray,
    idf: np.ndarray,
    upper_bounds: np.ndarray,
) -> tuple[str, float, float]:
    features, counts = _count_ngrams(text)
    if not len(features) or not languages:
        return UNDETERMINED, 0.0, 1.0
    cosines = _normalized_tfidf(features, counts, idf) @ centroids.take(
        features, axis=0
    )
    best_idx = cosines.argmax()
    relative_cosine = cosines[best_idx] / upper_bounds[len(features) - 1, best_idx]
    return (
        languages[best_idx],
        min(float(cosines[best_idx]), 1.0),
        max(1 - float(relative_cosine), 0.0),
    )


def _cosine_upper_bounds(centroids: np.ndarray) -> np.ndarray:
    """Return each centroid's maximum possible cosine with an n-feature vector, in row n - 1."""
    return np.sqrt(np.cumsum(np.sort(centroids**2, axis=0)[::-1], axis=0))


def _inverse_document_frequencies(
    ngrams: DataFrame, language_size: Column
) -> np.ndarray:
    """Compute language-balanced IDF, so a quote in a rare language does not dominate a text."""

    def add_doc_frequencies(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for (features, _), weight in zip(
            _unpack_ngrams(batch), batch["weight"].to_pylist()
        ):
            totals[features] += weight
            totals[-1] += weight

    weight = ceil(_WEIGHT_PER_LANGUAGE / language_size).alias("weight")
    weighted = ngrams.select("gaps", "counts", weight)
    totals = sum_over_batches(
        weighted, add_doc_frequencies, (_NUM_FEATURES + 1,), np.int64, sized_by="gaps"
    )
    return (1 - np.log(totals[:-1] / max(totals[-1], 1) + _MIN_DOC_FREQUENCY)).astype(
        np.float32
    )


def _sample_per_language(
    ngrams: DataFrame, language_size: Column, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows per language, filtering at scan time to reduce the shuffle."""
    sampled = ngrams.filter(col("draw") * language_size < max_rows)
    return sampled.withColumn("place", _row_number_within("lang")).filter(
        col("place") <= max_rows
    )


def _row_number_within(*keys: str) -> Column:
    return row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "gaps", "counts")
    )


def _spherical_k_means(ngrams: DataFrame, idf: np.ndarray, k: int) -> list[Row]:
    """Fit up to ``k`` unit-norm centroids per language, scanning the n-grams once per iteration."""
    centroids = _compute_centroids(_split_by_length(ngrams, k), idf)
    for _ in range(_KMEANS_ITERATIONS - 1):
        new_centroids = _compute_centroids(
            ngrams.select("lang", "gaps", "counts"), idf, centroids
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _split_by_length(ngrams: DataFrame, k: int) -> DataFrame:
    """Assign each text a ``part``: one of ``k`` quantile buckets by size within its language.

    A histogram locates the quantile boundaries, so only texts in boundary bins need sorting.
    """
    bin_id = col("size") * _BINS_PER_SIZE + floor(col("draw") * _BINS_PER_SIZE)
    binned = ngrams.withColumn("cell", bin_id)
    lang_window = Window.partitionBy("lang")
    bin_offset = F.sum("count").over(lang_window.orderBy("cell")) - col("count")
    boundary_ranks = [
        ceil(F.sum("count").over(lang_window) * (bucket + 1) / k) - bin_offset
        for bucket in range(k)
    ]
    histogram = (
        binned.groupBy("lang", "cell")
        .count()
        .withColumn("places", array(*boundary_ranks))
    )
    boundary_bins = histogram.withColumn("place", explode("places")).filter(
        "place BETWEEN 1 AND count"
    )
    boundaries_by_lang = dict(
        boundary_bins.groupBy("lang")
        .agg(collect_list(array("cell", "place")))
        .collect()
    )

    is_boundary_bin = col("cell").isin(
        [
            bin_idx
            for boundaries in boundaries_by_lang.values()
            for bin_idx, _ in boundaries
        ]
    )
    ranked = binned.filter(is_boundary_bin).withColumn(
        "place", _row_number_within("lang", "cell")
    )
    ranked = ranked.union(binned.filter(~is_boundary_bin).withColumn("place", lit(1)))
    boundary_map = from_json(
        lit(json.dumps(boundaries_by_lang)), "map<string, array<array<long>>>"
    )
    lower_boundaries = F.filter(
        boundary_map[col("lang")], lambda boundary: boundary < array("cell", "place")
    )
    return ranked.select("lang", "gaps", "counts", size(lower_boundaries).alias("part"))


def _compute_centroids(
    ngrams: DataFrame, idf: np.ndarray, centroids: Sequence[Row] = ()
) -> list[Row]:
    """Compute a unit-norm ``centroid`` per ``lang`` and ``cluster``, shuffling only partial sums.

    Each text is assigned to the nearest of its language's ``centroids``, or to its ``part`` if no
    centroids are given.
    """
    centroids_by_lang = defaultdict(list)
    for row in centroids:
        centroids_by_lang[row.lang].append(np.frombuffer(row.centroid, np.float32))
    centroid_matrices = {
        lang: np.stack(vectors, axis=1) for lang, vectors in centroids_by_lang.items()
    }

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
        for batch in split_batches(batches, "gaps"):
            texts = zip(batch["lang"].to_pylist(), _unpack_ngrams(batch))
            for i, (lang, (features, counts)) in enumerate(texts):
                weights = _normalized_tfidf(features, counts, idf)
                if centroid_matrices:
                    cluster = (
                        weights @ centroid_matrices[lang].take(features, axis=0)
                    ).argmax()
                else:
                    cluster = batch["part"][i].as_py()
                sums[lang, cluster][features] += np.rint(
                    weights * _FIXED_POINT_SCALE
                ).astype(np.int64)
        for (lang, cluster), total in sums.items():
            yield pa.record_batch(
                [[lang], [cluster], [total.tobytes()]], [*keys, "cells"]
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(partial_sum.as_buffer(), np.int64)
                for partial_sum in batch["cells"]
            )
        centroid = (total / np.linalg.norm(total)).astype(np.float32)
        yield batch.select(keys)[:1].append_column(
            "centroid", pa.array([centroid.tobytes()])
        )

    keys = ["lang", "cluster"]
    key_schema = "lang string, cluster long"
    clusters = ngrams.mapInArrow(
        compute_partial_sums, f"{key_schema}, cells binary"
    ).groupBy(keys)
    return sorted(
        clusters.applyInArrow(
            merge_partial_sums, f"{key_schema}, centroid binary"
        ).collect()
    )
