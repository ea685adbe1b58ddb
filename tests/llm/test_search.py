"""Tests comparing bit-sliced top-k search with a brute-force integer implementation."""

import math
import random

import numpy as np
import pytest

from askmart.llm import bit_slices, search
from askmart.llm.jobs import find_nearest_embeddings
from tests.llm.support import table, with_conflicting_columns
from tests.support import read_raw_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, k, every):
    quantised = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for query_id, query in (row for row in quantised if row[0] % every == 0):
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in quantised
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def collect_search_results(embeddings, k, every):
    vectors = search.quantise(embeddings)
    index = search.build_index(vectors, rows_per_segment=70)
    neighbours = search.top_k(
        index, vectors.filter(f"vec_id % {every} = 0"), k, queries_per_block=20
    )
    return sorted(map(tuple, neighbours.collect()))


@pytest.mark.parametrize("limit", [1, 40, 2**28])
def test_bit_sliced_sums_and_top_k_match_matrix_product(limit):
    rng = np.random.default_rng(limit)
    rows, weights = (rng.integers(-limit, limit + 1, (count, 9)) for count in (203, 5))
    width = bit_slices.required_slice_count(9 * limit**2)
    bits = bit_slices.required_slice_count(limit)
    sums = bit_slices.WeightedSums(bit_slices.slice_attributes(rows), width, bits).of(
        weights
    )
    query_idx, row_idx = bit_slices.top_k_rows(
        sums, bit_slices.pack_bitmaps(np.ones((5, 203), bool)), 7
    )

    scores = weights @ rows.T
    assert (
        bit_slices.decode_sums(sums, query_idx, row_idx) == scores[query_idx, row_idx]
    ).all()
    for i in range(5):
        assert sorted(row_idx[query_idx == i]) == sorted(
            np.argsort(-scores[i], kind="stable")[:7]
        )


def test_multi_segment_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(-50, 150)]
    rows += [(i, [0.9] * 6) for i in range(150, 250)]
    rows += [
        (300, None),
        (305, [0.1, None]),
        (310, [math.nan]),
        (315, [-math.inf]),
        (None, [1.0]),
    ]
    rows += [(320, []), (325, [0.0] * 6), (330, [0.5] * 9), (335, [3e6, -2e6]), rows[1]]
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "vector", "segment", "score"
    )
    assert collect_search_results(embeddings, k=12, every=5) == brute_force_neighbours(
        rows, k=12, every=5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_k_exceeds_row_count(spark, count):
    rows = [(i, [i - 1.0]) for i in range(count)]
    assert collect_search_results(
        table(spark, EMBEDDINGS_SCHEMA, rows), k=20, every=1
    ) == brute_force_neighbours(rows, 20, 1)


def test_component_exceeding_int64_does_not_corrupt_other_scores(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 3e38]), (3, [0.25, -3e38])]
    assert collect_search_results(
        table(spark, EMBEDDINGS_SCHEMA, rows), k=2, every=2
    ) == brute_force_neighbours(rows, 2, 2)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_raw_rows(sample_dir, "embeddings")
    ]
    neighbours = find_nearest_embeddings(spark, sample_dir)
    assert [data_type for _, data_type in neighbours.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, neighbours.collect())) == brute_force_neighbours(
        rows, k=20, every=20
    )
