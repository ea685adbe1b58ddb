"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from askmart.llm.jobs import find_duplicate_groups
from askmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from askmart.llm.signatures import super_minhash
from askmart.llm.union_find import find_connected_components
from askmart.llm.words import RaggedArray, sizes_to_offsets
from askmart.sources.files import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_words import expected_shingles
from tests.support import collect_column_by_key, read_raw_rows


def brute_force_clusters(docs, shingle_size):
    shingles = {
        doc_id: expected_shingles(text, shingle_size)
        for doc_id, text in docs
        if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    ids = [doc_id for doc_id, _ in docs if doc_id is not None]
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in ids
    )


def compute_signatures(hash_sets, signature_size, **options):
    ragged = RaggedArray(
        np.concatenate(hash_sets),
        sizes_to_offsets(np.array([len(hashes) for hashes in hash_sets])),
    )
    return super_minhash(ragged, signature_size, **options)


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(0)
    hash_sets = [
        rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 30, 5_000, 300)
    ]
    assert (
        compute_signatures(hash_sets, 67)
        == compute_signatures(hash_sets, 67, stop_early=False)
    ).all()
    assert (
        compute_signatures(hash_sets, 67)[3]
        == compute_signatures(hash_sets[3:4], 67)[0]
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2_000, 50), np.uint64)
    estimates = (
        compute_signatures(unions[:, :45], 257)
        == compute_signatures(unions[:, 5:], 257)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / 257


@pytest.mark.parametrize("size", [5, 50])
def test_lsh_band_collisions_at_threshold_match_theory(size):
    unions = np.random.default_rng(2).integers(0, 2**64, (3_000, size), np.uint64)
    slot_matches = compute_signatures(unions, 257) == compute_signatures(
        unions[:, size // 5 :], 257
    )
    band_collisions = slot_matches[:, :252].reshape(-1, 42, 6).all(axis=2).sum(axis=1)
    assert band_collisions.mean() == pytest.approx(42 * 0.8**6, rel=0.02)
    assert band_collisions.min() > 0 and band_collisions.var() < 42 * 0.8**6 * (
        1 - 0.8**6
    )


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *[(1_200, leaf) for leaf in range(1_000, 1_200)]]
    edges_df = table(spark, "a long, b long", edges)
    components_df = find_connected_components(edges_df, materialize, links_at_once=90)
    expected = dict.fromkeys(chain, 100) | dict.fromkeys(range(1_000, 1_201), 1_000)
    assert collect_column_by_key(components_df, "doc_id", "component") == expected


@pytest.mark.usefixtures("tiny_pieces")
def test_skewed_groups_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(6)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    # Variants near the similarity threshold: many share LSH buckets with a group they do not belong to.
    texts = [base_text] * 60 + [
        replace_random_words(rng, base_text, rng.randint(1, 8)) for _ in range(240)
    ]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 4))
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:50_000] + generate_text(rng, 50_000),
    ]
    texts += [None, None, "", " \n", "One", "one\t", "É", "é"]
    texts += ["a b c d e", "a b c d e f", "a b c d"]
    docs = list(zip(rng.sample(range(-200, 10**12), len(texts)), texts))
    docs += [docs[0], docs[-1], (None, base_text)]

    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, docs), "bucket", "component", "kept"
    )
    groups = find_near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=2), docs_per_chunk=8
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_clusters(docs, 2)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    base_text = generate_text(rng, 300)
    rows = [
        (3, base_text),
        (2, replace_random_words(rng, base_text, 2)),
        (4, replace_random_words(rng, base_text, 30)),
    ] + [(5, None)] * 2
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows), "kept", "count")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, DOCS_SCHEMA, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, "documents")
    ]
    assert sorted(
        map(tuple, find_duplicate_groups(spark, sample_dir).collect())
    ) == brute_force_clusters(docs, 2)
