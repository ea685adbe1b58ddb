"""Tests for token hashing, shingling and batched text processing."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from askmart.llm.batches import map_texts, split_batches, sum_over_batches
from askmart.llm.words import (
    hash_alphanumeric_tokens,
    build_shingle_sets,
    hash_whitespace_tokens,
)
from tests.llm.support import DOCS_SCHEMA, table, with_conflicting_columns
from tests.support import rows_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé😀\0 \t\n ", max_size=40), min_size=1, max_size=6
)


def expected_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashing_preserves_shingle_set_intersection_sizes(texts, width):
    hashed = build_shingle_sets(
        hash_whitespace_tokens(pa.array(texts, pa.string())), width
    ).runs()
    expected = [expected_shingles(text, width) for text in texts]
    assert [hashes.tolist() for hashes in hashed] == [
        sorted(set(hashes.tolist())) for hashes in hashed
    ]
    overlaps = [len(np.intersect1d(a, b)) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def test_token_hash_depends_on_every_byte_and_chunk_order():
    texts = [
        "x" * 999 + "a",
        "x" * 999 + "b",
        "aaaaaaaabbbbbbbb",
        "bbbbbbbbaaaaaaaa",
        "a",
        "a\0",
    ]
    assert len(set(hash_whitespace_tokens(pa.array(texts)).values)) == len(texts)


def test_alphanumeric_tokens_ignore_case_and_punctuation_and_split_cjk_characters():
    punctuated, plain = hash_alphanumeric_tokens(
        pa.array(["“GROSSE” Été—2,漢字!", "große été 2 漢 字"])
    ).runs()
    assert punctuated.tolist() == plain.tolist() and len(plain) == 5


def test_splits_batches_by_size_without_splitting_texts():
    texts = [None, "a" * 3_000_000, *["b" * 1_000] * 2_000]
    batches = list(split_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) < 500


def test_computed_column_replaces_passthrough_column_with_same_name(spark):
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [(1, None), (2, "abc")]), "SIZE", "a.b"
    )
    result = map_texts(
        docs, lambda texts: [pc.utf8_length(texts)], "size int", docs.columns
    )
    assert rows_of(result.orderBy("doc_id")) == [
        {"doc_id": 1, "text": None, "a.b": "clash", "size": 0},
        {"doc_id": 2, "text": "abc", "a.b": "clash", "size": 3},
    ]


def test_sums_arrays_across_partitions(spark):
    def add_row_count(totals, batch):
        totals += len(batch)

    texts = spark.range(0, 100, 1, 5).selectExpr("string(id) AS text")
    assert (
        sum_over_batches(texts, add_row_count, (3, 50), np.int64).tolist()
        == [[100] * 50] * 3
    )
    assert not sum_over_batches(texts.limit(0), add_row_count, (3,), np.int64).any()
