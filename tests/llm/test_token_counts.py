"""Tests comparing incremental token counts with a full re-encoding of the edited text."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from askmart.llm.segment_tree import SegmentTree
from askmart.llm.token_counts import apply_edits, build_trees
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key

EDITS_SCHEMA = "doc_id long, edit_id long, start long, removed long, inserted string"

# Fragments that are split or merged in unusual ways during pre-tokenization.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    " ",
    "'",
    "s",
    "ll",
    "the",
    "42",
    ".",
    "é",
    "漢",
    "😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
EDIT_STRATEGY = st.tuples(st.integers(-3, 90), st.integers(-1, 30), TEXT_STRATEGY)


def apply_text_edit(text: str, start: int, removed: int, inserted: str) -> str:
    start = max(start, 0)
    return text[:start] + inserted + text[start + max(removed, 0) :]


@settings(deadline=None, max_examples=500)
@given(
    text=TEXT_STRATEGY,
    edits=st.lists(EDIT_STRATEGY, max_size=8),
    size=st.integers(1, 12),
)
def test_root_counts_match_full_encoding_after_each_edit(tokenizer, text, edits, size):
    def count_tokens(segment):
        return len(tokenizer.encode_ordinary(segment))

    tree = SegmentTree.of(text, count_tokens, size)
    for edit in [(0, 0, ""), *edits]:
        tree.edit(*edit, count_tokens, size)
        text = apply_text_edit(text, *edit)
        assert "".join(tree.segments) == text
        assert (tree.chars[1], tree.tokens[1]) == (len(text), count_tokens(text))
        assert SegmentTree.restore(text, tree.chars, tree.tokens) == tree


def test_editing_persisted_trees_reencodes_only_affected_segments(
    spark, tokenizer, tmp_path
):
    rng = random.Random(4)
    texts = {
        0: generate_text(rng, 200_000),
        1: generate_text(rng, 300),
        2: "untouched <|endoftext|>",
    }
    trees = build_trees(table(spark, DOCS_SCHEMA, texts.items()), tokenizer)
    for day in range(2):
        edits = [
            (
                doc_id,
                rng.randrange(len(texts[doc_id])),
                rng.randrange(9),
                generate_text(rng, 1),
            )
            for doc_id in [0] * 5 + [1] * 500
        ]
        for doc_id, *edit in edits:
            texts[doc_id] = apply_text_edit(texts[doc_id], *edit)
        rows = [
            (doc_id, edit_id, *edit) for edit_id, (doc_id, *edit) in enumerate(edits)
        ]
        rng.shuffle(rows)
        apply_edits(trees, table(spark, EDITS_SCHEMA, rows), tokenizer).write.parquet(
            f"{tmp_path}/{day}"
        )
        trees = spark.read.parquet(f"{tmp_path}/{day}")

    assert collect_column_by_key(trees, "doc_id", "text") == texts
    expected = {
        doc_id: len(tokenizer.encode_ordinary(text)) for doc_id, text in texts.items()
    }
    assert collect_column_by_key(trees, "doc_id", "n_tokens") == expected
    reencoded_chars = collect_column_by_key(trees, "doc_id", "reencoded_chars")
    assert 0 < reencoded_chars[0] < 3_000 and reencoded_chars[2] == 0


def test_handles_edge_case_documents_and_edits(spark, tokenizer):
    docs = [(1, None), (2, "ab"), (2, "ab"), (3, "gone"), (None, "no id")]
    edits = [(1, 1, None, None, "new"), (1, 1, None, None, "new"), (None, 1, 0, 9, "x")]
    edits += [
        (2, 5, 99, 0, "z"),
        (2, 5, 99, 0, "y"),
        (2, None, -4, 1, None),
        (3, 1, 0, 99, ""),
    ]
    edits += [(404, 1, 0, 0, "no document")]
    trees = build_trees(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, docs), "n_tokens"), tokenizer
    )
    edits_df = with_conflicting_columns(
        table(spark, EDITS_SCHEMA, edits), "text", "edit"
    )
    result = apply_edits(
        with_conflicting_columns(trees, "edit", "n_edits"), edits_df, tokenizer
    ).orderBy("doc_id")
    assert [(row.text, row.n_tokens, row.n_edits) for row in result.collect()] == [
        (text, len(tokenizer.encode_ordinary(text)), n_edits)
        for text, n_edits in [("no id", 0), ("new", 1), ("byz", 3), ("byz", 3), ("", 1)]
    ]
    assert apply_edits(trees.limit(0), edits_df, tokenizer).collect() == []
    unedited = apply_edits(trees, edits_df.limit(0), tokenizer)
    assert unedited.filter("n_tokens = n_tokens_before").count() == 5
