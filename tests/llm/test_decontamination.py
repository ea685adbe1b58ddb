"""Decontamination tests using injected synthetic benchmark items and a brute-force baseline."""

import random
import re
from collections import Counter
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmart.llm import alignment, latent
from askmart.llm.decontamination import (
    COPY,
    PARAPHRASE,
    MatchCriteria,
    find_contamination,
)
from askmart.llm.jobs import find_benchmark_contamination
from askmart.llm.weight_index import WeightedWordIndex
from askmart.llm.words import mix64, hash_alphanumeric_tokens
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)
from tests.support import read_raw_rows

ITEMS_SCHEMA = "item_id long, text string"
WORDS_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


def collect_matches(result_df):
    rows = result_df.collect()
    return {
        (row.doc_id, match.item_id): match.kind for row in rows for match in row.matches
    }


@settings(deadline=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_lcs_length_matches_dynamic_programming(item, region):
    lengths = np.zeros((len(item) + 1, len(region) + 1), int)
    for i, j in np.ndindex(len(item), len(region)):
        extended = lengths[i, j] + (item[i] == region[j])
        lengths[i + 1, j + 1] = max(extended, lengths[i, j + 1], lengths[i + 1, j])
    assert alignment.lcs_length(item, region) == lengths[-1, -1]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), max_size=4),
    WORDS_STRATEGY,
    st.integers(1, 9),
)
def test_weighted_word_index_has_no_false_negatives(items, text, span):
    hashes = mix64(np.arange(10, dtype=np.uint64))
    weights = [
        {int(hashes[i]): (i + 1) / (sum(word_ids) + len(word_ids)) for i in word_ids}
        for word_ids in items
    ]
    index = WeightedWordIndex(dict(enumerate(weights)), np.full(4, span), 0.5)
    words = hashes[text]
    hits = set(index.find(words))
    for item, start in np.ndindex(len(items), len(text)):
        if (
            alignment.matched_word_weight(
                weights[item], set(words[start : start + span].tolist())
            )
            >= 0.5
        ):
            assert any(
                (position, item) in hits for position in range(start, start + span)
            )


def test_randomised_latent_space_approximates_exact_svd(spark):
    rng = random.Random(12)
    topics = [generate_text(rng, 32) for _ in range(10)]
    texts = [replace_random_words(rng, topic, 6) for topic in topics * 15]
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(texts)).repartition(3)
    docs = table(spark, DOCS_SCHEMA, [])
    space = latent.fit_latent_space(
        docs, benchmark, latent.count_block_frequencies(docs), 10
    )

    blocks = latent.Blocks.of(hash_alphanumeric_tokens(pa.array(texts)))
    matrix = space._replace(
        vectors=np.eye(len(space.vectors))[:, 1:] * space.idf[0]
    ).project(blocks)
    assert np.square(matrix).sum() == pytest.approx(len(texts), rel=1e-4)
    svd_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:10]).sum()
    directions = space.vectors[1:] / np.linalg.norm(space.vectors, axis=0)
    assert np.square(matrix @ directions).sum() == pytest.approx(svd_energy, rel=0.01)


def test_gram_product_matches_dense_product_over_all_passages(spark):
    rng = random.Random(22)
    texts = [generate_text(rng, rng.randrange(300)) for _ in range(200)]
    weights = np.array([rng.choice([0.5, 1.0]) for _ in texts])
    docs = table(spark, "text string, weight double", zip(texts, weights)).repartition(
        3
    )
    space = latent.fit_latent_space(
        docs, docs.limit(5), latent.count_block_frequencies(docs), 4
    )

    blocks = latent.Blocks.of(hash_alphanumeric_tokens(pa.array(texts)))
    matrix = space._replace(vectors=np.eye(len(space.vectors))[:, 1:]).project(blocks)
    matrix = matrix * weights[blocks.text[:-1], None]
    expected = matrix.T @ (matrix @ space.vectors[1:])
    assert latent._gram_times(docs, space)[1:] == pytest.approx(
        expected, rel=1e-4, abs=1e-5
    )


def test_cosine_similarity_is_independent_of_doc_ids_in_large_corpus(spark):
    rng = random.Random(23)
    items = [generate_text(rng, 40) for _ in range(10)]
    texts = [
        f"{generate_text(rng, 50)} {replace_random_words(rng, item, 8)}"
        for item in items
    ]
    texts += [generate_text(rng, 4_000) for _ in range(200)]
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(items))

    def compute_cosines(first_id):
        result_df = find_contamination(
            table(spark, DOCS_SCHEMA, enumerate(texts, first_id)), benchmark
        )
        return {
            match.item_id: match.cosine
            for row in result_df.collect()
            for match in row.matches
        }

    baseline = compute_cosines(0)
    assert len(baseline) == len(items) and compute_cosines(1_000) == pytest.approx(
        baseline, abs=1e-4
    )


def test_detects_copies_and_paraphrases_but_not_near_misses(spark):
    rng = random.Random(13)
    questions = [generate_text(rng, 34) for _ in range(30)]
    answers = [generate_text(rng, 6, "or") for _ in range(30)]
    items = [f"{question} {answer}" for question, answer in zip(questions, answers)]
    items.append(short_item := generate_text(rng, 15, "or"))
    injected_texts = [
        items[0],
        "!! ".join(items[1].upper().split()),
        f"{replace_random_words(rng, questions[2], 15)} {answers[2]}",
        " ".join(items[3].split()[5:25]),
        f"{items[4]} {generate_text(rng, 100_000)} {items[5]}",
        replace_random_words(rng, questions[6], 12),
        " ".join(sorted(items[7].split())),
        "too short",
        *[""] * 60,
        *[short_item] * 40,
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {text} {generate_text(rng, 50)}"
        for text in injected_texts
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, items[8]), (200, None), (201, "")]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "matches", "weight", "contaminated"
    )
    edge_case_items = [(0, items[0]), (40, None), (41, "too short")]
    benchmark = table(spark, ITEMS_SCHEMA, [*enumerate(items), *edge_case_items])

    expected = dict.fromkeys([(0, 0), (1, 1), (3, 3), (4, 4), (4, 5), (None, 8)], COPY)
    expected |= {
        (doc_id, 30): COPY
        for doc_id, text in enumerate(injected_texts)
        if text == short_item
    }
    for max_rank in (512, 8):
        result_df = find_contamination(docs, benchmark, max_rank=max_rank).cache()
        assert collect_matches(result_df) == expected | {(2, 2): PARAPHRASE}
        assert (result_df.count(), result_df.filter("contaminated").count()) == (
            len(rows),
            47,
        )
        result_df.unpersist()


def test_chunked_search_keeps_matches_per_row_without_persisting_text(spark):
    rng = random.Random(17)
    items = [generate_text(rng, 40) for _ in range(24)]
    # Rows with duplicate or null IDs contain different benchmark items.
    rows = [
        (i % 2 or None, f"{generate_text(rng, 40)} {item}")
        for i, item in enumerate(items)
    ]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*rows, *rows, (1, None)]), "row", "earlier"
    )
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(items))

    result_df = find_contamination(docs, benchmark, carry=docs.columns, max_rank=4)
    assert result_df.columns == [*docs.columns, "matches", "contaminated"]
    match_counts = Counter(
        (row.text, *[match.item_id for match in row.matches])
        for row in result_df.collect()
    )
    assert match_counts == {
        (text, item_id): 2 for item_id, (_, text) in enumerate(rows)
    } | {(None,): 1}
    assert "text" not in spark.read.parquet(*result_df.inputFiles()).columns


def test_paraphrased_question_is_flagged_only_when_answer_is_present(spark):
    rng = random.Random(14)
    question = generate_text(rng, 40)
    paraphrase = " ".join(
        "so" if i % 3 == 0 else word for i, word in enumerate(question.split())
    )
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(1, f"{paraphrase} It is Quuxville."), (2, f"{paraphrase} Nobody knows.")],
    )
    docs = docs.union(
        table(spark, DOCS_SCHEMA, [(3, generate_text(rng, 20_000, "or"))])
    )
    benchmark = table(
        spark, f"{ITEMS_SCHEMA}, answer string", [(7, question, "quuxville")]
    )
    assert collect_matches(find_contamination(docs, benchmark)) == {(1, 7): PARAPHRASE}


def test_retrieval_has_high_recall_against_exhaustive_search(spark, data_root):
    rng = random.Random(15)
    items = read_raw_rows(data_root / "sf0.1", "benchmark")
    contexts = [
        row["text"].split()[:60]
        for row in read_raw_rows(data_root / "sf0.01", "documents")[:100]
    ]
    leaks = [
        replace_random_words(rng, item["text"], len(item["text"].split()) // 4)
        for item in items
    ]
    texts = [
        " ".join([*context[:30], leak, *context[30:]])
        for context, leak in zip(contexts, leaks)
    ]
    docs = table(spark, DOCS_SCHEMA, enumerate(texts))
    benchmark = spark.read.parquet(str(data_root / "sf0.1" / "benchmark.parquet"))

    exhaustive = collect_matches(
        find_contamination(docs, benchmark, MatchCriteria(cosine=-np.inf))
    )
    retrieved = collect_matches(find_contamination(docs, benchmark))
    assert len(exhaustive) > 80 and all(
        doc_id == item_id for doc_id, item_id in exhaustive
    )
    assert len(retrieved.keys() & exhaustive.keys()) >= 0.95 * len(exhaustive)


def test_ngram_overlap_matches_exhaustive_search_at_every_offset(spark):
    rng = random.Random(18)
    items = [generate_text(rng, 50) for _ in range(3)]
    ngrams = [
        (item_id, " ".join(item.split()[start : start + length]))
        for length, (item_id, item) in zip(range(13, 17), cycle(enumerate(items)))
        for start in range(50 - length + 1)
    ]
    cases = [
        (
            item_id,
            f"{generate_text(rng, offset)} {ngram} {generate_text(rng, rng.choice([0, 40]))}",
        )
        for item_id, ngram in ngrams
        for offset in range(2 * latent.BLOCK_WORDS)
    ]
    # Neither a 12-word overlap nor an overlap split across two documents counts as a copy.
    item_words = items[0].split()
    texts = [
        *[text for _, text in cases],
        " ".join(item_words[:12]),
        " ".join(item_words[12:24]),
    ]
    docs = table(spark, DOCS_SCHEMA, enumerate(texts))
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(items))

    expected = {(doc_id, item_id): COPY for doc_id, (item_id, _) in enumerate(cases)}
    for criteria in (
        MatchCriteria(),
        MatchCriteria(cosine=-np.inf),
        MatchCriteria(cosine=np.inf),
    ):
        assert (
            collect_matches(find_contamination(docs, benchmark, criteria)) == expected
        )


@pytest.mark.parametrize("criteria", [MatchCriteria(), MatchCriteria(cosine=np.inf)])
def test_paraphrase_requires_suffix_match_only_for_explicit_answer(spark, criteria):
    rng = random.Random(19)
    # Replace frequent words so that every paraphrase retains over half of its item's weight.
    frequent_words = [f"often{i}" for i in range(16)]
    items, leaks = [], []
    for length, percent in product((16, 30, 60, 200), (30, 40, 50)):
        positions = rng.sample(range(length - 4), length * percent // 100 - 4)
        replaced = {*positions, *range(length - 4, length)}
        leak = [f"item{len(items)}word{i}" for i in range(length)]
        item = [
            frequent_words[i % 16] if i in replaced else word
            for i, word in enumerate(leak)
        ]
        items.append(" ".join([*item[:-3], *[f"{word}end" for word in leak[-3:]]]))
        leaks.append(" ".join(leak))
    scattered_text = " and so on and on ".join(leaks[2].split())
    texts = [
        f"{generate_text(rng, rng.randrange(90))} {text} {generate_text(rng, 50)}"
        for text in leaks
    ]
    docs = table(
        spark,
        DOCS_SCHEMA,
        enumerate([*texts, scattered_text, " ".join(frequent_words * 2_000)]),
    )
    rows = [
        *[(i, item, None) for i, item in enumerate(items)],
        (99, items[5], "quuxville"),
    ]
    benchmark = table(spark, f"{ITEMS_SCHEMA}, answer string", rows)

    matches = collect_matches(find_contamination(docs, benchmark, criteria))
    assert matches.keys() == {(i, i) for i in range(len(items))}


def test_match_with_large_gap_must_meet_cosine_threshold(spark):
    item = [f"word{i}" for i in range(20)]
    gapped_item = [*item[:4], generate_text(random.Random(21), 35), *item[11:]]
    docs = table(
        spark, DOCS_SCHEMA, [(1, " ".join(gapped_item)), (2, " ".join(item[4:11]))]
    )
    benchmark = table(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    for cosine, expected in [(-np.inf, {(1, 7): PARAPHRASE}), (np.inf, {})]:
        assert (
            collect_matches(find_contamination(docs, benchmark, MatchCriteria(cosine)))
            == expected
        )


def test_short_items_match_in_full_unless_overlap_could_be_coincidental(spark):
    rng = random.Random(20)
    question = "is it this one or that one"
    rare_phrase = "zorbling quuxes of Frobnia"
    items = [
        (0, question, "so"),
        (1, rare_phrase, None),
        (2, "and then", "no"),
        (3, "what is it", None),
        (4, "Wibbleton", "Plugh Xyzzy"),
        (5, "is that one so or is this", "this"),
    ]
    leaks = [
        (0, f"{question}? So."),
        (0, f"{question}? The answer: so."),
        (1, "ZORBLING quuxes, of Frobnia!"),
        (2, "And then? No."),
        (4, "Wibbleton, home of Plugh Xyzzy"),
        (5, "Is that one so, or is this? This."),
    ]
    near_misses = [
        question,
        "is it that one or this one? So.",
        "zorbling quuxes of old Frobnia",
        "and then there was no more",
        "what is it",
        "Wibbleton",
        items[5][1],
    ]
    snippets = [*leaks, *[(None, text) for text in near_misses]]
    cases = [
        (
            item_id,
            f"{generate_text(rng, prefix_len)} {text} {generate_text(rng, suffix_len)}",
        )
        for (item_id, text), prefix_len, suffix_len in product(
            snippets, range(33), (0, 40)
        )
    ]
    # Add enough filler that the distinctive words stay rare despite being injected many times.
    filler = "what so no then and or that one this it is " * 80_000
    docs = table(spark, DOCS_SCHEMA, enumerate([*[text for _, text in cases], filler]))
    benchmark = table(spark, f"{ITEMS_SCHEMA}, answer string", items)

    expected = {
        (doc_id, item_id): COPY
        for doc_id, (item_id, _) in enumerate(cases)
        if item_id is not None
    }
    assert collect_matches(find_contamination(docs, benchmark)) == expected


def test_handles_empty_inputs(spark):
    text = generate_text(random.Random(16), 20)
    docs = table(spark, DOCS_SCHEMA, [(1, text)])
    benchmark = table(spark, ITEMS_SCHEMA, [(1, text)])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert tuple(find_contamination(docs, benchmark.limit(0)).first()) == (1, [], False)


def test_job_matches_substring_search_on_sample_data(spark, sample_dir):
    def read_normalised_texts(table_name, key):
        rows = read_raw_rows(sample_dir, table_name)
        return {
            row[key]: " ".join(re.findall(r"\w+", row["text"].casefold()))
            for row in rows
        }

    docs = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert (
        expected
        and collect_matches(find_benchmark_contamination(spark, sample_dir)).keys()
        == expected
    )
