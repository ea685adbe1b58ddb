"""Tests for language identification on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from askmart.llm.batches import uniform_hash
from askmart.llm.jobs import identify_document_languages
from askmart.llm.language import (
    MAX_LANGUAGES,
    _count_ngrams,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_raw_rows, rows_of

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
RNG = random.Random(3)
# Language "two" uses two scripts, so a single centroid cannot represent it.
TRAINING_ROWS = [
    (doc_id, generate_text(RNG, RNG.randint(5, 200), script), language)
    for doc_id, (script, language) in enumerate(
        [("ka", "one"), ("or", "two"), ("zh", "two")] * 40
    )
] + [
    (200, None, "one"),
    (201, "123", "digits"),
    (202, "words", None),
    (None, "kaki", "one"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            table(spark, LABELLED_DOCS_SCHEMA, TRAINING_ROWS), "place", "features"
        )
    )


def predict_languages(spark, model, texts):
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, enumerate(texts)), "score", "lang_pred"
    )
    return identify_languages(docs, model).orderBy("doc_id").collect()


def test_fits_unit_norm_centroids_for_each_script_of_a_language(spark, model):
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)
    rows = predict_languages(
        spark, model, [generate_text(RNG, 150, script) for script in ("ka", "or", "zh")]
    )
    assert [row.lang_pred for row in rows] == ["one", "two", "two"]
    assert all(row.score > 0.85 for row in rows)


def test_rejects_unknown_language_but_accepts_short_text(spark, model):
    greek_row, short_row = predict_languages(
        spark, model, ["Αυτό είναι ένα κείμενο σε άλλη γλώσσα", "Kimono."]
    )
    assert greek_row.rejected and greek_row.lang_pred in model.languages
    assert not short_row.rejected and short_row.lang_pred == "one"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(spark, model, [None, "", " \n", "12 + ½ = 😀"])
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("und", 0.0, True)
    }


def test_long_text_prediction_uses_full_text_and_is_deterministic(spark, model):
    text = generate_text(RNG, 3, "or") * 2_000 + " " + generate_text(RNG, 200_000)
    first, second = predict_languages(spark, model, [text, text])
    assert first.lang_pred == "one" and first[1:] == second[1:]


def test_quotation_in_rare_language_does_not_dominate_prediction(spark):
    languages = ["or"] * 4 + ["ka"] * 196
    rows = [
        (doc_id, generate_text(RNG, 100, language), language)
        for doc_id, language in enumerate(languages)
    ]
    text = f"{generate_text(RNG, 100)} {generate_text(RNG, 25, 'or')}"
    assert (
        predict_languages(
            spark, fit_language_model(table(spark, LABELLED_DOCS_SCHEMA, rows)), [text]
        )[0].lang_pred
        == "ka"
    )


def test_breaks_ties_by_language_name(spark):
    model = fit_language_model(
        table(spark, LABELLED_DOCS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    assert predict_languages(spark, model, ["same"])[0].lang_pred == "a"


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = table(spark, LABELLED_DOCS_SCHEMA, TRAINING_ROWS)
    model_a, model_b = (
        fit_language_model(labelled_df.repartition(n), 8, sample_per_language=3)
        for n in (1, 5)
    )
    assert set(model_a.languages) == {"one", "two"} and len(model_a.languages) <= 6
    assert np.array_equal(model_a.centroids, model_b.centroids)


def test_centroids_match_dense_k_means_over_all_texts(spark):
    # Synthetic texts; the last two have n-gram counts that overflow 8-bit and 16-bit integers.
    rng = random.Random(26)
    texts = [
        generate_text(rng, rng.randint(1, 40), rng.choice(["ka", "or", "zh"]))
        for _ in range(2_500)
    ]
    texts += ["ka " * 300, "or " * 70_000]
    labelled_df = table(
        spark,
        LABELLED_DOCS_SCHEMA,
        [(doc_id, text, "one") for doc_id, text in enumerate(texts)],
    )
    fitted_model = fit_language_model(labelled_df)

    ngrams = [_count_ngrams(text) for text in texts]
    active_features = np.unique(np.concatenate([features for features, _ in ngrams]))
    vectors = np.zeros((len(texts), len(active_features)))
    for vector, (features, counts) in zip(vectors, ngrams):
        vector[np.searchsorted(active_features, features)] = (
            1 + np.log(counts)
        ) * fitted_model.idf[features]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sample_hashes = (
        labelled_df.orderBy("doc_id")
        .select(uniform_hash("language sample", "doc_id"))
        .collect()
    )
    length_order = np.lexsort(
        (np.ravel(sample_hashes), np.count_nonzero(vectors, axis=1))
    )
    assignments = np.argsort(length_order) * 4 // len(texts)
    for _ in range(8):
        sums = np.array(
            [
                vectors[assignments == cluster].sum(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        expected = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = (vectors @ expected.T).argmax(axis=1)

    actual = fitted_model.centroids[active_features].T
    assert actual.shape == expected.shape
    assert np.allclose(
        actual[(expected @ actual.T).argmax(axis=1)], expected, atol=1e-6
    )
    assert np.array_equal(
        fit_language_model(labelled_df.repartition(3)).centroids, fitted_model.centroids
    )


def test_handles_empty_inputs(spark, model):
    empty_df = table(spark, LABELLED_DOCS_SCHEMA, [])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        predict_languages(spark, fit_language_model(empty_df), ["words"])[0].lang_pred
        == "und"
    )


def test_raises_on_too_many_languages(spark):
    rows = [(i, "text", str(i)) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(table(spark, LABELLED_DOCS_SCHEMA, rows))


def test_job_is_accurate_on_held_out_split(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows(sample_dir, "documents")
    }
    rows = rows_of(identify_document_languages(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    expected_held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert {row["doc_id"] for row in held_out} == expected_held_out_ids
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.005
