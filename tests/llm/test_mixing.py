"""Tests for domain posteriors on held-out labels and sampling rates against the target mixture."""

import logging
import random
import re

import numpy as np
import pytest

from askmart.llm.domains import predict_domain_posteriors, fit_domain_model
from askmart.llm.jobs import DOMAIN_WEIGHTS, compute_mixing_rates
from askmart.llm.mixing import fit_sampling_rates, resample
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
LABELS_SCHEMA = "doc_id long, domain string"
DOMAIN_MARKERS = {"code": "def return { }", "law": "whereas hereby §", "talk": ""}


def make_soft_labelled_corpus(spark, count=3_000):
    rng = np.random.default_rng(8)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], count)
    token_counts = rng.integers(1, 400, count)
    return table(
        spark,
        MEMBERSHIPS_SCHEMA,
        zip(range(count), token_counts.tolist(), posteriors.tolist()),
    )


def compute_token_shares(rates, by="rate"):
    rows = rates.collect()
    totals = sum(row[by] * row.n_tokens * np.array(row.posteriors) for row in rows)
    return totals / sum(row.n_tokens for row in rows)


def test_posteriors_predict_held_out_labels_without_python_udfs(spark):
    rng = random.Random(9)
    domains = list(DOMAIN_MARKERS)
    true_labels = [domains[i % 3] for i in range(600)]
    texts = [
        f"{generate_text(rng, 40)} {DOMAIN_MARKERS[domain]}" for domain in true_labels
    ]
    texts += [None, "", f"{generate_text(rng, 100_000)} {DOMAIN_MARKERS['law']}"]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, enumerate(texts)), "features", "domain", "scores"
    )
    labels = [
        *enumerate(true_labels[:400]),
        (0, "code"),
        (1, None),
        (2, "other"),
        (None, "law"),
    ]

    scored_df = predict_domain_posteriors(
        docs, fit_domain_model(docs, table(spark, LABELS_SCHEMA, labels), domains, 300)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scored_df))
    rows = scored_df.orderBy("doc_id").collect()
    predicted = [domains[np.argmax(row.posteriors)] for row in rows]
    assert predicted[400:] == [*true_labels[400:], "talk", "talk", "law"]
    assert [row.n_tokens for row in rows[600:]] == [0, 0, 100_003]
    assert np.allclose([sum(row.posteriors) for row in rows], 1)


def test_domain_model_trains_on_all_labelled_documents(spark):
    class_sizes = {"common": 11_000, "rare": 1_000, "single": 1}
    true_labels = [domain for domain, size in class_sizes.items() for _ in range(size)]
    docs = table(
        spark, DOCS_SCHEMA, [(doc_id, "text") for doc_id in range(len(true_labels))]
    )
    orphan_labels = [(-i, "rare") for i in range(1, 20_000)]
    labels = table(spark, LABELS_SCHEMA, [*enumerate(true_labels), *orphan_labels])

    posteriors = (
        predict_domain_posteriors(
            docs, fit_domain_model(docs, labels, list(class_sizes))
        )
        .first()
        .posteriors
    )
    assert posteriors == pytest.approx(
        [(size + 1) / (len(true_labels) + 3) for size in class_sizes.values()]
    )


def test_posteriors_are_uniform_without_labels(spark):
    docs = table(spark, DOCS_SCHEMA, [(1, "text")])
    model = fit_domain_model(docs, table(spark, LABELS_SCHEMA, []), ["a", "b"])
    assert predict_domain_posteriors(docs, model).first().posteriors == [0.5, 0.5]


@pytest.mark.parametrize(
    ("weights", "epochs"), [([1, 1, 1], 1.0), ([0.1, 0.6, 0.3], 0.4)]
)
def test_expected_and_sampled_token_shares_match_targets(spark, weights, epochs):
    rates = fit_sampling_rates(
        make_soft_labelled_corpus(spark), weights, epochs, max_rate=8
    )
    targets = epochs * np.divide(weights, sum(weights))
    assert compute_token_shares(rates) == pytest.approx(targets, abs=1e-3)
    assert compute_token_shares(rates, by="copies") == pytest.approx(targets, abs=0.02)
    assert rates.where("rate < 0 OR rate > 8 OR abs(copies - rate) >= 1").isEmpty()


def test_rate_is_target_over_domain_size_for_hard_labels(spark):
    rows = [(1, 90, [1.0, 0.0]), (2, 5, [0.0, 1.0]), (2, 5, [0.0, 1.0])]
    rows += [(3, 0, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 7, None)]
    rates = fit_sampling_rates(
        with_conflicting_columns(
            table(spark, MEMBERSHIPS_SCHEMA, rows), "rate", "copies"
        ),
        [7, 3],
    )
    actual = [row.rate for row in rates.orderBy("doc_id").collect()]
    assert actual == pytest.approx([70 / 90, 3, 3, 0, 0, 0])


def test_infeasible_target_returns_closest_mixture_and_warns(spark, caplog):
    rows = [(1, 99, [1.0, 0.0, 0.0]), (2, 1, [0.0, 1.0, 0.0])]
    with caplog.at_level(logging.WARNING):
        rates = fit_sampling_rates(
            table(spark, MEMBERSHIPS_SCHEMA, rows), [2, 1, 1], max_rate=4
        )
    assert [row.rate for row in rates.orderBy("doc_id").collect()] == pytest.approx(
        [50 / 99, 4]
    )
    assert "misses its targets" in caplog.text


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        fit_sampling_rates(table(spark, MEMBERSHIPS_SCHEMA, []), [1, 1]).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        fit_sampling_rates(table(spark, MEMBERSHIPS_SCHEMA, []), [1, -1])


def test_resample_drops_and_repeats_rows_preserving_columns(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")]
    )
    rates = table(
        spark, "doc_id long, copies int", [(1, 0), (2, 1), (3, 2), (3, 2), (None, 3)]
    )
    resampled_rows = resample(with_conflicting_columns(docs, "copies"), rates).collect()
    assert "".join(sorted(row.text for row in resampled_rows)) == "bccccddd"
    assert {row.copies for row in resampled_rows} == {"clash"}


def test_job_matches_domain_weights_on_sample_data(spark, sample_dir):
    expected = list(DOMAIN_WEIGHTS.values())
    assert compute_token_shares(
        compute_mixing_rates(spark, sample_dir)
    ) == pytest.approx(expected, abs=1e-3)
