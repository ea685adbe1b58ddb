"""Test regression convergence and prediction quality on held-out questions."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from askmart.learning import jobs
from askmart.learning.holdout import DEFAULT_CUTOFF
from askmart.specs import load_sql_spec
from tests.rough_forum import generate_edge_case_forum
from tests.small_forum import question
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    read_raw_rows,
    rows_of,
    run_sql,
    write_forum,
)

TRAINING_SQL = """
    SELECT {label}, 1, ln(1 + body_length), ln(1 + title_length), tag_count,
        has_been_edited::INT, year(creation_date) - 2008
    FROM ({questions})
    WHERE creation_date >= '2008-01-01' AND {label} >= 0
"""


def load_training_data(source_dir: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    sql = TRAINING_SQL.format(label=label, questions=load_sql_spec("questions"))
    data = run_sql(source_dir, sql).drop_null().to_pandas().to_numpy(float)
    return data[:, 0], data[:, 1:]


def is_held_out(row) -> bool:
    return (
        row.get("creation_date") is not None and row["creation_date"] >= DEFAULT_CUTOFF
    )


def parse_tags(row) -> set[str]:
    return set((row["tags"] or "").lower().split("|")) - {""}


@pytest.mark.parametrize("forum", ["sample_dir", "rough_dir"])
@pytest.mark.parametrize("logistic", [True, False], ids=["acceptance", "answers"])
def test_ratios_match_newtons_method(spark, request, forum, logistic):
    source_dir = request.getfixturevalue(forum)
    label = "has_accepted_answer::INT" if logistic else "answer_count"
    y, x = load_training_data(source_dir, label)
    weights = np.zeros(6)
    for _ in range(60):
        mean = 1 / (1 + np.exp(-x @ weights)) if logistic else np.exp(x @ weights)
        variance = mean * (1 - mean) if logistic else mean
        weights += np.linalg.solve(x.T * variance @ x, x.T @ (y - mean))

    result = (jobs.acceptance_drivers if logistic else jobs.answer_count_drivers)(
        spark, source_dir
    )
    _, ratios, sizes = zip(*result.collect(), strict=True)
    assert ratios == pytest.approx(np.exp(weights), rel=1e-8)
    assert set(sizes) == {len(y)}


@pytest.mark.parametrize(("forum", "size"), [("empty_dir", 0), ("small_dir", 8)])
def test_ratios_are_null_without_unique_optimum(spark, request, forum, size):
    rows = jobs.acceptance_drivers(spark, request.getfixturevalue(forum)).collect()
    assert [(row.odds_ratio, row.training_questions) for row in rows] == [
        (None, size)
    ] * 6


def test_fit_converges_with_outliers(spark, tmp_path):
    questions = [
        *generate_edge_case_forum()["posts_questions"],
        question(1, "python", "2020-01-01", answer_count=10**7),
        question(2, "|" * 300, "2020-01-01"),
        question(3, "python", "9999-12-31"),
    ]
    source_dir = write_forum(tmp_path, posts_questions=questions)
    y, x = load_training_data(source_dir, "answer_count")
    weights = np.log(
        [
            row.rate_ratio
            for row in jobs.answer_count_drivers(spark, source_dir).collect()
        ]
    )
    assert x.T @ np.exp(x @ weights) == pytest.approx(x.T @ y, rel=1e-9)


def test_ratios_are_null_under_perfect_separation(spark, tmp_path):
    questions = generate_edge_case_forum()["posts_questions"]
    for row in questions:
        row["accepted_answer_id"] = 1 if row.get("last_edit_date") else None
    result = jobs.acceptance_drivers(
        spark, write_forum(tmp_path, posts_questions=questions)
    )
    assert set(collect_column_by_key(result, "term", "odds_ratio").values()) == {None}


def test_holdout_predictions_meet_auc_and_calibration_thresholds(spark, sample_dir):
    result = pd.DataFrame(rows_of(jobs.acceptance_prediction(spark, sample_dir)))
    holdout_ids = [
        row["id"]
        for row in read_raw_rows(sample_dir, "posts_questions")
        if is_held_out(row)
    ]
    assert sorted(result.question_id) == sorted(holdout_ids)
    assert result.probability.between(0, 1).all()

    accepted = result.has_accepted_answer
    mean_rank = result.probability.rank()[accepted].mean()
    roc_auc = (mean_rank - (accepted.sum() + 1) / 2) / (~accepted).sum()
    assert roc_auc > 0.62
    assert result.probability.mean() == pytest.approx(accepted.mean(), abs=0.05)


def test_tag_suggestions_outperform_popularity_baseline(spark, sample_dir):
    questions = [
        row
        for row in read_raw_rows(sample_dir, "posts_questions")
        if row["creation_date"]
    ]
    train_counts = Counter(
        tag for row in questions if not is_held_out(row) for tag in parse_tags(row)
    )
    labels = {row["id"]: parse_tags(row) for row in questions if is_held_out(row)}
    suggested = defaultdict(dict)
    for row in rows_of(jobs.tag_suggestion(spark, sample_dir)):
        suggested[row["question_id"]][row["suggested_tag"]] = row["suggestion_rank"]

    assert suggested.keys() == labels.keys()
    assert all(sorted(ranks.values()) == [1, 2, 3] for ranks in suggested.values())
    assert all(ranks.keys() <= train_counts.keys() for ranks in suggested.values())
    top_tags = {tag for tag, _ in train_counts.most_common(3)}
    hit_rate = np.mean(
        [bool(tags & suggested[id_].keys()) for id_, tags in labels.items() if tags]
    )
    baseline = np.mean([bool(tags & top_tags) for tags in labels.values() if tags])
    assert hit_rate > baseline + 0.2


@pytest.mark.parametrize(("tags", "expected"), [("b|a", ["a", "b"]), (None, [])])
def test_suggests_available_training_tags_for_question_without_text(
    spark, tmp_path, tags, expected
):
    blank_question = question(2, "c", "2024-01-01", title=None, body=None)
    questions = [question(1, tags, "2020-01-01"), blank_question]
    result = jobs.tag_suggestion(
        spark, write_forum(tmp_path, posts_questions=questions)
    )
    assert [
        row.suggested_tag for row in result.orderBy("suggestion_rank").collect()
    ] == expected


def test_prediction_works_after_observation_in_same_session(spark, rough_dir):
    spark.range(1).observe(Observation(), count("*").alias("rows")).collect()
    assert rows_of(jobs.acceptance_prediction(spark, rough_dir))


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    source_dir = write_forum(tmp_path, posts_questions=[question(1, "a", "2024-01-01")])
    result = jobs.acceptance_prediction(spark, source_dir)
    assert collect_column_by_key(result, "question_id", "probability") == {1: 0.5}


@pytest.mark.parametrize(
    ("job", "hidden"),
    [
        (
            jobs.acceptance_prediction,
            {"accepted_answer_id": 1, "answer_count": 9, "score": 9},
        ),
        (jobs.tag_suggestion, {"tags": "leak", "owner_user_id": 1}),
    ],
)
def test_holdout_labels_do_not_leak_into_model(spark, rough_dir, tmp_path, job, hidden):
    tables = generate_edge_case_forum()
    for row in filter(is_held_out, tables["posts_questions"]):
        row.update(hidden)
    results = [
        job(spark, source_dir)
        for source_dir in (rough_dir, write_forum(tmp_path, **tables))
    ]
    assert_same_rows(
        *[rows_of(result.drop("has_accepted_answer")) for result in results]
    )
