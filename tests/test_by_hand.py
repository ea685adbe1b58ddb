"""Test jobs on a small synthetic forum against manually calculated results."""

import math
from datetime import date

import pytest

from askmart.analyses import jobs as analyses
from askmart.learning import jobs as learning
from askmart.metrics import jobs as metrics
from askmart.plans import build
from askmart.quality import jobs as quality
from askmart.reports import jobs as reports
from tests.small_forum import QUESTIONS, TAGS, change, question
from tests.support import assert_same_rows, parse_utc, rows_of, write_forum

OWNERS = {1: 1, 2: 1, 3: 2, 4: 404}
EDITED_QUESTION = question(
    3, "PYTHON", "2020-01-03", "2022-07-01", title="New", body="<p>Longer</p>"
)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name, parsing ``creation_date`` as UTC."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    for row in records:
        if row.get("creation_date"):
            row["creation_date"] = parse_utc(row["creation_date"])
    return records


TABLES = {
    "posts_questions": [
        row | {"owner_user_id": OWNERS.get(row["id"])} for row in QUESTIONS
    ],
    "forum_tags": [*TAGS, {"id": 4, "tag_name": "Python", "count": None}],
    "forum_users": make_records("id reputation", (1, 150), (2, 0), (3, 1)),
    "user_badges": make_records("id user_id", (1, 1), (1, 1), (2, 404)),
    "posts_answers": make_records(
        "id parent_id creation_date owner_user_id score body",
        (101, 1, "2020-01-02 01:00", 2, 5, "<p>one two</p>three"),
        (101, 1, "2020-01-02 01:00", 2, 5, "<p>one two</p>three"),
        (102, 1, "2020-01-01 23:59:59.5", 1, None, None),
        (104, 5, "2022-06-01 13:00:30", 404, 1, ""),
        (105, 404, "2022-07-01", 1, 2, "x"),
    ),
    "post_votes": make_records(
        "id post_id vote_type_id creation_date",
        (1, 1, 2, "2020-01-08"),
        (1, 1, 2, "2020-01-08"),
        (2, 1, 3, "2020-01-09"),
        (3, 1, 2, None),
        (4, 101, 5, "2020-01-03"),
        (5, 999, 3, "2020-01-03"),
    ),
    "post_comments": make_records(
        "id post_id creation_date",
        (1, 1, "2020-01-02 00:10"),
        (2, 1, "2020-01-02 00:10"),
        (3, 101, "2020-01-02 01:00:05"),
        (4, 1, None),
    ),
    "question_changes": [
        change(1, EDITED_QUESTION),
        change(2, EDITED_QUESTION | {"score": 7}),
        change(2, EDITED_QUESTION | {"score": 7}),
        change(3, EDITED_QUESTION, day=2, deleted=True),
        change(4, EDITED_QUESTION, day=3),
        change(5, QUESTIONS[5] | {"tags": "Pandas|python"}, day=2),
        change(6, question(20, "sql", "2022-06-30"), day=2),
        change(7, question(20, "dbt", "2022-06-30", "2022-07-02"), day=2),
    ],
}

JULY_DATES = {day: date(2022, 7, day) for day in (1, 2, 3)}

# Maps each job to (filter condition, columns to compare, expected rows).
EXPECTED = {
    build.fact_answers: (
        "true",
        "answer_id is_accepted latency_seconds word_count owner_reputation",
        [
            (101, True, 3_600, 3, 0),
            (102, False, -1, None, 150),
            (104, False, 30, 0, None),
            (105, False, None, 1, 150),
        ],
    ),
    build.fact_votes: (
        "true",
        "vote_id question_id score_change running_score",
        [(3, 1, 1, 1), (1, 1, 1, 2), (2, 1, -1, 1), (4, 1, 0, 0), (5, None, -1, -1)],
    ),
    build.fact_comments: (
        "true",
        "comment_id question_id depth response_seconds",
        [(1, 1, 1, 600), (2, 1, 2, 0), (3, 1, 1, 5), (4, 1, None, None)],
    ),
    build.fact_post_edits: (
        "true",
        "change_id edit_number title_changed body_changed tags_changed body_length_change",
        [(1, 1, True, True, False, 2), (7, 1, False, False, True, 0)],
    ),
    build.dim_question_history: (
        "question_id IN (3, 6, 9, 20)",
        "question_id version title tags_group valid_from valid_to is_current",
        [
            (3, 1, "Title", "python", None, JULY_DATES[1], False),
            (3, 2, "New", "python", JULY_DATES[1], JULY_DATES[2], False),
            (3, 3, "New", "python", JULY_DATES[3], None, True),
            (6, 1, "Title", "pandas|python", None, None, True),
            (9, 1, "Title", None, None, None, True),
            (20, 1, "Title", "sql", JULY_DATES[2], JULY_DATES[2], False),
            (20, 2, "Title", "dbt", JULY_DATES[2], None, True),
        ],
    ),
    analyses.tag_volume_drift: (
        "true",
        "tag_name counted_questions drift status",
        [
            ("python", 5, 19_995, "differs"),
            ("pandas", 3, 9_997, "differs"),
            ("sql", 1, 0, "equal"),
            ("dbt", 1, None, "unlisted"),
            ("Python", 0, None, "unused"),
        ],
    ),
    analyses.tag_weighted_attribution: (
        "true",
        "tag questions weighted_questions weighted_answers weighted_views",
        [
            ("python", 5, 3.5, 4.5, 35.0),
            ("pandas", 3, 1.5, 1.5, 15.0),
            ("sql", 1, 1.0, 1.0, 10.0),
            ("dbt", 1, 1.0, 1.0, 10.0),
            (None, 2, 2.0, 0.0, 20.0),
        ],
    ),
    analyses.tag_yearly_trends: (
        "tag != 'dbt'",
        "tag question_year total_questions year_share year_rank question_growth prev_year_rate",
        [
            ("python", 2020, 3, 1.0, 1, None, None),
            ("pandas", 2020, 2, 2 / 3, 2, None, None),
            ("python", 2022, 2, 1 / 3, 1, -1 / 3, 1 / 3),
            ("pandas", 2022, 1, 1 / 6, 2, -0.5, 0.5),
            ("sql", 2022, 1, 1 / 6, 2, None, None),
        ],
    ),
    analyses.tag_pair_performance: (
        "true",
        "tag_a tag_b pair_questions acceptance_rate acceptance_gain lift",
        [("pandas", "python", 3, 1 / 3, 5 / 6, 1.8)],
    ),
    analyses.tag_clusters: (
        "true",
        "tag links cluster_tag cluster_size",
        [("python", 1, "pandas", 2), ("pandas", 1, "pandas", 2), ("sql", 0, "sql", 1)]
        + [("dbt", 0, "dbt", 1)],
    ),
    analyses.frequent_tag_sets: (
        "true",
        "tag_set questions support acceptance_rate",
        [
            ("python", 5, 5 / 9, 0.4),
            ("pandas", 3, 1 / 3, 1 / 3),
            ("pandas|python", 3, 1 / 3, 1 / 3),
        ],
    ),
    analyses.answer_count_reconciliation: (
        "true",
        "question_id answer_count actual_answers accepted_status",
        [(4, 3, 0, "wrong_parent"), (6, 1, 0, "none"), (7, 1, 0, "missing")],
    ),
    analyses.first_answer_latency_by_tag: (
        "tag != 'pandas'",
        "tag questions answered_questions median_seconds p90_seconds",
        [
            ("python", 5, 1, 3_600, 3_600),
            ("dbt", 1, 1, 30, 30),
            ("sql", 1, 0, None, None),
        ],
    ),
    analyses.activity_by_question_segment: (
        "true",
        "many_tags questions answers comments votes first_week_votes vote_velocity",
        [(False, 8, 3, 4, 4, 1, 1 / 56), (True, 1, 0, 0, 0, 0, 0.0)],
    ),
    analyses.outcomes_by_asker_reputation: (
        "true",
        "asker_status reputation_from total_questions total_answers answer_rate acceptance_rate",
        [
            ("known", 100, 2, 2, 0.5, 0.5),
            ("invalid", None, 1, 0, 0.0, 0.0),
            ("deleted", None, 1, 3, 1.0, 1.0),
            ("anonymous", None, 5, 3, 0.6, 0.2),
        ],
    ),
    analyses.user_activity_summary: (
        "true",
        "user_id questions_asked answers_posted answers_accepted badges post_score last_post_at",
        [
            (1, 2, 2, 0, 1, 4, parse_utc("2022-07-01")),
            (2, 1, 1, 1, 0, 6, parse_utc("2020-01-03")),
            (3, 0, 0, 0, 0, 0, None),
        ],
    ),
    reports.canonicalization_impact: (
        "true",
        "multi_tag_questions distinct_raw_strings distinct_tag_groups questions_rescued",
        [(4, 7, 4, 3)],
    ),
    learning.quality_correlations: (
        "outcome = 'is_accepted' AND quality IN ('has_been_edited', 'tag_count', 'score')",
        "quality questions correlation",
        [
            ("has_been_edited", 9, 3 / math.sqrt(14 * 18)),
            ("tag_count", 8, -2 / math.sqrt(60 * 15)),
            ("score", 9, None),
        ],
    ),
    # Variance between tags is below sampling variance, so the prior strength is at its maximum.
    learning.tag_acceptance_smoothed: (
        "tag = 'sql'",
        "questions accepted prior_mean prior_strength smoothed_rate",
        [(1, 1, 0.4, 999_999.0, 0.4000006)],
    ),
    quality.lookback_coverage: (
        "lookback_days IN (1, 3)",
        "model lookback_days batch_questions changed_questions coverage",
        [
            ("fact_question", 1, 3, 3, 1 / 3),
            ("fact_question", 3, 5, 3, 2 / 3),
            ("dim_question", 1, 5, 3, 2 / 3),
            ("dim_question", 3, 7, 3, 1.0),
        ],
    ),
    quality.question_rule_violations: (
        "true",
        "question_id kind subject found",
        [(9, "not_null", "tags", None), (9, "not_null", "tag_count", None)],
    ),
    quality.duplicate_keys: (
        "true",
        "table_name key_value copies distinct_rows",
        [
            ("posts_answers", "101", 2, 1),
            ("post_votes", "1", 2, 1),
            ("user_badges", "1", 2, 1),
            ("question_changes", "2", 2, 1),
            ("question_changes", "3,2022-07-01", 3, 2),
            ("question_changes", "20,2022-07-02", 2, 2),
        ],
    ),
    quality.orphan_references: (
        "true",
        "foreign_key missing_id child_rows",
        [
            ("posts_questions.owner_user_id", 404, 1),
            ("posts_questions.accepted_answer_id", 107, 1),
            ("posts_answers.owner_user_id", 404, 1),
            ("posts_answers.parent_id", 404, 1),
            ("post_votes.post_id", 999, 1),
            ("user_badges.user_id", 404, 1),
        ],
    ),
    quality.tag_daily_rule_violations: (
        "true",
        "tag_name broken_rule total_questions questions_with_answers",
        [
            ("sql", "accepted_exceeds_total", 1, 2),
            ("sql", "answered_exceeds_total", 1, 2),
            ("", "answered_exceeds_total", 1, 2),
        ],
    ),
    quality.tag_string_violations: (
        "true",
        "raw_tags reordered_tags not_canonical has_empty_piece has_bad_name",
        [
            ("python|pandas", "pandas|python", True, False, False),
            ("|python|pandas|", "pandas|python", True, True, False),
            ("", None, False, True, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def forum(tmp_path_factory):
    return write_forum(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, forum, job):
    condition, columns, expected_rows = EXPECTED[job]
    actual_df = job(spark, forum).where(condition).select(*columns.split())
    assert_same_rows(rows_of(actual_df), make_records(columns, *expected_rows))


def test_tag_leaders_are_established_tags_in_run_year(spark, forum):
    leaders = analyses.current_year_tag_leaders(
        spark, forum, run_date=date(2022, 12, 31)
    )
    assert list(map(tuple, leaders.collect())) == [("python", 2, 4, 2.0, 0.5, 1, 1, 1)]


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        (metrics.yearly_answer_ratio, "metric_year", [2020, 2022, 2022]),
        (metrics.yearly_acceptance, "metric_year", [2020, 2022, 2022]),
        (metrics.yearly_comparison, "metric_year", [2020, 2022, 2022]),
        (metrics.outcomes_by_tag_count, "tag_count", [None, 1, 2, 4]),
        (reports.yoy_tag_comparison, "question_year", [2022, 2020, 2022]),
    ],
)
def test_job_returns_rows_in_expected_order(spark, forum, job, column, values):
    actual = [row[column] for row in job(spark, forum).collect()]
    assert [getattr(value, "year", value) for value in actual] == values


def test_jobs_apply_tag_year_and_threshold_parameters(spark, forum):
    for tags in (["dbt"], ["dbt", "it's \\"]):
        (row,) = metrics.yearly_acceptance(spark, forum, tags).collect()
        assert row.tags_group == "dbt"
    assert (
        reports.yoy_answer_ratio(spark, forum, tags=["python"], years_back=3).count()
        == 1
    )
    assert reports.tag_performance(spark, forum, min_questions=2).dropna().count() == 2


def test_top_tag_combinations_returns_ten_groups_above_threshold(spark, tmp_path):
    # Maps each tag string to (question count, accepted count).
    groups = {f"t{n}": (1_001, 10 * n) for n in range(12)}
    groups |= {
        "exactly": (1_000, 1_000),
        None: (1_001, 110),
        "a|b": (999, 0),
        "b|a|": (2, 1),
    }
    outcomes = [
        (tags, n < accepted)
        for tags, (size, accepted) in groups.items()
        for n in range(size)
    ]
    questions = [
        {"id": id_, "tags": tags, "accepted_answer_id": 1 if is_accepted else None}
        for id_, (tags, is_accepted) in enumerate(outcomes)
    ]
    top_df = metrics.top_tag_combinations(
        spark, write_forum(tmp_path, posts_questions=questions)
    )
    rows = top_df.collect()
    assert [row.tags_group for row in rows] == [
        "a|b",
        None,
        *[f"t{n}" for n in range(11, 3, -1)],
    ]
    assert tuple(rows[0]) == ("a|b", 3, 1_001, 2, None, 0.5)
