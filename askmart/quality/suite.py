"""The data quality suite: 127 checks across the ten models."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from askmart.functions.tags import TAG_GROUP_PATTERN, TAG_NAME_PATTERN
from askmart.functions.times import FORUM_START
from askmart.models.calendar import FIRST_DAY
from askmart.models.questions import VOLUME_COLUMN
from askmart.quality.checks import (
    ERROR,
    WARN,
    Check,
    between,
    canonically_ordered,
    covers_single_tag_questions,
    satisfies,
    matches,
    not_null,
    relationship,
    run_checks,
    same_row_count,
    unique,
)
from askmart.session import run_concurrently, create_literal_df
from askmart.warehouse import AUDIT, Warehouse

_REPORT_SCHEMA = "model STRING, kind STRING, subject STRING, severity STRING, failures BIGINT, status STRING"

# Invariants between the daily tag measures, as violation name -> (subject, condition).
TAG_DAY_INVARIANTS = {
    "accepted_exceeds_total": (
        "questions_with_accepted_answer",
        "questions_with_accepted_answer <= total_questions",
    ),
    "answered_exceeds_total": (
        "questions_with_answers",
        "questions_with_answers <= total_questions",
    ),
    "answers_below_answered": (
        "total_answers",
        "total_answers >= questions_with_answers",
    ),
}


def _primary_key_checks(column: str) -> list[Check]:
    return [unique(column), not_null(column)]


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _not_null_min_checks(minimum, *columns: str) -> list[Check]:
    return [
        *_not_null_checks(*columns),
        *[between(column, minimum) for column in columns],
    ]


def _question_flag_checks() -> list[Check]:
    return [
        *_not_null_checks("has_accepted_answer", "has_been_edited"),
        satisfies(
            "has_accepted_answer",
            "has_accepted_answer = (accepted_answer_id IS NOT NULL)",
        ),
        satisfies("has_been_edited", "has_been_edited = (last_edit_date IS NOT NULL)"),
    ]


def _question_counter_checks() -> list[Check]:
    return [
        not_null("score"),
        *_not_null_min_checks(0, "answer_count", "comment_count", "view_count"),
        between("favorite_count", 0),
    ]


def _tag_group_checks() -> list[Check]:
    return [
        *_not_null_checks("tags_group", "tag_combination", "tags_group_id"),
        satisfies("tag_combination", "tag_combination = tags_group"),
    ]


def _owner_foreign_key_check(warehouse: Warehouse) -> Check:
    # Posts are retained when an account is deleted, so a missing owner is only a warning.
    return relationship("owner_user_id", warehouse["stg_users"], "user_id", WARN)


def _stg_questions_checks(warehouse: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("question_id"),
        *_not_null_checks("title", "tags"),
        *_not_null_min_checks(1, "title_length", "tag_count"),
        *_not_null_min_checks(FORUM_START, "creation_date"),
        *_question_flag_checks(),
        *_question_counter_checks(),
        _owner_foreign_key_check(warehouse),
    ]


def _stg_answers_checks(warehouse: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("answer_id"),
        *_not_null_checks("question_id", "score"),
        *_not_null_min_checks(0, "comment_count"),
        *_not_null_min_checks(FORUM_START, "creation_date"),
        _owner_foreign_key_check(warehouse),
        relationship("question_id", warehouse["stg_questions"], "question_id", WARN),
    ]


def _stg_users_checks(_: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("user_id"),
        *_not_null_min_checks(1, "reputation"),
        *_not_null_min_checks(0, "profile_views", "up_votes", "down_votes"),
        *_not_null_min_checks(FORUM_START, "creation_date"),
    ]


def _stg_tags_checks(_: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("tag_id"),
        *_primary_key_checks("tag_name"),
        *_not_null_min_checks(0, "questions_count"),
        matches("tag_name", TAG_NAME_PATTERN),
    ]


def _canonical_tags_checks(_: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("raw_tags"),
        *_tag_group_checks(),
        matches("tags_group", TAG_GROUP_PATTERN),
        canonically_ordered("tags_group"),
    ]


def _dim_question_checks(warehouse: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("question_id"),
        not_null("title"),
        *_not_null_min_checks(1, "title_length", "tag_count", "tag_combination_volume"),
        *_not_null_min_checks(FORUM_START, "creation_date"),
        *_question_flag_checks(),
        *_tag_group_checks(),
        relationship("question_id", warehouse["fact_question"], "question_id"),
    ]


def _fact_question_checks(warehouse: Warehouse) -> list[Check]:
    dim_df = warehouse.own_rows("dim_question")
    return [
        *_primary_key_checks("question_id"),
        *_not_null_min_checks(FORUM_START, "creation_date"),
        *_question_counter_checks(),
        relationship("question_id", dim_df, "question_id"),
        same_row_count("dim_question", dim_df),
    ]


def _dim_tags_checks(_: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("tag_id"),
        *_primary_key_checks("tag_name"),
        *_not_null_min_checks(0, "tag_volume"),
    ]


def _fact_tag_daily_checks(_: Warehouse) -> list[Check]:
    return [
        *_primary_key_checks("tag_daily_id"),
        unique("tag_name", "date_day"),
        *_not_null_checks("tag_name", "total_score"),
        *_not_null_min_checks(FORUM_START, "date_day"),
        *_not_null_min_checks(1, "total_questions"),
        *_not_null_min_checks(
            0, "questions_with_accepted_answer", "questions_with_answers"
        ),
        *_not_null_min_checks(0, "total_answers", "total_views", "total_comments"),
        between("total_favorites", 0),
        *[
            satisfies(subject, condition)
            for subject, condition in TAG_DAY_INVARIANTS.values()
        ],
    ]


def _time_spine_checks(_: Warehouse) -> list[Check]:
    return [unique("date_day"), *_not_null_min_checks(FIRST_DAY, "date_day")]


SUITE: dict[str, Callable[[Warehouse], list[Check]]] = {
    "stg_questions": _stg_questions_checks,
    "stg_answers": _stg_answers_checks,
    "stg_users": _stg_users_checks,
    "stg_tags": _stg_tags_checks,
    "canonical_tags": _canonical_tags_checks,
    "dim_question": _dim_question_checks,
    "fact_question": _fact_question_checks,
    "dim_tags": _dim_tags_checks,
    "fact_tag_daily": _fact_tag_daily_checks,
    "time_spine": _time_spine_checks,
}


def check_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Return the check report for a single model."""
    return _build_check_report(warehouse, model, SUITE[model](warehouse))


def run_suite(warehouse: Warehouse) -> list[dict]:
    """Run every model's checks, reconcile the two star schemas and return the results.

    Each model runs as a separate query because Spark replans a large union after every stage.
    """
    reconciliation_checks = [
        covers_single_tag_questions(warehouse.own_rows("dim_question"))
    ]

    def collect_results(model: str) -> list[dict]:
        checks = SUITE[model](warehouse) + (
            reconciliation_checks if model == "fact_tag_daily" else []
        )
        return [
            row.asDict()
            for row in _build_check_report(warehouse, model, checks).collect()
        ]

    return [
        row
        for rows in run_concurrently(warehouse.spark, collect_results, SUITE)
        for row in rows
    ]


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run the whole suite; store and return the report.

    ``run_status`` is ``failed`` if any check has status ``error``. Warnings do not fail the run.
    """
    results = run_suite(warehouse)
    table = warehouse.table("check_results", AUDIT)
    status = "failed" if any(row["status"] == ERROR for row in results) else "passed"
    report_df = create_literal_df(warehouse.spark, results, _REPORT_SCHEMA)
    table.replace(report_df.withColumn("run_status", lit(status)))
    return table.read()


def _build_check_report(
    warehouse: Warehouse, model: str, checks: list[Check]
) -> DataFrame:
    """Build a model's report. Volume column checks run separately, as only they require a join."""
    volume_checks = [check for check in checks if check.subject == VOLUME_COLUMN]
    other_checks = [check for check in checks if check.subject != VOLUME_COLUMN]
    report_df = run_checks(warehouse.own_rows(model), other_checks)
    if volume_checks:
        report_df = report_df.union(run_checks(warehouse[model], volume_checks))
    return report_df.select(lit(model).alias("model"), "*")
