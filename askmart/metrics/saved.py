"""Saved queries for commonly requested metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from askmart.metrics.definitions import QUESTION_STAR, TAG_STAR
from askmart.metrics.query import query_metrics
from askmart.models.questions import VOLUME_COLUMN
from askmart.reports.rankings import MIN_COMBINATION_QUESTIONS, MIN_TAG_QUESTIONS
from askmart.reports.trends import COMPARED_TAGS
from askmart.warehouse import Warehouse


@dataclass(frozen=True)
class SavedQuery:
    """Arguments for ``query_metrics``; ``group_by`` maps dimensions to output column names."""

    metrics: Sequence[str]
    group_by: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    order_by: Sequence[str] = ()
    limit: int | None = None

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Run the query against a warehouse, whether or not it has been published."""
        result_df = query_metrics(
            warehouse,
            self.metrics,
            list(self.group_by),
            self.where,
            self.order_by,
            self.limit,
        )
        return result_df.withColumnsRenamed(dict(self.group_by))


def top_tags(min_volume: int = MIN_TAG_QUESTIONS) -> SavedQuery:
    """Build a query for the top ten tags by acceptance rate, with catalog volume > ``min_volume``."""
    return SavedQuery(
        metrics=(
            "tag_total_questions",
            "tag_total_answers",
            "tag_questions_with_accepted_answer",
            "tag_acceptance_rate",
        ),
        group_by={"tag_daily__tag_name": "tag_name", "tag__tag_volume": "tag_volume"},
        where=f"tag__tag_volume > {min_volume:d}",
        order_by=("-tag_acceptance_rate",),
        limit=10,
    )


def top_tag_combinations(
    warehouse: Warehouse, min_volume: int = MIN_COMBINATION_QUESTIONS
) -> DataFrame:
    """Return the top ten tag groups by acceptance rate, with more than ``min_volume`` questions.

    Each group's volume is summed from its few aggregated rows, avoiding a question-level join.
    """
    metrics = TAG_COMBINATIONS.metrics
    volume = (
        F.sum("total_questions")
        .over(Window.partitionBy("tags_group"))
        .alias(VOLUME_COLUMN)
    )
    groups_df = TAG_COMBINATIONS.run(warehouse).select(
        "tags_group", "tag_count", volume, *metrics
    )
    sort_keys = [desc("acceptance_rate"), "tags_group", "tag_count"]
    return (
        groups_df.filter(col(VOLUME_COLUMN) > min_volume).orderBy(*sort_keys).limit(10)
    )


def build_yearly_query(
    metrics: Sequence[str], tags: Sequence[str] = COMPARED_TAGS
) -> SavedQuery:
    """Build a query for yearly metrics for each of ``tags``, over single-tag questions."""
    quoted_tags = [
        "'" + tag.replace("\\", "\\\\").replace("'", "\\'") + "'" for tag in tags
    ]
    tags_sql = ", ".join(quoted_tags) or "NULL"
    return SavedQuery(
        metrics=metrics,
        group_by={
            "question__tags_group": "tags_group",
            "metric_time__year": "metric_year",
            "question__tag_count": "tag_count",
        },
        where=f"question__tag_count = 1 AND question__tags_group IN ({tags_sql})",
        order_by=("metric_time__year",),
    )


ANSWER_METRICS = ("total_questions", "total_answers", "question_to_answer_ratio")
ACCEPTANCE_METRICS = ("total_questions", "acceptance_rate")

TAG_COMBINATIONS = SavedQuery(
    metrics=("total_questions", "total_answers", "acceptance_rate"),
    group_by={"question__tags_group": "tags_group", "question__tag_count": "tag_count"},
)

OUTCOMES_BY_TAG_COUNT = SavedQuery(
    metrics=(
        "total_questions",
        "avg_answers_per_question",
        "answer_rate",
        "acceptance_rate",
    ),
    group_by={"question__tag_count": "tag_count"},
    order_by=("question__tag_count",),
)

OUTCOMES_BY_EDIT_STATUS = SavedQuery(
    metrics=OUTCOMES_BY_TAG_COUNT.metrics,
    group_by={"question__has_been_edited": "has_been_edited"},
)

ENGAGEMENT_BY_EDIT_STATUS = SavedQuery(
    metrics=(
        "total_questions",
        "avg_answers_per_question",
        "avg_views_per_question",
        "avg_comments_per_question",
        "avg_score_per_question",
        "answer_rate",
        "acceptance_rate",
    ),
    group_by={"question__has_been_edited": "has_been_edited"},
)

QUESTION_METRICS_OVERALL = SavedQuery(metrics=QUESTION_STAR.metrics)

QUESTION_METRICS_BY_OWNER = SavedQuery(
    metrics=(
        "total_questions",
        "total_answers",
        "answer_rate",
        "acceptance_rate",
        "total_views",
        "total_score",
        "avg_score_per_question",
    ),
    group_by={"user": "owner_user_id"},
)

UNACCEPTED_BY_ACTIVITY_MONTH = SavedQuery(
    metrics=(
        "total_questions",
        "questions_with_answers",
        "answer_rate",
        "total_views",
        "avg_views_per_question",
    ),
    group_by={
        "question__last_activity_date__month": "activity_month",
        "question__last_edit_date__year": "edit_year",
    },
    where="NOT question__has_accepted_answer",
)

TAG_METRICS_BY_MONTH = SavedQuery(
    metrics=TAG_STAR.metrics,
    group_by={"tag_daily__tag_name": "tag_name", "metric_time__month": "metric_month"},
)

MIXED_METRICS_BY_MONTH = SavedQuery(
    metrics=(
        "total_questions",
        "acceptance_rate",
        "tag_total_questions",
        "tag_questions_with_accepted_answer",
        "tag_acceptance_rate",
    ),
    group_by={"metric_time__month": "metric_month"},
)
