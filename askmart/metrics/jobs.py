"""Jobs that run metric queries directly against the raw tables in ``source_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.metrics import saved
from askmart.metrics.definitions import QUESTION_STAR
from askmart.metrics.query import (
    roll_up_time_grains,
    running_total,
    join_time_spine,
    query_metrics,
)
from askmart.quality.checks import raise_on_check_errors
from askmart.quality.suite import check_model
from askmart.reports.rankings import MIN_COMBINATION_QUESTIONS, MIN_TAG_QUESTIONS
from askmart.reports.trends import COMPARED_TAGS
from askmart.warehouse import Warehouse

_QUARTERLY_OVERVIEW = {
    "metrics": [
        "total_questions",
        "answer_rate",
        "acceptance_rate",
        "tag_total_questions",
    ],
    "group_by": ["metric_time__quarter"],
    "order_by": ["metric_time__quarter"],
}


def metric_query(spark: SparkSession, source_dir: str, **query_kwargs) -> DataFrame:
    """Run an ad hoc metric query, forwarding ``query_kwargs`` to ``query_metrics``.

    Defaults to a quarterly overview of question and tag metrics.
    """
    return query_metrics(
        Warehouse(spark, source_dir), **(query_kwargs or _QUARTERLY_OVERVIEW)
    )


def top_tags(
    spark: SparkSession, source_dir: str, min_questions: int = MIN_TAG_QUESTIONS
) -> DataFrame:
    """Return the top ten tags by acceptance rate, with catalog volume above ``min_questions``."""
    return saved.top_tags(min_questions).run(Warehouse(spark, source_dir))


def top_tag_combinations(
    spark: SparkSession, source_dir: str, min_questions: int = MIN_COMBINATION_QUESTIONS
) -> DataFrame:
    """Return the top ten tag groups by acceptance rate, with volume above ``min_questions``."""
    return saved.top_tag_combinations(Warehouse(spark, source_dir), min_questions)


def yearly_answer_ratio(
    spark: SparkSession, source_dir: str, tags: Sequence[str] = COMPARED_TAGS
) -> DataFrame:
    """Return yearly answers per question for each of ``tags``, over single-tag questions."""
    return saved.build_yearly_query(saved.ANSWER_METRICS, tags).run(
        Warehouse(spark, source_dir)
    )


def yearly_acceptance(
    spark: SparkSession, source_dir: str, tags: Sequence[str] = COMPARED_TAGS
) -> DataFrame:
    """Return the yearly acceptance rate for each of ``tags``, over single-tag questions."""
    return saved.build_yearly_query(saved.ACCEPTANCE_METRICS, tags).run(
        Warehouse(spark, source_dir)
    )


def yearly_comparison(
    spark: SparkSession, source_dir: str, tags: Sequence[str] = COMPARED_TAGS
) -> DataFrame:
    """Return yearly answers per question and acceptance rate for each of ``tags``."""
    metrics = [*saved.ANSWER_METRICS, "acceptance_rate"]
    return saved.build_yearly_query(metrics, tags).run(Warehouse(spark, source_dir))


def outcomes_by_tag_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return answer and acceptance metrics by the number of tags on a question."""
    return saved.OUTCOMES_BY_TAG_COUNT.run(Warehouse(spark, source_dir))


def outcomes_by_edit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare answer and acceptance metrics for edited and unedited questions."""
    return saved.OUTCOMES_BY_EDIT_STATUS.run(Warehouse(spark, source_dir))


def engagement_by_edit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare views, comments, score and outcomes for edited and unedited questions."""
    return saved.ENGAGEMENT_BY_EDIT_STATUS.run(Warehouse(spark, source_dir))


def question_metrics_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all question metrics for the whole forum as a single row."""
    return saved.QUESTION_METRICS_OVERALL.run(Warehouse(spark, source_dir))


def question_metrics_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outcomes and engagement per owner, grouping questions without one under null."""
    return saved.QUESTION_METRICS_BY_OWNER.run(Warehouse(spark, source_dir))


def unaccepted_by_activity_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate questions with no accepted answer by last activity month and last edit year."""
    return saved.UNACCEPTED_BY_ACTIVITY_MONTH.run(Warehouse(spark, source_dir))


def tag_metrics_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all tag metrics by tag and month."""
    return saved.TAG_METRICS_BY_MONTH.run(Warehouse(spark, source_dir))


def mixed_metrics_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly question and tag metrics, each aggregated from its own fact table."""
    return saved.MIXED_METRICS_BY_MONTH.run(Warehouse(spark, source_dir))


def question_metrics_by_time_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return question outcomes by day, week, month, quarter and year of creation."""
    metrics = ["total_questions", "total_answers", "answer_rate", "acceptance_rate"]
    return roll_up_time_grains(Warehouse(spark, source_dir), QUESTION_STAR, metrics)


def daily_metrics_on_time_spine(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish and validate the time spine, then return question metrics for each day in it."""
    warehouse = Warehouse(spark, source_dir, output_dir, run_date)
    spine_df = warehouse.publish("time_spine")
    raise_on_check_errors(check_model(warehouse, "time_spine"))
    count_metrics = [
        "total_questions",
        "total_answers",
        "questions_with_accepted_answer",
    ]
    daily_df = query_metrics(
        warehouse, [*count_metrics, "acceptance_rate"], ["metric_time"]
    )
    return join_time_spine(spine_df, daily_df, count_metrics).withColumn(
        "cumulative_questions", running_total("total_questions")
    )
