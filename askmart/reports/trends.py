"""Year-over-year trends for single-tag questions with one of the selected tags.

Each year is compared with the nearest earlier year that has questions. The window functions run
over yearly aggregates, so each window holds one row per year regardless of input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, try_divide

from askmart.functions.outcomes import (
    outcome_counts,
    per_question,
    rolled_up_outcome_counts,
)
from askmart.functions.times import DEFAULT_RUN_DATE, utc_year, is_in_date_range

# Default tags to compare and lookback period.
COMPARED_TAGS = ("python", "dbt")
YEARS_BACK = 15


@dataclass(frozen=True)
class Cohort:
    """Questions whose only tag is in ``tags``, starting ``years_back`` years before the run year."""

    run_date: date = DEFAULT_RUN_DATE
    tags: Sequence[str] = COMPARED_TAGS
    years_back: int = YEARS_BACK

    def yearly_outcomes(
        self, questions: DataFrame, *group_by: Column, counts: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate the cohort's outcome counts by ``group_by`` and ``question_year``.

        If ``counts`` holds the cohort's precomputed counts per ``tags_group`` and year, roll those
        up instead of scanning ``questions``.
        """
        if counts is not None:
            return counts.groupBy(*group_by, "question_year").agg(
                *rolled_up_outcome_counts()
            )
        cohort_questions = questions.filter(
            is_in_date_range(
                "creation_date", date(self.run_date.year - self.years_back, 1, 1)
            )
            & (col("tag_count") == 1)
            & col("tags_group").isin(list(self.tags))
        )
        year = utc_year("creation_date").alias("question_year")
        return cohort_questions.groupBy(*group_by, year).agg(*outcome_counts())


def yoy_answer_ratio(
    questions: DataFrame, cohort: Cohort = Cohort(), counts: DataFrame | None = None
) -> DataFrame:
    """Compute answers per question and its year-over-year change for the whole cohort."""
    ratio = per_question("total_answers")
    return cohort.yearly_outcomes(questions, counts=counts).select(
        "question_year",
        "total_questions",
        "total_answers",
        ratio.alias("question_to_answer_ratio"),
        *_yoy_change_columns(ratio, "prev_year_ratio"),
    )


def yoy_acceptance_rate(
    questions: DataFrame, cohort: Cohort = Cohort(), counts: DataFrame | None = None
) -> DataFrame:
    """Compute the acceptance rate and its year-over-year change for the whole cohort."""
    rate = per_question("accepted")
    return cohort.yearly_outcomes(questions, counts=counts).select(
        "question_year",
        "total_questions",
        col("accepted").alias("questions_with_accepted"),
        rate.alias("acceptance_rate"),
        *_yoy_change_columns(rate, "prev_year_rate"),
    )


def yoy_tag_comparison(
    questions: DataFrame, cohort: Cohort = Cohort(), counts: DataFrame | None = None
) -> DataFrame:
    """Compute each tag's answer ratio and acceptance rate, with absolute year-over-year changes."""
    ratio = per_question("total_answers")
    rate = per_question("accepted")
    tag_window = Window.partitionBy("tag").orderBy("question_year")
    prev_ratio = lag(ratio).over(tag_window)
    prev_rate = lag(rate).over(tag_window)
    tag = col("tags_group").alias("tag")
    return cohort.yearly_outcomes(questions, tag, counts=counts).select(
        "tag",
        "question_year",
        "total_questions",
        "total_answers",
        ratio.alias("question_to_answer_ratio"),
        prev_ratio.alias("prev_year_ratio"),
        (ratio - prev_ratio).alias("ratio_yoy_change"),
        col("accepted").alias("questions_with_accepted"),
        rate.alias("acceptance_rate"),
        prev_rate.alias("prev_year_acceptance_rate"),
        (rate - prev_rate).alias("acceptance_yoy_change"),
    )


def _yoy_change_columns(value: Column, prev_alias: str) -> list[Column]:
    prev_value = lag(value).over(Window.orderBy("question_year"))
    return [
        prev_value.alias(prev_alias),
        (value - prev_value).alias("yoy_change"),
        try_divide(value - prev_value, prev_value).alias("yoy_pct_change"),
    ]
