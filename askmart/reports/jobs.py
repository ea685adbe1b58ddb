"""Run one report from the raw tables in ``source_dir`` and publish it under ``output_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.reports import rankings, trends
from askmart.reports.catalog import run_report
from askmart.warehouse import Warehouse


def tag_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_questions: int = rankings.MIN_TAG_QUESTIONS,
) -> DataFrame:
    """Compute the acceptance rate per tag and rank tags above ``min_questions``."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    return run_report(warehouse, "tag_performance", min_questions=min_questions)


def tag_combination_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_questions: int = rankings.MIN_COMBINATION_QUESTIONS,
) -> DataFrame:
    """Compute the acceptance rate per tag combination and rank those above ``min_questions``."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    return run_report(
        warehouse, "tag_combination_performance", min_questions=min_questions
    )


def yoy_answer_ratio(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    tags: Sequence[str] = trends.COMPARED_TAGS,
    years_back: int = trends.YEARS_BACK,
) -> DataFrame:
    """Compute the year-over-year change in answers per question for ``tags`` combined."""
    warehouse = Warehouse(spark, source_dir, output_dir, run_date)
    return run_report(warehouse, "yoy_answer_ratio", tags=tags, years_back=years_back)


def yoy_acceptance_rate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    tags: Sequence[str] = trends.COMPARED_TAGS,
    years_back: int = trends.YEARS_BACK,
) -> DataFrame:
    """Compute the year-over-year change in acceptance rate for ``tags`` combined."""
    warehouse = Warehouse(spark, source_dir, output_dir, run_date)
    return run_report(
        warehouse, "yoy_acceptance_rate", tags=tags, years_back=years_back
    )


def yoy_tag_comparison(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    tags: Sequence[str] = trends.COMPARED_TAGS,
    years_back: int = trends.YEARS_BACK,
) -> DataFrame:
    """Compare answers per question and acceptance rate year over year for each of ``tags``."""
    warehouse = Warehouse(spark, source_dir, output_dir, run_date)
    return run_report(warehouse, "yoy_tag_comparison", tags=tags, years_back=years_back)


def content_length_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute answer and acceptance metrics by exact decile of body length and title length."""
    return run_report(
        Warehouse(spark, source_dir, output_dir), "content_length_profile"
    )


def discrete_quality_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute answer and acceptance metrics by tag count and by edit status."""
    return run_report(
        Warehouse(spark, source_dir, output_dir), "discrete_quality_profile"
    )


def engagement_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute answer and acceptance metrics by exact NTILE bucket of comments, score and views."""
    return run_report(Warehouse(spark, source_dir, output_dir), "engagement_profile")


def canonicalization_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a one-row summary of the impact of tag canonicalization, without publishing it."""
    return rankings.canonicalization_impact(
        Warehouse(spark, source_dir)["stg_questions"]
    )
