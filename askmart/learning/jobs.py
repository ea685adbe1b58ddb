"""Jobs that each fit one model to the raw tables in ``source_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askmart.learning import acceptance, effects, suggestions
from askmart.learning.holdout import DEFAULT_CUTOFF
from askmart.warehouse import Warehouse


def quality_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations between post qualities and answer and acceptance outcomes."""
    return effects.quality_correlations(Warehouse(spark, source_dir)["stg_questions"])


def acceptance_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each post feature's odds ratio for acceptance, controlling for the others."""
    return effects.acceptance_odds_ratios(Warehouse(spark, source_dir)["stg_questions"])


def answer_count_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each post feature's rate ratio for the answer count, controlling for the others."""
    return effects.answer_rate_ratios(Warehouse(spark, source_dir)["stg_questions"])


def acceptance_prediction(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the acceptance probability and actual outcome of questions at or after ``cutoff``."""
    warehouse = Warehouse(spark, source_dir)
    return acceptance.predict_acceptance(
        warehouse["stg_questions"], warehouse["stg_users"], cutoff
    )


def tag_suggestion(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest three tags for each question created at or after ``cutoff``, using only its text."""
    return suggestions.suggest_tags(
        Warehouse(spark, source_dir)["stg_questions"], cutoff
    )


def tag_acceptance_smoothed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute smoothed acceptance rates so that rare and common tags can be ranked together."""
    return acceptance.smoothed_tag_acceptance(
        Warehouse(spark, source_dir)["stg_questions"]
    )
