"""Rankings of tags and tag combinations by acceptance rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from askmart.functions.outcomes import outcome_counts, per_question
from askmart.functions.tags import SEPARATOR, canonical_tag_group
from askmart.models.tags import sum_tag_measures
from askmart.operators.joins import union_all
from askmart.operators.ordering import with_row_number
from askmart.sources.files import materialize

# A tag or combination is ranked only if its question count strictly exceeds the threshold.
MIN_TAG_QUESTIONS = 10_000
MIN_COMBINATION_QUESTIONS = 1_000

POSITION_COLUMN = "report_position"


def tag_performance(
    tag_days: DataFrame, min_questions: int = MIN_TAG_QUESTIONS
) -> DataFrame:
    """Compute the all-time acceptance rate per tag and rank tags above ``min_questions``."""
    accepted = col("questions_with_accepted_answer")
    totals = sum_tag_measures(tag_days, "tag_name").select(
        col("tag_name").alias("tag"),
        col("total_questions").alias("count_questions"),
        accepted.alias("questions_with_accepted"),
        (col("total_questions") - accepted).alias("questions_without_accepted"),
        try_divide(accepted, "total_questions").alias("acceptance_rate"),
    )
    return _rank_by_acceptance_rate(totals, min_questions, ties=["tag"])


def tag_combination_performance(
    questions: DataFrame, min_questions: int = MIN_COMBINATION_QUESTIONS
) -> DataFrame:
    """Compute the acceptance rate per tag group and tag count, ignoring tag order.

    Only combinations above ``min_questions`` are ranked.
    """
    counts = questions.groupBy("tags_group", "tag_count").agg(*outcome_counts())
    totals = counts.select(
        col("tags_group").alias("tag_combination"),
        col("tag_count").alias("count_tags"),
        col("total_questions").alias("count_questions"),
        col("total_answers").alias("count_answers"),
        col("accepted").alias("questions_with_accepted"),
        (col("total_questions") - col("accepted")).alias("questions_without_accepted"),
        per_question("accepted").alias("acceptance_rate"),
    )
    return _rank_by_acceptance_rate(
        totals, min_questions, ties=["tag_combination", "count_tags"]
    )


def canonicalization_impact(stg_questions: DataFrame) -> DataFrame:
    """Return a one-row summary of how sorting tags collapses permutations into canonical groups.

    ``questions_rescued`` counts questions whose group has more than one distinct raw tag string.
    """
    raw_counts = stg_questions.groupBy("tags").agg(count("*").alias("questions"))
    question_count = col("questions")
    group_counts = raw_counts.groupBy(
        canonical_tag_group("tags").alias("tags_group")
    ).agg(
        F.sum(question_count).alias("questions"),
        F.sum(when(col("tags").contains(SEPARATOR), question_count)).alias("multi_tag"),
        count("tags").alias("spellings"),
    )
    affected_count = when(
        col("tags_group").isNotNull() & (col("spellings") > 1), question_count
    )
    num_raw_strings = zeroifnull(F.sum("spellings"))
    num_tag_groups = count("tags_group")
    return group_counts.agg(
        zeroifnull(F.sum(question_count)).alias("total_questions"),
        zeroifnull(F.sum("multi_tag")).alias("multi_tag_questions"),
        num_raw_strings.alias("distinct_raw_strings"),
        num_tag_groups.alias("distinct_tag_groups"),
        (num_raw_strings - num_tag_groups).alias("permutations_collapsed"),
        zeroifnull(F.sum(affected_count)).alias("questions_rescued"),
        (1 - try_divide(num_raw_strings, F.sum(question_count))).alias(
            "compute_saving"
        ),
    )


def _rank_by_acceptance_rate(
    totals: DataFrame, min_questions: int, ties: list[str]
) -> DataFrame:
    """Rank rows above ``min_questions`` by acceptance rate; the rest stay unranked and unsorted."""
    totals = materialize(totals)
    is_eligible = col("count_questions") > min_questions
    sort_keys = [-col("acceptance_rate"), *map(col, ties)]
    ranked = with_row_number(totals.filter(is_eligible), sort_keys, POSITION_COLUMN)
    return union_all([ranked, totals.filter(~is_eligible)])
