"""Per-tag analyses. A question is counted once for each of its distinct non-empty tags."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lag,
    lit,
    when,
    zeroifnull,
)

from askmart.functions.outcomes import outcome_counts, per_question
from askmart.functions.tags import tag_set
from askmart.functions.times import utc_year, is_in_date_range
from askmart.operators.ordering import with_descending_rank
from askmart.reports.rankings import MIN_TAG_QUESTIONS
from askmart.sources.files import materialize


def explode_tags(questions: DataFrame) -> DataFrame:
    """Explode each question into one row per distinct ``tag``, dropping untagged questions."""
    return questions.withColumn("tag", explode(tag_set("tags")))


def tag_leaders(
    questions: DataFrame,
    dim_tags: DataFrame,
    year: int,
    min_volume: int = MIN_TAG_QUESTIONS,
) -> DataFrame:
    """Rank tags by total answers, average answers and acceptance rate for ``year``.

    Only tags with a catalog volume above ``min_volume`` are included.
    """
    year_questions = questions.filter(
        is_in_date_range("creation_date", date(year, 1, 1), date(year, 12, 31))
    )
    high_volume_tags = dim_tags.filter(col("tag_volume") > min_volume)
    totals = materialize(
        explode_tags(year_questions)
        .groupBy("tag")
        .agg(*outcome_counts())
        .join(high_volume_tags, col("tag") == col("tag_name"), "left_semi")
        .fillna(0, "total_answers")
        .select(
            "tag",
            "total_questions",
            "total_answers",
            per_question("total_answers").alias("avg_answers_per_question"),
            per_question("accepted").alias("acceptance_rate"),
        )
    )
    rank_metrics = {
        "answers_rank": "total_answers",
        "avg_answers_rank": "avg_answers_per_question",
        "acceptance_rank": "acceptance_rate",
    }
    value_cols = [
        col(column).cast("double").alias(name) for name, column in rank_metrics.items()
    ]
    unpivoted = totals.unpivot(totals.columns, value_cols, "ranking", "value")
    ranks = with_descending_rank(unpivoted, "ranking", "value", "rank")
    return ranks.groupBy(*totals.columns).agg(
        *[
            F.max(when(col("ranking") == name, col("rank"))).alias(name)
            for name in rank_metrics
        ]
    )


def tag_volume_drift(questions: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """Compare each tag's catalog volume with its actual question count, including unlisted tags."""
    actual_counts = (
        explode_tags(questions).groupBy(col("tag").alias("tag_name")).count()
    )
    drift = col("tag_volume") - zeroifnull("count")
    status = (
        when(col("tag_id").isNull(), "unlisted")
        .when(col("count").isNull(), "unused")
        .when(drift == 0, "equal")
        .otherwise("differs")
    )
    return dim_tags.join(actual_counts, "tag_name", "full").select(
        "tag_name",
        "tag_id",
        "tag_volume",
        zeroifnull("count").alias("counted_questions"),
        drift.alias("drift"),
        status.alias("status"),
    )


def tag_weighted_attribution(questions: DataFrame) -> DataFrame:
    """Allocate question, answer and view counts evenly across tags to avoid double counting.

    Untagged questions are fully attributed to the null tag. Null and negative counts become 0.
    """
    exploded = questions.withColumn("tag_set", tag_set("tags")).withColumns(
        {
            "tag": explode_outer("tag_set"),
            "ways": greatest(array_size("tag_set"), lit(1)),
        }
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(greatest(value, lit(0)) / col("ways"))

    return exploded.groupBy("tag").agg(
        count("*").alias("questions"),
        weighted_sum(lit(1)).alias("weighted_questions"),
        weighted_sum(col("answer_count")).alias("weighted_answers"),
        weighted_sum(col("view_count")).alias("weighted_views"),
    )


def tag_yearly_trends(questions: DataFrame) -> DataFrame:
    """Compute each tag's yearly share, rank, acceptance and growth since its last active year."""
    dated_questions = questions.filter(col("creation_date").isNotNull())
    dated_questions = dated_questions.withColumn(
        "question_year", utc_year("creation_date")
    )
    year_totals = dated_questions.groupBy("question_year").agg(
        count("*").alias("year_questions")
    )
    tag_year_stats = materialize(
        explode_tags(dated_questions)
        .groupBy("tag", "question_year")
        .agg(*outcome_counts())
        .select(
            "tag",
            "question_year",
            "total_questions",
            per_question("accepted").alias("rate"),
        )
    )
    ranked = with_descending_rank(
        tag_year_stats, "question_year", "total_questions", "year_rank"
    )

    def lag_by_tag(column: str) -> Column:
        return lag(column).over(Window.partitionBy("tag").orderBy("question_year"))

    total = col("total_questions")
    prev_total = lag_by_tag("total_questions")
    # The yearly totals are safe to broadcast: one row per calendar year.
    return ranked.join(broadcast(year_totals), "question_year").select(
        "tag",
        "question_year",
        total,
        (total / col("year_questions")).alias("year_share"),
        "year_rank",
        col("rate").alias("acceptance_rate"),
        lag_by_tag("question_year").alias("prev_year"),
        ((total - prev_total) / prev_total).alias("question_growth"),
        lag_by_tag("rate").alias("prev_year_rate"),
    )
