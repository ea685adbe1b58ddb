"""Answer and acceptance metrics broken down by question attribute."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from askmart.functions.numbers import rounded_ratio
from askmart.functions.outcomes import (
    outcome_counts,
    per_question,
    rolled_up_outcome_counts,
)
from askmart.operators.buckets import aggregate_ntile_cells
from askmart.sources.files import materialize

# Number of NTILE buckets per attribute. Scores vary too little for deciles.
LENGTH_BUCKETS = {"body_length": 10, "title_length": 10}
ENGAGEMENT_BUCKETS = {"comment_count": 10, "score": 4, "view_count": 10}

DISCRETE_ATTRIBUTES = ("tag_count", "has_been_edited")

_OUTCOME_INPUTS = ["answer_count", "has_accepted_answer"]


def content_length_profile(
    questions: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Compute outcome metrics by decile of body length and title length."""
    lengths = questions.select("question_id", *_OUTCOME_INPUTS, *LENGTH_BUCKETS)
    if counts is None:
        # Bucketing scans its input up to three times, so materialize the text lengths once.
        lengths = materialize(lengths)
    return build_bucket_profile(lengths, LENGTH_BUCKETS, counts)


def engagement_profile(
    questions: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Compute outcome metrics by decile of comments and views, and by quartile of score."""
    return build_bucket_profile(questions, ENGAGEMENT_BUCKETS, counts)


def build_bucket_profile(
    questions: DataFrame, buckets: Mapping[str, int], counts: DataFrame | None = None
) -> DataFrame:
    """Compute outcome metrics per exact NTILE bucket of each column; ``question_id`` breaks ties.

    If ``counts`` is given, ``questions`` is not scanned. ``counts`` must be the output of
    ``compute_bucket_counts`` for at least these columns.
    """
    if counts is None:
        counts = compute_bucket_counts(questions, buckets)
    else:
        counts = counts.filter(col("quality").isin(list(buckets)))
    return counts.select(
        "quality", "decile", "min_value", "max_value", *_outcome_columns()
    )


def compute_bucket_counts(
    questions: DataFrame, buckets: Mapping[str, int]
) -> DataFrame:
    """Compute each bucket's value range and outcome counts, sharing scans across all columns."""
    unpivoted = questions.unpivot(
        ["question_id", *_OUTCOME_INPUTS], list(buckets), "quality", "value"
    )
    num_buckets = coalesce(
        *[when(col("quality") == name, n) for name, n in buckets.items()]
    )
    cells = aggregate_ntile_cells(
        unpivoted, "quality", "value", "question_id", num_buckets, outcome_counts()
    )
    return cells.groupBy("quality", col("bucket").alias("decile")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *rolled_up_outcome_counts(),
    )


def discrete_quality_profile(
    questions: DataFrame, qualities: Sequence[str] = DISCRETE_ATTRIBUTES
) -> DataFrame:
    """Compute outcome metrics per value of each column; ``bucket`` holds the value as a string."""
    string_columns = [col(name).cast("string").alias(name) for name in qualities]
    unpivoted = questions.unpivot(_OUTCOME_INPUTS, string_columns, "quality", "bucket")
    counts = unpivoted.groupBy("quality", "bucket").agg(*outcome_counts())
    return counts.select("quality", "bucket", *_outcome_columns())


def _outcome_columns() -> list[Column]:
    total_questions = col("total_questions")
    return [
        total_questions,
        rounded_ratio(col("total_answers"), total_questions).alias(
            "avg_answers_per_question"
        ),
        per_question("answered").alias("answer_rate"),
        per_question("accepted").alias("acceptance_rate"),
    ]
