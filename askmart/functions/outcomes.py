"""Aggregate expressions for answer and acceptance metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide


def is_answered() -> Column:
    """Return whether ``answer_count`` is positive, treating null as false."""
    return coalesce(col("answer_count") > 0, lit(False))


def acceptance_counts() -> list[Column]:
    """Return the additive aggregates ``questions`` and ``accepted``."""
    return [
        count("*").alias("questions"),
        count_if("has_accepted_answer").alias("accepted"),
    ]


def outcome_counts() -> list[Column]:
    """Return additive ``total_questions``, ``total_answers``, ``answered`` and ``accepted``."""
    return [
        count("*").alias("total_questions"),
        F.sum("answer_count").alias("total_answers"),
        count_if(is_answered()).alias("answered"),
        count_if("has_accepted_answer").alias("accepted"),
    ]


def rolled_up_outcome_counts() -> list[Column]:
    """Return aggregates that roll up ``outcome_counts`` from a finer grain."""
    names = ("total_questions", "total_answers", "answered", "accepted")
    return [F.sum(name).alias(name) for name in names]


def per_question(count_col: str) -> Column:
    """Divide an outcome count by ``total_questions``, which includes unanswered questions."""
    return try_divide(count_col, "total_questions")
