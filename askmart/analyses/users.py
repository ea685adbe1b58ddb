"""Analyses of user reputation, activity and expertise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from askmart.functions.numbers import power_of_ten_floor
from askmart.functions.outcomes import (
    outcome_counts,
    per_question,
    rolled_up_outcome_counts,
)
from askmart.operators.graph import page_rank
from askmart.operators.joins import union_all


def outcomes_by_asker_reputation(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate question outcomes by asker reputation, bucketed by powers of ten.

    Askers without a valid reputation are grouped as anonymous, deleted or invalid. Questions are
    pre-aggregated to one row per asker so that high-volume askers do not skew the join.
    """
    asker_counts = questions.groupBy("owner_user_id").agg(*outcome_counts())
    reputations = users.select("user_id", "reputation")
    has_valid_reputation = col("reputation") >= 1
    status = (
        when(col("owner_user_id").isNull(), "anonymous")
        .when(col("user_id").isNull(), "deleted")
        .when(has_valid_reputation, "known")
        .otherwise("invalid")
    )
    bucket = when(has_valid_reputation, power_of_ten_floor(col("reputation")))
    return (
        asker_counts.join(reputations, col("owner_user_id") == col("user_id"), "left")
        .groupBy(status.alias("asker_status"), bucket.alias("reputation_from"))
        .agg(*rolled_up_outcome_counts())
        .withColumn("answer_rate", per_question("answered"))
        .withColumn("acceptance_rate", per_question("accepted"))
        .drop("answered", "accepted")
    )


def user_activity_summary(
    users: DataFrame, questions: DataFrame, answers: DataFrame, badges: DataFrame
) -> DataFrame:
    """Return one row per user with post and badge counts, score, and first and last post times."""
    post_cols = [col("owner_user_id").alias("user_id"), "score", "creation_date"]
    events = union_all(
        [
            questions.select(*post_cols, "question_id"),
            _answers_with_acceptance(questions, answers).select(
                *post_cols, "answer_id", "accepted"
            ),
            badges.select("user_id", "award_id").distinct(),
        ]
    )
    agg_exprs = {
        "questions_asked": count("question_id"),
        "answers_posted": count("answer_id"),
        "answers_accepted": count("accepted"),
        "badges": count("award_id"),
        "post_score": F.sum("score"),
    }
    activity = events.groupBy("user_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.min("creation_date").alias("first_post_at"),
        F.max("creation_date").alias("last_post_at"),
    )
    reputations = users.select("user_id", "reputation")
    return reputations.join(activity, "user_id", "left").fillna(0, list(agg_exprs))


def user_expertise_rank(
    questions: DataFrame,
    answers: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Run PageRank over edges from askers to accepted answer authors, excluding self-loops."""
    edges = (
        _answers_with_acceptance(questions, answers)
        .filter(col("accepted_by") != col("owner_user_id"))
        .groupBy(
            col("accepted_by").alias("source"), col("owner_user_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(edges, damping, iterations)
    return ranks.toDF(
        "user_id", "endorsements_given", "endorsements_received", "expertise"
    )


def _answers_with_acceptance(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Deduplicate answers and add ``accepted`` and ``accepted_by``, both null if not accepted.

    The composite join key makes the join one-to-one, however many answers a question has. Both
    sides grow with the forum, so neither is broadcast.
    """
    acceptances = questions.select(
        "question_id",
        col("accepted_answer_id").alias("answer_id"),
        lit(True).alias("accepted"),
        col("owner_user_id").alias("accepted_by"),
    )
    columns = ["answer_id", "question_id", "owner_user_id", "score", "creation_date"]
    return (
        answers.select(*columns)
        .distinct()
        .join(acceptances.hint("merge"), columns[:2], "left")
    )
