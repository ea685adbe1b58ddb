"""Analyses that join questions to their answers, comments and votes."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, struct, when, zeroifnull

from askmart.analyses.tags import explode_tags
from askmart.functions.times import seconds_between, utc_date
from askmart.models.activity import build_post_index
from askmart.operators.joins import join_dimension, union_all
from askmart.operators.ordering import exact_quantiles
from askmart.operators.sizing import sized_for_ids
from askmart.sources.files import materialize

WAIT_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}

_DAYS_PER_WEEK = 7


def reconcile_answer_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return questions whose answer count or accepted answer does not match the answers table."""
    answer_keys = answers.select("answer_id", "question_id").distinct()
    actual_counts = answer_keys.groupBy("question_id").agg(
        count("*").alias("actual_answers")
    )
    with_counts = questions.join(actual_counts, "question_id", "left").fillna(
        0, "actual_answers"
    )
    answer_lookup = answer_keys.select(
        col("answer_id").alias("accepted_answer_id"),
        struct("question_id").alias("answer"),
    )
    joined = join_dimension(
        with_counts, answer_lookup, "accepted_answer_id", "question_id", probe=questions
    )
    status = (
        when(col("accepted_answer_id").isNull(), "none")
        .when(col("answer").isNull(), "missing")
        .when(col("answer.question_id") == col("question_id"), "ok")
        .otherwise("wrong_parent")
    )
    return joined.select(
        "question_id",
        "answer_count",
        "actual_answers",
        col("answer_count").eqNullSafe(col("actual_answers")).alias("count_matches"),
        "accepted_answer_id",
        status.alias("accepted_status"),
    ).filter("NOT count_matches OR accepted_status IN ('missing', 'wrong_parent')")


def first_answer_latency_by_tag(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of first-answer latency per tag.

    Answers that predate their question were moved from another question and are excluded.
    """
    question_times = questions.select(
        "question_id", col("creation_date").alias("asked_at")
    )
    answer_times = answers.select("question_id", "creation_date").distinct()
    latencies = (
        join_dimension(
            answer_times,
            question_times,
            "question_id",
            "creation_date",
            how="inner",
            probe=answers,
        )
        .filter(col("creation_date") >= col("asked_at"))
        .groupBy("question_id")
        .agg(F.min(seconds_between("asked_at", "creation_date")).alias("wait"))
    )
    exploded = explode_tags(questions.join(latencies, "question_id", "left"))
    histogram = materialize(exploded.groupBy("tag", "wait").count())
    has_answer = col("wait").isNotNull()
    counts = histogram.groupBy("tag").agg(
        F.sum("count").alias("questions"),
        F.sum(when(has_answer, col("count")).otherwise(0)).alias("answered_questions"),
    )
    quantiles = exact_quantiles(
        histogram.filter(has_answer), "tag", "wait", "count", WAIT_QUANTILES
    )
    return counts.join(quantiles, "tag", "left")


def activity_by_question_segment(
    questions: DataFrame,
    answers: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    tag_count_threshold: int = 3,
    body_length_threshold: int = 1_000,
) -> DataFrame:
    """Aggregate question activity, segmented by tag count and body length.

    Questions are split by whether they have at least ``tag_count_threshold`` tags and whether
    their body is longer than ``body_length_threshold``. ``vote_velocity`` is the average number
    of votes per day on the question itself during its first week.
    """
    segments = [
        (col("tag_count") >= tag_count_threshold).eqNullSafe(True).alias("many_tags"),
        (col("body_length") > body_length_threshold)
        .eqNullSafe(True)
        .alias("long_body"),
    ]
    activity = activity_per_question(questions, answers, comments, votes)
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in activity.columns[1:]]
    totals = (
        questions.select("question_id", *segments)
        .join(activity, "question_id", "left")
        .groupBy("many_tags", "long_body")
        .agg(count("*").alias("questions"), *sum_exprs)
    )
    with sized_for_ids(questions, answers, comments, votes):
        totals = materialize(totals)
    return totals.withColumns(
        {
            "answers_per_question": col("answers") / col("questions"),
            "vote_velocity": col("first_week_votes")
            / _DAYS_PER_WEEK
            / col("questions"),
        }
    )


def activity_per_question(
    questions: DataFrame, answers: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count answers, comments and votes per ``question_id``, including activity on its answers.

    The event tables are unioned rather than joined to avoid fan-out. Comments and votes are
    pre-aggregated by post and day before the join to posts.
    """
    comment_events = comments.select("comment_id", "post_id").distinct()
    vote_events = votes.select(
        "vote_id", "post_id", utc_date("creation_date").alias("day")
    ).distinct()
    post_activity = (
        union_all([comment_events, vote_events])
        .groupBy("post_id", "day")
        .agg(count("comment_id").alias("comments"), count("vote_id").alias("votes"))
        .join(build_post_index(questions, answers), "post_id")
    )
    post_age_days = date_diff("day", utc_date("posted_at"))
    in_first_week = col("is_question") & post_age_days.between(0, _DAYS_PER_WEEK - 1)
    all_activity = union_all(
        [post_activity, answers.select("answer_id", "question_id").distinct()]
    )
    return all_activity.groupBy("question_id").agg(
        count("answer_id").alias("answers"),
        F.sum("comments").alias("comments"),
        F.sum("votes").alias("votes"),
        F.sum(when(in_first_week, col("votes"))).alias("first_week_votes"),
    )
