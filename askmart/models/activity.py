"""Fact tables for question activity: answers, votes, comments and edits.

The source logs may contain duplicate rows. Text columns are reduced to counts or digests
before deduplication to avoid shuffling post bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from askmart.functions.tags import canonical_tag_group
from askmart.functions.text import digest, word_count
from askmart.functions.times import seconds_between
from askmart.operators.joins import join_dimension, union_all
from askmart.operators.ordering import scan_groups

# The vote_type_id values that affect a post's score.
UP_VOTE = 2
DOWN_VOTE = 3


def build_post_index(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one row per ``post_id`` with its question ID and creation time.

    An ID that matches both a question and an answer resolves to the question.
    """
    question_posts_df = questions.select(
        col("question_id").alias("post_id"),
        lit(True).alias("asked"),
        col("creation_date").alias("asked_at"),
    )
    answer_posts_df = answers.select(
        col("answer_id").alias("post_id"),
        col("question_id").alias("parent_id"),
        col("creation_date").alias("answered_at"),
    )
    is_question = count("asked") > 0
    grouped_posts = union_all([question_posts_df, answer_posts_df]).groupBy("post_id")
    return grouped_posts.agg(
        is_question.alias("is_question"),
        when(is_question, col("post_id"))
        .otherwise(F.max("parent_id"))
        .alias("question_id"),
        when(is_question, F.max("asked_at"))
        .otherwise(F.max("answered_at"))
        .alias("posted_at"),
    )


def fact_answers(
    questions: DataFrame, answers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per answer with its accepted flag, latency, word count and author reputation."""
    deduped_df = answers.select(
        "answer_id",
        "question_id",
        "owner_user_id",
        "score",
        "creation_date",
        word_count("body").alias("word_count"),
    ).distinct()
    parents_df = questions.select(
        "question_id", "accepted_answer_id", col("creation_date").alias("asked_at")
    )
    authors_df = users.select(
        col("user_id").alias("owner_user_id"),
        col("reputation").alias("owner_reputation"),
    )
    joined_df = join_dimension(
        deduped_df, parents_df, "question_id", "answer_id", probe=answers
    )
    return join_dimension(
        joined_df, authors_df, "owner_user_id", "answer_id", probe=answers
    ).select(
        "answer_id",
        "question_id",
        "owner_user_id",
        "score",
        col("answer_id").eqNullSafe(col("accepted_answer_id")).alias("is_accepted"),
        "creation_date",
        seconds_between("asked_at", "creation_date").alias("latency_seconds"),
        "word_count",
        "owner_reputation",
    )


def fact_votes(votes: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one row per vote with its question ID and the post's running score after the vote."""
    vote_type = col("vote_type_id")
    score_change = (
        when(vote_type == UP_VOTE, 1)
        .when(vote_type == DOWN_VOTE, -1)
        .otherwise(0)
        .cast("long")
    )
    scored_df = scan_groups(
        votes.withColumn("score_change", score_change),
        by="post_id",
        order=["creation_date", "vote_id"],
        running={"running_score": col("score_change")},
        attach=build_post_index(questions, answers),
        distinct=True,
    )
    return scored_df.select(
        "vote_id",
        "post_id",
        "question_id",
        "vote_type_id",
        "creation_date",
        "score_change",
        when(col("post_id").isNotNull(), col("running_score")).alias("running_score"),
    )


def fact_comments(
    comments: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return one row per comment with its question ID, thread depth and response time.

    The first comment's response time is measured from the post's creation. Comments with a null
    ``post_id`` or ``creation_date`` get a null depth and response time.
    """
    in_thread = col("post_id").isNotNull() & col("creation_date").isNotNull()
    threaded_df = scan_groups(
        comments,
        by="post_id",
        order=["creation_date", "comment_id"],
        running={"depth": in_thread.cast("long")},
        previous={"previous_at": col("creation_date")},
        attach=build_post_index(questions, answers),
        distinct=True,
    )
    response_seconds = seconds_between(
        coalesce("previous_at", "posted_at"), "creation_date"
    )
    return threaded_df.select(
        "comment_id",
        "post_id",
        "question_id",
        "creation_date",
        when(in_thread, col("depth")).alias("depth"),
        when(in_thread, response_seconds).alias("response_seconds"),
    )


def fact_post_edits(questions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per question version with a new edit timestamp, flagging changed fields."""
    revisions_df = changes.filter(~col("is_deleted"))
    updates_df = revisions_df.select(
        "question_id", "change_id", _version_summary()
    ).distinct()
    # Snapshot rows have a null change_id, so they sort before the question's changes.
    snapshot_df = questions.select("question_id", _version_summary()).join(
        revisions_df.select("question_id").distinct(), "question_id"
    )
    scan_kwargs = {"by": "question_id", "order": ["change_id"], "probe": revisions_df}
    new, old = col("version"), col("previous")

    def has_changed(field: str) -> Column:
        return ~new[field].eqNullSafe(old[field])

    versions_df = scan_groups(
        union_all([snapshot_df, updates_df]), previous={"previous": new}, **scan_kwargs
    )
    edits_df = versions_df.filter(
        old.isNotNull() & new["edited_at"].isNotNull() & has_changed("edited_at")
    )
    return scan_groups(edits_df, running={"edit_number": lit(1)}, **scan_kwargs).select(
        "change_id",
        "question_id",
        new["edited_at"].alias("edited_at"),
        "edit_number",
        has_changed("title").alias("title_changed"),
        has_changed("body").alias("body_changed"),
        has_changed("tags").alias("tags_changed"),
        (new["body_length"] - old["body_length"]).alias("body_length_change"),
    )


def _version_summary() -> Column:
    return struct(
        col("last_edit_date").alias("edited_at"),
        digest("title").alias("title"),
        digest("body").alias("body"),
        canonical_tag_group("tags").alias("tags"),
        coalesce("body_length", lit(0)).alias("body_length"),
    ).alias("version")
