"""Staging models: raw rows mapped to the warehouse's column names.

Nothing is filtered or cleaned here, so data quality checks see the sources as they are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lower

from askmart.functions.tags import tag_count


def stg_questions(posts_questions: DataFrame) -> DataFrame:
    """Stage questions with lower-case tags, text lengths, status flags and the tag count."""
    return posts_questions.select(*_question_columns())


def stg_question_changes(question_changes: DataFrame) -> DataFrame:
    """Stage the question change feed with its metadata and the ``stg_questions`` columns."""
    return question_changes.select(
        "change_id", "load_date", "is_deleted", *_question_columns()
    )


def stg_answers(posts_answers: DataFrame) -> DataFrame:
    """Stage answers, keyed by ``answer_id`` with ``question_id`` as a foreign key."""
    return posts_answers.select(
        col("id").alias("answer_id"),
        "body",
        "comment_count",
        "creation_date",
        "last_activity_date",
        "last_edit_date",
        "owner_user_id",
        col("parent_id").alias("question_id"),
        "score",
    )


def stg_users(forum_users: DataFrame) -> DataFrame:
    """Stage user accounts, which also serve as the user dimension."""
    return forum_users.withColumnsRenamed({"id": "user_id", "views": "profile_views"})


def stg_tags(forum_tags: DataFrame) -> DataFrame:
    """Stage the tag catalog, preserving the case of tag names."""
    return forum_tags.withColumnsRenamed({"id": "tag_id", "count": "questions_count"})


def stg_votes(post_votes: DataFrame) -> DataFrame:
    """Stage votes on questions and answers."""
    return post_votes.withColumnRenamed("id", "vote_id")


def stg_comments(post_comments: DataFrame) -> DataFrame:
    """Stage comments on questions and answers."""
    return post_comments.withColumnRenamed("id", "comment_id")


def stg_badges(user_badges: DataFrame) -> DataFrame:
    """Stage badge awards."""
    return user_badges.withColumnsRenamed({"id": "award_id", "date": "awarded_at"})


def _question_columns() -> list[Column | str]:
    return [
        col("id").alias("question_id"),
        "title",
        "body",
        "accepted_answer_id",
        col("accepted_answer_id").isNotNull().alias("has_accepted_answer"),
        "answer_count",
        "comment_count",
        "creation_date",
        "favorite_count",
        "last_activity_date",
        "last_edit_date",
        "owner_user_id",
        "score",
        lower("tags").alias("tags"),
        "view_count",
        length("body").cast("long").alias("body_length"),
        length("title").cast("long").alias("title_length"),
        col("last_edit_date").isNotNull().alias("has_been_edited"),
        tag_count("tags").alias("tag_count"),
    ]
