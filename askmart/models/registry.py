"""Model registry: the layer, inputs and storage layout of each model, by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from askmart.models import activity, calendar, history, questions, staging, tags
from askmart.sources.partitions import BUCKET, PERIOD, Partitioning

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


class Model(NamedTuple):
    """Definition of a warehouse model.

    Attributes:
        build: takes a DataFrame for each of ``inputs``, which are raw tables or other models. A
            model without inputs takes the session and the run date instead.
        merge_key: the columns on which a refresh merges into the stored model.
        partitioning: the stored model's partition layout; a refresh rewrites affected partitions.
        file_order: the sort columns within each stored file, which enable data skipping.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    file_order: tuple[str, ...] = ()


_QUESTION_INPUTS = ("stg_questions",)
_POST_INPUTS = ("stg_questions", "stg_answers")
_VERSION_INPUTS = ("stg_questions", "stg_changes")

CREATION_DATE_PARTITIONING = Partitioning(PERIOD, "creation_date")
TAG_DAY_PARTITIONING = Partitioning(PERIOD, "date_day", is_scattered=True)
_QUESTION_GRAIN_OPTIONS = {
    "merge_key": ("question_id",),
    "partitioning": CREATION_DATE_PARTITIONING,
}

# The ten models of a full build.
CORE_MODELS = {
    "stg_questions": Model(
        STAGING, staging.stg_questions, ("posts_questions",), **_QUESTION_GRAIN_OPTIONS
    ),
    "stg_answers": Model(STAGING, staging.stg_answers, ("posts_answers",)),
    "stg_users": Model(STAGING, staging.stg_users, ("forum_users",)),
    "stg_tags": Model(STAGING, staging.stg_tags, ("forum_tags",)),
    "canonical_tags": Model(
        INTERMEDIATE,
        questions.canonical_tags,
        _QUESTION_INPUTS,
        merge_key=("raw_tags",),
        partitioning=Partitioning(BUCKET, "raw_tags", is_scattered=True),
    ),
    "dim_question": Model(
        MARTS, questions.dimension_rows, _QUESTION_INPUTS, **_QUESTION_GRAIN_OPTIONS
    ),
    "fact_question": Model(
        MARTS, questions.fact_question, _QUESTION_INPUTS, **_QUESTION_GRAIN_OPTIONS
    ),
    "dim_tags": Model(MARTS, tags.dim_tags, ("stg_tags",)),
    "fact_tag_daily": Model(
        MARTS,
        tags.fact_tag_daily,
        ("stg_questions", "stg_tags"),
        merge_key=tags.TAG_DAY_GRAIN,
        partitioning=TAG_DAY_PARTITIONING,
        file_order=("date_day",),
    ),
    "time_spine": Model(MARTS, calendar.time_spine),
}

# Models over the activity logs and the change feed, published on request.
ACTIVITY_MODELS = {
    "stg_changes": Model(STAGING, staging.stg_question_changes, ("question_changes",)),
    "stg_votes": Model(STAGING, staging.stg_votes, ("post_votes",)),
    "stg_comments": Model(STAGING, staging.stg_comments, ("post_comments",)),
    "stg_badges": Model(STAGING, staging.stg_badges, ("user_badges",)),
    "fact_answers": Model(MARTS, activity.fact_answers, (*_POST_INPUTS, "stg_users")),
    "fact_votes": Model(MARTS, activity.fact_votes, ("stg_votes", *_POST_INPUTS)),
    "fact_comments": Model(
        MARTS, activity.fact_comments, ("stg_comments", *_POST_INPUTS)
    ),
    "fact_post_edits": Model(MARTS, activity.fact_post_edits, _VERSION_INPUTS),
    "dim_question_history": Model(MARTS, history.dim_question_history, _VERSION_INPUTS),
}

MODELS = CORE_MODELS | ACTIVITY_MODELS
