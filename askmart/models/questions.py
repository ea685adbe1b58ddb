"""Question star schema: a narrow fact table, its dimension, and the tag string to group mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from askmart.functions.keys import surrogate_key
from askmart.functions.tags import canonical_tag_group
from askmart.operators.joins import join_dimension
from askmart.sources.files import materialize

VOLUME_COLUMN = "tag_combination_volume"

FACT_COLUMNS = (
    "question_id",
    "creation_date",
    "accepted_answer_id",
    "score",
    "view_count",
    "answer_count",
    "comment_count",
    "favorite_count",
)

DIMENSION_COLUMNS = (
    "question_id",
    "title",
    "body_length",
    "title_length",
    "has_been_edited",
    "tag_count",
    "tags_group",
    "tag_combination",
    "tags_group_id",
    VOLUME_COLUMN,
    "has_accepted_answer",
    "creation_date",
    "last_activity_date",
    "last_edit_date",
    "owner_user_id",
    "accepted_answer_id",
)

# The staged columns that the mapping and the dimension are built from.
MAPPING_INPUTS = ("tags", "creation_date", "last_edit_date")
_TAG_DERIVED_COLUMNS = ("tags_group", "tag_combination", "tags_group_id", VOLUME_COLUMN)
DIMENSION_INPUTS = (
    "tags",
    *[name for name in DIMENSION_COLUMNS if name not in _TAG_DERIVED_COLUMNS],
)

GROUP_KEY = "group_key"


def fact_question(staged: DataFrame) -> DataFrame:
    """Return one row per question with its creation date, accepted answer and source counters."""
    return staged.select(*FACT_COLUMNS)


def dim_question(staged: DataFrame) -> DataFrame:
    """Return one row per question with its attributes, tag group and all-time group volume."""
    return with_group_volume(dimension_rows(staged)).select(*DIMENSION_COLUMNS)


def dimension_rows(staged: DataFrame) -> DataFrame:
    """Build the dimension without the volume, so each row depends only on its own question."""
    return with_tag_group(staged).select(
        *[name for name in DIMENSION_COLUMNS if name != VOLUME_COLUMN]
    )


def canonical_tags(staged: DataFrame) -> DataFrame:
    """Return one row per distinct tag string with its group and latest creation and edit dates."""
    tag_strings = (
        staged.filter(col("tags").isNotNull())
        .groupBy("tags")
        .agg(*[F.max(name).alias(name) for name in ("creation_date", "last_edit_date")])
    )
    return with_tag_group(tag_strings).select(
        col("tags").alias("raw_tags"),
        "tags_group",
        "tag_combination",
        "tags_group_id",
        "creation_date",
        "last_edit_date",
    )


def with_tag_group(df: DataFrame) -> DataFrame:
    """Add the order-independent group of ``tags`` and its surrogate key.

    The key is null only for null tags. Sorting a few tags within each row is much cheaper than
    shuffling every question to join it to ``canonical_tags``, so both models use this function.
    """
    group = col("tags_group")
    grouped = df.withColumns(
        {"tags_group": canonical_tag_group("tags"), "has_tags": col("tags").isNotNull()}
    )
    group_id = when(col("has_tags"), surrogate_key(group))
    return grouped.withColumns(
        {"tag_combination": group, "tags_group_id": group_id}
    ).drop("has_tags")


def group_volumes(questions: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the questions in each tag group, or sum their ``weight`` if given."""
    return (
        _with_join_key(questions)
        .groupBy(GROUP_KEY)
        .agg(F.sum(lit(weight)).alias(VOLUME_COLUMN))
    )


def with_group_volume(
    questions: DataFrame, volumes: DataFrame | None = None
) -> DataFrame:
    """Add the volume of each question's group, from stored ``group_volumes`` or a new count.

    Uses a join because a window would send the largest group to a single task. The volumes also
    identify the hot keys to salt. The many single-question groups skip the lookup and default to 1.
    """
    has_multiple_questions = col(VOLUME_COLUMN) > 1
    if volumes is None:
        volumes = materialize(group_volumes(questions).filter(has_multiple_questions))
    lookup = volumes.filter(has_multiple_questions)
    joined = join_dimension(
        _with_join_key(questions), lookup, GROUP_KEY, "question_id", sizes=VOLUME_COLUMN
    )
    return joined.fillna(1, VOLUME_COLUMN).drop(GROUP_KEY)


def _with_join_key(questions: DataFrame) -> DataFrame:
    """Add a join key that maps the null group to the empty string, which no real group uses."""
    return questions.withColumn(GROUP_KEY, coalesce("tags_group", lit("")))
