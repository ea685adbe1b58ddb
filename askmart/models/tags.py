"""Tag star schema: the tag dimension and the daily tag fact table.

Tag measures are additive across days but not tags, as a question counts under each of its tags.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, posexplode_outer, when

from askmart.functions.keys import tag_day_key
from askmart.functions.tags import split_tags
from askmart.functions.times import utc_midnight
from askmart.models.questions import FACT_COLUMNS
from askmart.operators.joins import join_null_safe

TAG_DAY_GRAIN = ("tag_name", "date_day")

TAG_MEASURES = (
    "total_questions",
    "total_answers",
    "questions_with_accepted_answer",
    "questions_with_answers",
    "total_views",
    "total_comments",
    "total_score",
    "total_favorites",
)

# The staged columns that the tag measures are computed from.
TAG_INPUTS = ("tags", "has_accepted_answer", *FACT_COLUMNS)


def dim_tags(staged_tags: DataFrame) -> DataFrame:
    """Build the tag dimension. ``tag_volume`` comes from the catalog and is never recomputed."""
    return staged_tags.withColumnRenamed("questions_count", "tag_volume")


def fact_tag_daily(
    staged: DataFrame, staged_tags: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return one row per tag and UTC creation day; ``tag_id`` is null for tags not in the catalog.

    If given, ``only`` restricts the result to the tag-days it contains.
    """
    return with_tag_day_keys(aggregate_tag_days(staged, only), staged_tags)


def aggregate_tag_days(staged: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Aggregate a batch or stream of questions into measures per tag and UTC creation day."""
    return sum_tag_measures(
        filter_tag_days(explode_tag_occurrences(staged), only), *TAG_DAY_GRAIN
    )


def filter_tag_days(df: DataFrame, tag_days: DataFrame | None) -> DataFrame:
    """Keep the rows that match ``tag_days``, or all rows if it is None."""
    return (
        df
        if tag_days is None
        else join_null_safe(df, tag_days, TAG_DAY_GRAIN, "left_semi")
    )


def explode_tag_occurrences(staged: DataFrame) -> DataFrame:
    """Explode questions into one row per tag occurrence, with its contribution to each measure.

    Only a tag's first occurrence in a question adds to ``total_questions``. That turns the distinct
    count into a sum, which needs one shuffle instead of two and also works on a stream.
    """
    tokenized = staged.withColumn("pieces", split_tags("tags"))
    # posexplode_outer stops Spark from inferring a filter that would split every string twice more.
    exploded = tokenized.select(
        "*", posexplode_outer("pieces").alias("index", "tag_name")
    )
    is_first = array_position("pieces", col("tag_name")) == col("index") + 1
    return exploded.filter(col("tag_name").isNotNull()).select(
        "tag_name",
        utc_midnight("creation_date").alias("date_day"),
        is_first.cast("long").alias("total_questions"),
        col("answer_count").alias("total_answers"),
        col("has_accepted_answer").cast("long").alias("questions_with_accepted_answer"),
        when(col("answer_count") > 0, 1).otherwise(0).alias("questions_with_answers"),
        col("view_count").alias("total_views"),
        col("comment_count").alias("total_comments"),
        col("score").alias("total_score"),
        col("favorite_count").alias("total_favorites"),
    )


def sum_tag_measures(df: DataFrame, *grain: str) -> DataFrame:
    """Roll tag occurrences or tag-days up to ``grain``."""
    return df.groupBy(*grain).agg(*[F.sum(name).alias(name) for name in TAG_MEASURES])


def with_tag_day_id(df: DataFrame) -> DataFrame:
    """Add the surrogate key of each row's tag and day."""
    return df.withColumn("tag_daily_id", tag_day_key(col("tag_name"), col("date_day")))


def with_tag_day_keys(tag_days: DataFrame, staged_tags: DataFrame) -> DataFrame:
    """Prepend the surrogate key and catalog id columns to aggregated tag-days.

    After aggregation a tag has at most one row per day, so a popular tag cannot skew the join.
    """
    joined = tag_days.join(staged_tags.select("tag_name", "tag_id"), "tag_name", "left")
    return with_tag_day_id(joined).select("tag_daily_id", "tag_id", *tag_days.columns)
