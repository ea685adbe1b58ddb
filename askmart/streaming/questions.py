"""Streaming jobs for questions and their change feed.

Each job reads the raw files in ``source_dir``, maintains a table in the live layer of ``output_dir``
and returns it. The result does not depend on batch boundaries, arrival order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from askmart.functions.tags import canonical_tag_group
from askmart.models import staging, tags
from askmart.models.registry import CREATION_DATE_PARTITIONING, TAG_DAY_PARTITIONING
from askmart.operators.joins import union_all
from askmart.operators.merge import get_latest_per_key
from askmart.sources.partitions import BUCKET, Partitioning
from askmart.streaming.runner import Pace, run_stream
from askmart.warehouse import LIVE, Warehouse

_CURRENT_COLUMNS = (
    "question_id",
    "change_id",
    "title",
    "body_length",
    "tags",
    "tag_count",
    "accepted_answer_id",
    "creation_date",
    "last_edit_date",
    "owner_user_id",
    "score",
    "view_count",
    "answer_count",
    "comment_count",
    "favorite_count",
)

# To limit skew, tag strings are first deduplicated within this many salt buckets, then globally.
_TAG_STRING_SALT_BUCKETS = 64


def stream_question_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the current version of each question by merging the change feed into the snapshot.

    The streaming state holds the latest change per question, including deletes, so an out-of-order
    older change cannot overwrite a newer version or restore a deleted question.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    target = warehouse.table(
        "current_questions",
        LIVE,
        key=["question_id"],
        partitioning=CREATION_DATE_PARTITIONING,
    )
    if not target.exists():
        snapshot = warehouse["stg_questions"].withColumn(
            "change_id", lit(None).cast("long")
        )
        target.replace(snapshot.select(*_CURRENT_COLUMNS))

    def write_batch(batch: DataFrame, label: str) -> None:
        target.merge(batch, label, deleted=col("is_deleted"))

    changes = staging.stg_question_changes(pace.read(warehouse, "question_changes"))
    versions = changes.select(*_CURRENT_COLUMNS, "is_deleted")
    return run_stream(
        get_latest_per_key(versions, target.key, "change_id"), target, write_batch, pace
    )


def stream_tag_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily tag measures as questions arrive; each batch upserts the rows it changed."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    tag_daily = warehouse.table(
        "tag_daily", LIVE, key=tags.TAG_DAY_GRAIN, partitioning=TAG_DAY_PARTITIONING
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        keyed = tags.with_tag_day_keys(batch, warehouse["stg_tags"])
        tag_daily.merge(
            keyed.select(*tags.TAG_DAY_GRAIN, "tag_id", *tags.TAG_MEASURES), label
        )

    questions = staging.stg_questions(pace.read(warehouse, "posts_questions"))
    return run_stream(tags.aggregate_tag_days(questions), tag_daily, write_batch, pace)


def stream_tag_group_volume(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each tag group's volume, accepted-answer count and exact distinct spelling count.

    The totals are held in streaming state. Spellings are counted from a deduplicated stream of raw
    tag strings, so no single state row has to hold all of a group's spellings.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    group_partitioning = Partitioning(BUCKET, "tags_group", is_scattered=True)
    tag_groups = warehouse.table(
        "tag_groups", LIVE, key=["tags_group"], partitioning=group_partitioning
    )

    timestamp_columns = ["creation_date", "last_edit_date"]
    questions = staging.stg_questions(pace.read(warehouse, "posts_questions"))
    salted = questions.select(
        "tags", pmod(xxhash64("question_id"), _TAG_STRING_SALT_BUCKETS)
    )
    spellings = salted.dropDuplicates().select("tags").dropDuplicates()
    events = union_all(
        [
            questions.select(
                "tags", "question_id", "accepted_answer_id", *timestamp_columns
            ),
            spellings.withColumn("spelling", col("tags")),
        ]
    )
    totals = events.groupBy(canonical_tag_group("tags").alias("tags_group")).agg(
        count("question_id").alias("tag_combination_volume"),
        count("accepted_answer_id").alias("questions_with_accepted_answer"),
        count("spelling").alias("raw_spellings"),
        *[F.max(column).alias(column) for column in timestamp_columns],
    )
    return run_stream(totals, tag_groups, tag_groups.merge, pace)
