"""Streaming job for votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from askmart.functions.times import utc_date
from askmart.models import staging
from askmart.models.activity import DOWN_VOTE, UP_VOTE, build_post_index
from askmart.sources.files import materialized
from askmart.sources.partitions import PERIOD, Partitioning
from askmart.streaming.lookups import filter_by_batch_keys
from askmart.streaming.runner import Pace, run_stream
from askmart.warehouse import LIVE, Warehouse

_GRAIN = ("question_id", "vote_day")


def stream_vote_velocity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return vote counts per question and UTC day in the live layer of ``output_dir``.

    A vote on an answer is attributed to its question, based on the posts that exist when the stream
    starts. Seen vote ids are held in state, so redeliveries are deduplicated however late they arrive.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    vote_day_partitioning = Partitioning(PERIOD, "vote_day", is_scattered=True)
    velocity = warehouse.table(
        "vote_velocity", LIVE, key=_GRAIN, partitioning=vote_day_partitioning
    )
    post_index = build_post_index(warehouse["stg_questions"], warehouse["stg_answers"])

    def write_batch(batch: DataFrame, label: str) -> None:
        matched_posts = filter_by_batch_keys(batch, posts, "post_id")
        with materialized(count_votes_per_question_day(batch, matched_posts)) as counts:
            velocity.add(counts, label)

    votes = staging.stg_votes(pace.read(warehouse, "post_votes"))
    valid_votes = votes.dropna(subset=["post_id", "creation_date"])
    with materialized(
        post_index.select("post_id", "question_id").orderBy("post_id")
    ) as posts:
        return run_stream(
            valid_votes.dropDuplicates(["vote_id"]), velocity, write_batch, pace
        )


def count_votes_per_question_day(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Count deduplicated votes by question and day, pre-aggregating by post and day for the join."""
    vote_type = col("vote_type_id")
    post_counts = votes.groupBy(
        "post_id", utc_date("creation_date").alias("vote_day")
    ).agg(
        count("*").alias("votes"),
        count_if(vote_type == UP_VOTE).alias("up_votes"),
        count_if(vote_type == DOWN_VOTE).alias("down_votes"),
    )
    return (
        post_counts.join(posts.dropna(subset="question_id"), "post_id")
        .groupBy(*_GRAIN)
        .agg(*[F.sum(name).alias(name) for name in ("votes", "up_votes", "down_votes")])
        .withColumn("net_score", col("up_votes") - col("down_votes"))
    )
