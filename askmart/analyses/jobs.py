"""Job entry points that each run one analysis on the raw tables in ``source_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askmart.analyses import answers, cooccurrence, estimates, tags, users
from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.warehouse import Warehouse


def current_year_tag_leaders(
    spark: SparkSession, source_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank high-volume tags by answers and acceptance rate for the year of ``run_date``."""
    warehouse = Warehouse(spark, source_dir)
    return tags.tag_leaders(
        warehouse["stg_questions"], warehouse["dim_tags"], run_date.year
    )


def tag_volume_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare catalog tag volumes with actual counts, flagging unlisted and unused tags."""
    warehouse = Warehouse(spark, source_dir)
    return tags.tag_volume_drift(warehouse["stg_questions"], warehouse["dim_tags"])


def tag_weighted_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute questions, answers and views to tags, weighted to sum to the forum totals."""
    return tags.tag_weighted_attribution(_read_questions(spark, source_dir))


def tag_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each tag's share, rank, growth and acceptance rate by year."""
    return tags.tag_yearly_trends(_read_questions(spark, source_dir))


def tag_pair_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tag co-occurrences and compare pair acceptance rates with per-tag rates."""
    return cooccurrence.tag_pair_performance(_read_questions(spark, source_dir))


def tag_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster strongly co-occurring tags into topics using connected components."""
    return cooccurrence.cluster_tags(_read_questions(spark, source_dir))


def frequent_tag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of up to five tags with at least 0.1% support, and their acceptance rates."""
    return cooccurrence.find_frequent_tag_sets(_read_questions(spark, source_dir))


def answer_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return questions whose answer count or accepted answer does not match the answers table."""
    warehouse = Warehouse(spark, source_dir)
    return answers.reconcile_answer_counts(
        warehouse["stg_questions"], warehouse["stg_answers"]
    )


def first_answer_latency_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute first-answer latency percentiles per tag."""
    warehouse = Warehouse(spark, source_dir)
    return answers.first_answer_latency_by_tag(
        warehouse["stg_questions"], warehouse["stg_answers"]
    )


def activity_by_question_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate answers, comments and votes, segmented by question tag count and body length."""
    warehouse = Warehouse(spark, source_dir)
    return answers.activity_by_question_segment(
        warehouse["stg_questions"],
        warehouse["stg_answers"],
        warehouse["stg_comments"],
        warehouse["stg_votes"],
    )


def outcomes_by_asker_reputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute answer and acceptance rates by asker reputation bucket."""
    warehouse = Warehouse(spark, source_dir)
    return users.outcomes_by_asker_reputation(
        warehouse["stg_questions"], warehouse["stg_users"]
    )


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each user's questions, answers and badges."""
    warehouse = Warehouse(spark, source_dir)
    return users.user_activity_summary(
        warehouse["stg_users"],
        warehouse["stg_questions"],
        warehouse["stg_answers"],
        warehouse["stg_badges"],
    )


def user_expertise_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score user expertise with PageRank over edges from askers to accepted answer authors."""
    warehouse = Warehouse(spark, source_dir)
    return users.user_expertise_rank(
        warehouse["stg_questions"], warehouse["stg_answers"]
    )


def approx_quality_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate decile boundaries for lengths, comments, score and views in a single scan."""
    return estimates.approx_quality_deciles(_read_questions(spark, source_dir))


def approx_askers_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct askers per tag, by year and for all time."""
    return estimates.approx_askers_by_tag(_read_questions(spark, source_dir))


def approx_frequent_tag_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find high-volume tag combinations without counting each rare one."""
    return estimates.approx_frequent_tag_groups(_read_questions(spark, source_dir))


def _read_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir)["stg_questions"]
