"""Build the whole warehouse, or publish one model, from the raw tables in ``source_dir``.

Each job writes to ``output_dir`` and reads its result back from there. Rerunning a job, including
after an interrupted run, overwrites the existing tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from askmart.catalog import describe_columns, register_views
from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.models.registry import CORE_MODELS
from askmart.operators.joins import union_all
from askmart.reports.catalog import publish_reports
from askmart.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the ten models and the eight reports; return each model's layer and row count.

    Models are rebuilt from the snapshot, so the next daily refresh reprocesses all loads.
    They can be queried in the session by layer and name, e.g. ``marts.fact_question``.
    """
    warehouse = Warehouse(spark, source_dir, output_dir, run_date)
    warehouse.publish_all(CORE_MODELS)
    publish_reports(warehouse)
    register_views(warehouse)
    return union_all(
        warehouse.own_rows(name).select(
            lit(model.layer).alias("layer"),
            lit(name).alias("model"),
            count("*").alias("row_count"),
        )
        for name, model in CORE_MODELS.items()
    )


def warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Register the ten models as views, building only those that are not stored yet.

    Returns each column's type, row count and null count, as queried through those views.
    """
    warehouse = Warehouse(spark, source_dir, output_dir, run_date).publish_missing()
    views = register_views(warehouse)
    return union_all(
        describe_columns(views[name]).select(
            lit(model.layer).alias("layer"), lit(name).alias("model"), "*"
        )
        for name, model in CORE_MODELS.items()
    )


def stg_questions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged questions, with lower-case tags, lengths, flags and the tag count."""
    return Warehouse(spark, source_dir, output_dir).publish("stg_questions")


def stg_answers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged answers without deduplicating redelivered rows."""
    return Warehouse(spark, source_dir, output_dir).publish("stg_answers")


def stg_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged users, which also serve as the user dimension."""
    return Warehouse(spark, source_dir, output_dir).publish("stg_users")


def stg_tags(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged tag catalog."""
    return Warehouse(spark, source_dir, output_dir).publish("stg_tags")


def dim_tags(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged tag catalog and the tag dimension derived from it."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    warehouse.publish("stg_tags")
    return warehouse.publish("dim_tags")


def canonical_tags(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from each distinct tag string to its order-independent group."""
    return Warehouse(spark, source_dir, output_dir).publish("canonical_tags")


def dim_question(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the question dimension, with each question's tag group and that group's volume."""
    return Warehouse(spark, source_dir, output_dir).publish("dim_question")


def fact_question(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the narrow fact table with one row of counters per question."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_question")


def fact_tag_daily(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily tag fact table, so that queries need not explode each question's tags."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_tag_daily")


def fact_answers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per answer with acceptance, latency, word count and author reputation."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_answers")


def fact_votes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per vote with its question and its post's running score."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_votes")


def fact_comments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per comment with its question, thread depth and response time."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_comments")


def fact_post_edits(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per question edit, recording what changed."""
    return Warehouse(spark, source_dir, output_dir).publish("fact_post_edits")


def dim_question_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of question attributes, with validity ranges by load."""
    return Warehouse(spark, source_dir, output_dir).publish("dim_question_history")
