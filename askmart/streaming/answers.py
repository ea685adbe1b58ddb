"""Streaming jobs for answers.

Each job reads the raw files in ``source_dir``, maintains tables in the live layer of ``output_dir``
and returns the main one. The result does not depend on batch boundaries, arrival order or restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from askmart.functions.times import MICROS_PER_DAY, micros_between, period_start
from askmart.models import staging
from askmart.models.registry import CREATION_DATE_PARTITIONING
from askmart.operators.joins import join_dimension, union_all
from askmart.operators.sizing import sized_for_ids, limit_split_size
from askmart.quality.checks import RowCheck
from askmart.quality.suite import SUITE
from askmart.sources.files import materialized, scratch_tables
from askmart.sources.partitions import PERIOD, Partitioning
from askmart.sources.tables import StoredTable
from askmart.streaming.lookups import filter_by_batch_keys
from askmart.streaming.runner import Pace, run_stream
from askmart.warehouse import LIVE, Warehouse


def stream_answer_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate, deduplicate and store incoming answers, and count them by month and outcome.

    An answer that fails a row-level staging check is ``quarantined`` with the names of the failed
    checks. The rest are staged: ``warned`` if their question or owner is unknown when the stream
    starts, otherwise ``clean``. A redelivery, however late, falls in the same partition as its
    original, so each batch checks only its own partitions and id ranges for duplicates.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    staged = warehouse.table(
        "staged_answers", LIVE, partitioning=CREATION_DATE_PARTITIONING
    )
    quarantine = warehouse.table(
        "quarantined_answers", LIVE, partitioning=CREATION_DATE_PARTITIONING
    )
    summary = warehouse.table("answer_ingest", LIVE, key=["creation_month", "outcome"])

    row_checks = [
        check
        for check in SUITE["stg_answers"](warehouse)
        if isinstance(check, RowCheck)
    ]
    failure_labels = [
        when(check.broken, f"{check.kind}:{check.subject}") for check in row_checks
    ]
    is_invalid = coalesce(*failure_labels).isNotNull()
    failed_checks = array_compact(array(*failure_labels)).alias("failed_checks")

    def write_batch(batch: DataFrame, label: str) -> None:
        with scratch_tables() as materialize:
            with sized_for_ids(batch, question_ids, owner_ids):
                classified = _classify_answers(
                    batch, is_invalid, question_ids, owner_ids
                )
                outcomes = materialize(
                    _with_is_new(classified, batch, [staged, quarantine])
                )
            # Write the counts first: after the appends, a replay cannot tell which answers were new.
            counts = outcomes.groupBy(*summary.key).agg(
                count_if("is_new").alias("answers"),
                (F.sum("copies") - count_if("is_new")).alias("redeliveries"),
            )
            summary.add(counts, label)
            flagged = materialize(
                outcomes.filter("outcome != 'clean' OR copies > 1 OR NOT is_new")
            )
            staged.append(
                _deduplicate_new_answers(batch.filter(~is_invalid), flagged), label
            )
            invalid_answers = batch.filter(is_invalid).select("*", failed_checks)
            quarantine.append(_deduplicate_new_answers(invalid_answers, flagged), label)

    answers = staging.stg_answers(pace.read(warehouse, "posts_answers"))
    user_ids = warehouse["stg_users"].select(col("user_id").alias("owner_user_id"))
    with limit_split_size(spark), scratch_tables() as materialize:
        question_ids = materialize(
            warehouse["stg_questions"].select("question_id").orderBy("question_id")
        )
        owner_ids = materialize(user_ids.orderBy("owner_user_id"))
        return run_stream(answers, summary, write_batch, pace)


def _classify_answers(
    batch: DataFrame, is_invalid: Column, question_ids: DataFrame, owner_ids: DataFrame
) -> DataFrame:
    """Return one row per answer in the batch, with its month, outcome and number of copies."""
    month = period_start("creation_date", "month").alias("creation_month")
    group_keys = [
        "answer_id",
        "question_id",
        "owner_user_id",
        month,
        is_invalid.alias("fails"),
    ]
    answers = batch.groupBy(*group_keys).agg(count("*").alias("copies"))
    for lookup, flag in ((question_ids, "has_question"), (owner_ids, "has_owner")):
        (join_key,) = lookup.columns
        matched_keys = filter_by_batch_keys(batch, lookup, join_key).withColumn(
            flag, lit(True)
        )
        answers = join_dimension(
            answers, matched_keys, join_key, "answer_id", probe=batch
        )
    has_unknown_owner = col("owner_user_id").isNotNull() & col("has_owner").isNull()
    outcome = (
        when(col("fails"), "quarantined")
        .when(col("has_question").isNull() | has_unknown_owner, "warned")
        .otherwise("clean")
    )
    return answers.select(
        "answer_id", "creation_month", outcome.alias("outcome"), "copies"
    )


def _with_is_new(
    answers: DataFrame, batch: DataFrame, tables: list[StoredTable]
) -> DataFrame:
    """Add an ``is_new`` column that is true for answers not yet in any of ``tables``."""
    stored_ids = [
        table.read_near(batch).select("answer_id") for table in tables if table.exists()
    ]
    if not stored_ids:
        return answers.withColumn("is_new", lit(True))
    seen = filter_by_batch_keys(batch, union_all(stored_ids), "answer_id").withColumn(
        "is_new", lit(False)
    )
    return answers.join(seen, "answer_id", "left").fillna(True, "is_new")


def _deduplicate_new_answers(answers: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return one row per new answer with its outcome, shuffling bodies only for duplicates."""
    defaults = {"outcome": "clean", "copies": 1, "is_new": True}
    classified = answers.join(
        flagged.select("answer_id", *defaults), "answer_id", "left"
    ).fillna(defaults)
    deduplicated = classified.filter("is_new AND copies > 1").dropDuplicates(
        ["answer_id"]
    )
    return (
        classified.filter("is_new AND copies = 1")
        .union(deduplicated)
        .drop("copies", "is_new")
    )


def stream_first_day_answers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join incoming answers and questions, and keep the questions answered within 24 hours.

    Either side may arrive arbitrarily late. A stream-stream join would therefore hold both full
    tables in state, with all answers to a question in one task. Instead, ids and timestamps are
    stored in time-partitioned tables, and each batch recomputes the join for the questions it
    affects. It reads only the partitions within a day of its own posts.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    question_times = warehouse.table(
        "question_times", LIVE, partitioning=CREATION_DATE_PARTITIONING
    )
    scattered_partitioning = CREATION_DATE_PARTITIONING._replace(is_scattered=True)
    answer_times = warehouse.table(
        "answer_times", LIVE, partitioning=scattered_partitioning
    )
    asked_at_partitioning = Partitioning(PERIOD, "asked_at", is_scattered=True)
    target = warehouse.table(
        "first_day_answers",
        LIVE,
        key=["question_id", "asked_at"],
        partitioning=asked_at_partitioning,
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        is_answer = col("answer_id").isNotNull()
        question_times.append(batch.filter(~is_answer).drop("answer_id"), label)
        answer_times.append(batch.filter(is_answer).distinct(), label)
        candidate_questions = question_times.read_near(
            _original_and_shifted_times(batch, days=-1)
        )
        affected_questions = candidate_questions.join(
            batch.select("question_id").distinct(), "question_id"
        )
        candidate_answers = answer_times.read_near(
            _original_and_shifted_times(affected_questions, days=1)
        )
        with materialized(
            first_day_answers(affected_questions, candidate_answers)
        ) as updates:
            target.merge(updates, label)

    questions = staging.stg_questions(pace.read(warehouse, "posts_questions"))
    answers = staging.stg_answers(pace.read(warehouse, "posts_answers"))
    required_columns = ["question_id", "creation_date"]
    posts = union_all(
        [
            questions.select(*required_columns),
            answers.select(*required_columns, "answer_id"),
        ]
    )
    return run_stream(posts.dropna(subset=required_columns), target, write_batch, pace)


def _original_and_shifted_times(posts: DataFrame, days: int) -> DataFrame:
    shifted = timestamp_micros(unix_micros("creation_date") + days * MICROS_PER_DAY)
    return posts.select(explode(array("creation_date", shifted)).alias("creation_date"))


def first_day_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the first-day answer count and first answer for questions answered within 24 hours."""
    question_times = questions.select(
        "question_id", col("creation_date").alias("asked_at")
    )
    answers_in_window = (
        join_dimension(answers, question_times, "question_id", "answer_id", how="inner")
        .filter(micros_between("asked_at", "creation_date").between(0, MICROS_PER_DAY))
        .select("question_id", "asked_at", "answer_id", "creation_date")
        .distinct()
    )
    return answers_in_window.groupBy("question_id", "asked_at").agg(
        count("*").alias("first_day_answers"),
        min_by("answer_id", struct("creation_date", "answer_id")).alias(
            "first_answer_id"
        ),
        F.min("creation_date").alias("first_answer_at"),
    )
