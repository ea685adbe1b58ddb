"""Detect drift caused by lookback refreshes, to determine when a full rebuild is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from askmart.models.incremental import DIM_QUESTION, FACT_QUESTION, RefreshRule
from askmart.models.questions import FACT_COLUMNS
from askmart.operators.merge import get_max_timestamps, within_lookback

CANDIDATE_LOOKBACK_DAYS = (1, 3, 7, 30, 90, 365)


def detect_fact_drift(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the questions that differ between the stored fact table and the current source.

    ``drift`` is ``missed`` if the question is missing from the fact table, ``undeleted`` if it is
    no longer in the source, and ``stale`` if any fact column differs.
    """
    row_struct = struct(*FACT_COLUMNS)
    joined_df = stored_df.select("question_id", row_struct.alias("stored")).join(
        current_df.select("question_id", row_struct.alias("current")),
        "question_id",
        "full",
    )
    old, new = col("stored"), col("current")
    drift = (
        when(old.isNull(), "missed").when(new.isNull(), "undeleted").otherwise("stale")
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        "question_id",
        drift.alias("drift"),
        old["answer_count"].alias("stored_answer_count"),
        new["answer_count"].alias("current_answer_count"),
        old["view_count"].alias("stored_view_count"),
        new["view_count"].alias("current_view_count"),
    )


def check_mart_parity(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return a one-row summary of whether the fact and dimension tables have the same questions."""
    has_accepted_answer = col("accepted_answer_id").isNotNull()
    joined_df = fact_df.select(
        "question_id", has_accepted_answer.alias("in_fact")
    ).join(
        dim_df.select("question_id", has_accepted_answer.alias("in_dim")),
        "question_id",
        "full",
    )
    in_fact = col("in_fact")
    in_dim = col("in_dim")
    counts_df = joined_df.agg(
        count(in_fact).alias("fact_rows"),
        count(in_dim).alias("dim_rows"),
        count_if(in_dim.isNull()).alias("only_in_fact"),
        count_if(in_fact.isNull()).alias("only_in_dim"),
        count_if(in_fact != in_dim).alias("acceptance_mismatches"),
    )
    return counts_df.withColumn("passed", expr("only_in_fact = 0 AND only_in_dim = 0"))


def compute_lookback_coverage(
    stored_df: DataFrame,
    current_df: DataFrame,
    lookback_days: Sequence[int] = CANDIDATE_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute batch size and coverage per lookback window for the fact and dimension refreshes.

    In ``current_df``, ``change_id`` is set on questions that changed since ``stored_df``.
    ``batch_questions`` is the number of questions to merge; ``coverage`` is the fraction of changed
    questions included in that batch.
    """
    watermarks = get_max_timestamps(stored_df, DIM_QUESTION.times)
    is_changed = col("change_id").isNotNull()

    def build_metrics(rule: RefreshRule, days: int) -> Column:
        in_window = within_lookback(
            {t: watermarks[t] for t in rule.times if t in watermarks}, days
        )
        return struct(
            lit(rule.model).alias("model"),
            lit(days).cast("long").alias("lookback_days"),
            count_if(in_window).alias("batch_questions"),
            count_if(is_changed).alias("changed_questions"),
            try_divide(count_if(in_window & is_changed), count_if(is_changed)).alias(
                "coverage"
            ),
        )

    metrics = [
        build_metrics(rule, days)
        for rule in (FACT_QUESTION, DIM_QUESTION)
        for days in lookback_days
    ]
    return current_df.agg(array(*metrics).alias("trials")).select(inline("trials"))
