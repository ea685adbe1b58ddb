"""Validate the models built from the raw tables in ``source_dir`` and report violations.

``check_`` jobs return one row per check, including passing checks. Those that take an
``output_dir`` validate the models stored there and build only the missing ones.

Jobs that take a ``stored_dir`` audit the refreshed models stored there. If it is omitted, they
simulate a single refresh of models built from the snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.models import incremental
from askmart.models.questions import with_tag_group
from askmart.models.tags import TAG_INPUTS, aggregate_tag_days, explode_tag_occurrences
from askmart.operators.joins import union_all
from askmart.operators.merge import upsert
from askmart.operators.sizing import sized_for_ids
from askmart.quality import audits, checks, drift
from askmart.quality.suite import SUITE, check_model, check_warehouse
from askmart.session import run_concurrently
from askmart.sources.files import materialize
from askmart.warehouse import QUESTION_MARTS, Warehouse

# Keys to check for duplicates in the append-only source tables.
_APPEND_ONLY_TABLE_KEYS = [
    ("posts_answers", ["id"]),
    ("post_comments", ["id"]),
    ("post_votes", ["id"]),
    ("user_badges", ["id"]),
    ("question_changes", ["change_id"]),
    ("question_changes", ["id", "load_date"]),
]

# Maps each source foreign key to the parent tables it may reference.
_FOREIGN_KEYS = {
    "posts_questions.owner_user_id": ["forum_users"],
    "posts_questions.accepted_answer_id": ["posts_answers"],
    "posts_answers.owner_user_id": ["forum_users"],
    "posts_answers.parent_id": ["posts_questions"],
    "post_comments.post_id": ["posts_questions", "posts_answers"],
    "post_votes.post_id": ["posts_questions", "posts_answers"],
    "user_badges.user_id": ["forum_users"],
}


def quality_suite_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    raise_on_error: bool = False,
) -> DataFrame:
    """Run all 127 checks over the ten published models, publishing any that are missing.

    The report is stored in the audit layer. Its ``run_status`` is ``failed`` if any check has
    status ``error``; warnings do not fail the run. With ``raise_on_error``, a failed run also
    raises ``DataQualityError`` after the report is stored.
    """
    report_df = check_warehouse(
        Warehouse(spark, source_dir, output_dir, run_date).publish_missing()
    )
    if raise_on_error:
        checks.raise_on_check_errors(report_df)
    return report_df


def check_stg_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the staged questions' primary key, required values, bounds, flags and foreign key."""
    return _run_model_checks(Warehouse(spark, source_dir), "stg_questions")


def check_stg_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the staged answers' primary key, required values, bounds and foreign keys."""
    return _run_model_checks(Warehouse(spark, source_dir), "stg_answers")


def check_stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the staged users' primary key, required values and bounds."""
    return _run_model_checks(Warehouse(spark, source_dir), "stg_users")


def check_tag_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check ids, names and counters in both the staged catalog and the tag dimension."""
    warehouse = Warehouse(spark, source_dir)
    reports = [check_model(warehouse, model) for model in ("stg_tags", "dim_tags")]
    return union_all(reports).drop("severity")


def check_canonical_tags(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each tag string maps to exactly one sorted, well-formed group."""
    return _run_model_checks(
        Warehouse(spark, source_dir, output_dir), "canonical_tags", ["canonical_tags"]
    )


def check_dim_question(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the question dimension's values, and that each question exists in the fact table."""
    return _run_model_checks(
        Warehouse(spark, source_dir, output_dir), "dim_question", QUESTION_MARTS
    )


def check_fact_question(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the question fact table's values, and that it matches the dimension one-to-one."""
    return _run_model_checks(
        Warehouse(spark, source_dir, output_dir), "fact_question", QUESTION_MARTS
    )


def check_fact_tag_daily(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the daily tag fact table's grain, bounds and the invariants between its measures."""
    return _run_model_checks(
        Warehouse(spark, source_dir, output_dir), "fact_tag_daily", ["fact_tag_daily"]
    )


def question_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per question and failed not-null or minimum-value rule."""
    warehouse = Warehouse(spark, source_dir)
    rules = [
        c
        for c in SUITE["stg_questions"](warehouse)
        if c.kind in ("not_null", "minimum")
    ]
    return audits.find_check_violations(
        warehouse["stg_questions"], "question_id", rules
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate keys in append-only sources, distinguishing redeliveries from conflicts."""
    warehouse = Warehouse(spark, source_dir)
    return union_all(
        _with_label(
            "table_name",
            table,
            audits.find_duplicate_keys(warehouse.source(table), key_columns),
        )
        for table, key_columns in _APPEND_ONLY_TABLE_KEYS
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orphaned ids of every foreign key, with their child row counts.

    Each foreign key runs as a separate query, so no task holds the ids of more than one.
    """
    warehouse = Warehouse(spark, source_dir)

    def find_orphan_keys(foreign_key: str) -> DataFrame:
        child_table, column = foreign_key.split(".")
        parent_ids_df = union_all(
            warehouse.source(table).select("id") for table in _FOREIGN_KEYS[foreign_key]
        )
        orphans_df = checks.relationship(column, parent_ids_df, "id").violations(
            warehouse.source(child_table)
        )
        return _with_label("foreign_key", foreign_key, materialize(orphans_df))

    tables = {key.split(".")[0] for key in _FOREIGN_KEYS}.union(*_FOREIGN_KEYS.values())
    with sized_for_ids(*map(warehouse.source, tables)):
        return union_all(run_concurrently(spark, find_orphan_keys, _FOREIGN_KEYS))


def tag_daily_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily tag rows with inconsistent measures, e.g. from duplicate tags or bad counts."""
    return audits.find_tag_day_violations(
        aggregate_tag_days(Warehouse(spark, source_dir)["stg_questions"])
    )


def tag_string_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unsorted or malformed tag strings, with the number of questions using each."""
    return audits.find_malformed_tag_strings(
        Warehouse(spark, source_dir)["stg_questions"]
    )


def fact_refresh_drift(
    spark: SparkSession, source_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return questions that fact table lookback refreshes miss, fail to delete or leave stale."""
    warehouse = Warehouse(spark, source_dir)
    if stored_dir:
        stored_df = Warehouse.open(spark, stored_dir)["fact_question"]
        return drift.detect_fact_drift(
            stored_df, warehouse.current_questions(stored_df.columns)
        )
    fact_df = warehouse["fact_question"]
    changes_df = warehouse["stg_changes"]
    # Only questions in the change feed can drift, so skip comparing the rest.
    affected_df = materialize(
        fact_df.join(changes_df.select("question_id").distinct(), "question_id")
    )
    current_df = incremental.current_questions(affected_df, changes_df)
    batch_df = current_df.filter(incremental.FACT_QUESTION.selects(fact_df))
    return drift.detect_fact_drift(
        upsert(affected_df, batch_df, ["question_id"]), current_df
    )


def lookback_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the refresh batch size and fraction of changes captured for each lookback window."""
    warehouse = Warehouse(spark, source_dir)
    timestamps_df = warehouse["stg_questions"].select(
        "question_id", "creation_date", "last_edit_date"
    )
    snapshot_df = timestamps_df.withColumn("change_id", lit(None).cast("long"))
    current_df = incremental.current_questions(snapshot_df, warehouse["stg_changes"])
    return drift.compute_lookback_coverage(snapshot_df, current_df)


def mart_parity_after_refresh(
    spark: SparkSession, source_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Check that the fact and dimension tables match after each is refreshed by its own rule."""
    warehouse = Warehouse(spark, source_dir)
    return drift.check_mart_parity(
        _load_or_simulate_refresh(warehouse, incremental.FACT_QUESTION, stored_dir),
        _load_or_simulate_refresh(warehouse, incremental.DIM_QUESTION, stored_dir),
    )


def single_tag_reconciliation(
    spark: SparkSession, source_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return tags whose single-tag count in the refreshed dimension exceeds their source total."""
    warehouse = Warehouse(spark, source_dir)
    dim_df = _load_or_simulate_refresh(warehouse, incremental.DIM_QUESTION, stored_dir)
    check = checks.covers_single_tag_questions(dim_df)
    return check.violations(
        explode_tag_occurrences(warehouse.current_questions(TAG_INPUTS))
    )


def _run_model_checks(
    warehouse: Warehouse, model: str, required_models: Sequence[str] = ()
) -> DataFrame:
    return check_model(warehouse.publish_missing(required_models), model).drop(
        "model", "severity"
    )


def _with_label(column: str, label: str, df: DataFrame) -> DataFrame:
    return df.select(lit(label).alias(column), "*")


def _load_or_simulate_refresh(
    warehouse: Warehouse, rule: incremental.RefreshRule, stored_dir: str | None
) -> DataFrame:
    """Load the stored model, or simulate its tags and accepted answers after one refresh."""
    if stored_dir:
        return Warehouse.open(warehouse.spark, stored_dir)[rule.model]
    current_df = warehouse.current_questions(
        ["tags", "tag_count", "accepted_answer_id", *rule.times]
    )
    snapshot_df = warehouse["stg_questions"].select(*current_df.columns)
    return with_tag_group(
        upsert(
            snapshot_df, current_df.filter(rule.selects(snapshot_df)), ["question_id"]
        )
    )
