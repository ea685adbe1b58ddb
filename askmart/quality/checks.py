"""Define data quality checks and run them against a model.

Every check can list its ``violations``. Nulls violate only ``not_null``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from askmart.functions.tags import SEPARATOR, canonical_tag_group
from askmart.operators.joins import union_all

PASS, WARN, ERROR = "pass", "warn", "error"


class DataQualityError(Exception):
    """Raised when at least one check of severity ``error`` fails."""


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A model's row-level checks are evaluated in a single scan."""

    kind: str
    subject: str
    broken: Column
    severity: str = ERROR

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail this check."""
        return df.filter(self.broken)


@dataclass(frozen=True)
class TableCheck:
    """A check across rows or tables. Each violation counts as ``weight`` failures."""

    kind: str
    subject: str
    violations: Callable[[DataFrame], DataFrame]
    weight: Column | int = 1
    severity: str = ERROR


Check = RowCheck | TableCheck


def not_null(column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck("not_null", column, col(column).isNull())


def between(
    column: str, minimum: float | date, maximum: float | date | None = None
) -> RowCheck:
    """Check that the column's values are within inclusive bounds."""
    if maximum is None:
        return RowCheck("minimum", column, col(column) < minimum)
    return RowCheck("range", column, ~col(column).between(minimum, maximum))


def matches(column: str, pattern: str) -> RowCheck:
    """Check that the whole value matches the regex. Unlike with ``$``, a trailing newline fails."""
    return RowCheck("pattern", column, ~col(column).rlike(rf"\A(?:{pattern})\z"))


def satisfies(subject: str, condition: str) -> RowCheck:
    """Check that a Spark SQL condition never evaluates to false."""
    return RowCheck("expression", subject, ~expr(condition))


def canonically_ordered(column: str) -> RowCheck:
    """Check that the tag string is in canonical form, with no leading or trailing separator."""
    tags = col(column)
    has_outer_separator = tags.startswith(SEPARATOR) | tags.endswith(SEPARATOR)
    return RowCheck(
        "ordering", column, has_outer_separator | (canonical_tag_group(tags) != tags)
    )


def unique(*columns: str) -> TableCheck:
    """Check that the key is unique. Nulls are ignored unless they are part of a composite key."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        keys_df = df.dropna(subset=columns) if len(columns) == 1 else df
        return (
            keys_df.groupBy(*columns)
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
        )

    return TableCheck("unique", ",".join(columns), find_duplicates)


def relationship(
    column: str, parent_df: DataFrame, parent_key: str, severity: str = ERROR
) -> TableCheck:
    """Check referential integrity: every value of the column must be a key in ``parent_df``.

    Child rows are pre-aggregated by key so that hot keys do not skew the join.
    """
    parent_keys_df = parent_df.select(col(parent_key).alias("missing_id")).distinct()

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        grouped_keys = (
            df.select(col(column).alias("missing_id")).dropna().groupBy("missing_id")
        )
        return grouped_keys.agg(count("*").alias("child_rows")).join(
            parent_keys_df, "missing_id", "left_anti"
        )

    return TableCheck(
        "relationship", column, find_orphan_keys, col("child_rows"), severity
    )


def same_row_count(other_name: str, other_df: DataFrame) -> TableCheck:
    """Check that two models have the same row count. The failure count is the difference."""

    def find_count_mismatch(df: DataFrame) -> DataFrame:
        marker_dfs = [
            df.select(lit(1).alias("own")),
            other_df.select(lit(1).alias("other")),
        ]
        counts = [
            count("own").alias("row_count"),
            count("other").alias("other_row_count"),
        ]
        return union_all(marker_dfs).agg(*counts).filter("row_count != other_row_count")

    difference = F.abs(col("row_count") - col("other_row_count"))
    return TableCheck("row_count", other_name, find_count_mismatch, difference)


def covers_single_tag_questions(dim_question_df: DataFrame) -> TableCheck:
    """Check that each tag's total in the tag fact table is at least its single-tag question count.

    Tags missing from either side pass.
    """
    single_tag_counts_df = (
        dim_question_df.filter(col("tag_count") == 1)
        .groupBy(col("tags_group").alias("tag_name"))
        .agg(count("*").alias("dim_questions_count"))
    )

    def find_undercounted_tags(tag_daily_df: DataFrame) -> DataFrame:
        total = F.sum("total_questions").alias("mart_questions_count")
        joined_df = single_tag_counts_df.join(
            tag_daily_df.groupBy("tag_name").agg(total), "tag_name"
        )
        return joined_df.filter("mart_questions_count < dim_questions_count")

    return TableCheck("reconciliation", "total_questions", find_undercounted_tags)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``kind``, ``subject``, ``severity``, ``failures``, ``status``."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = [
        _aggregate_check_results(
            check.violations(df), [(check, zeroifnull(F.sum(lit(check.weight))))]
        )
        for check in checks
        if isinstance(check, TableCheck)
    ]
    if row_checks:
        results.append(
            _aggregate_check_results(
                df, [(check, count_if(check.broken)) for check in row_checks]
            )
        )
    status = when(col("failures") == 0, PASS).otherwise(col("severity"))
    return union_all(results).withColumn("status", status)


def raise_on_check_errors(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if a ``run_checks`` report has errors. Warnings are ignored."""
    errors_df = report_df.filter(col("status") == ERROR)
    check_name = concat_ws(
        " ", *[c for c in ("model", "kind", "subject") if c in report_df.columns]
    )
    lines = sorted(
        f"{check}: {n}"
        for check, n in errors_df.select(check_name, "failures").collect()
    )
    if lines:
        raise DataQualityError("\n".join([f"{len(lines)} data checks failed", *lines]))


def _aggregate_check_results(
    df: DataFrame, failure_counts: Sequence[tuple[Check, Column]]
) -> DataFrame:
    """Compute all failure counts in a single aggregation and return one row per check."""
    entries = [
        struct(
            lit(check.kind).alias("kind"),
            lit(check.subject).alias("subject"),
            lit(check.severity).alias("severity"),
            failures.alias("failures"),
        )
        for check, failures in failure_counts
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
