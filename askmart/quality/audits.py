"""Audit queries that list the rows failing data quality checks, for debugging and repair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    replace,
    struct,
    when,
)

from askmart.functions.tags import (
    SEPARATOR,
    TAG_NAME_PATTERN,
    canonical_tag_group,
    split_tags,
)
from askmart.functions.text import digest
from askmart.functions.times import format_utc_timestamp
from askmart.quality.checks import RowCheck, canonically_ordered, matches
from askmart.quality.suite import TAG_DAY_INVARIANTS


def find_check_violations(
    df: DataFrame, key: str, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return one row per ``key`` and failed check, with the invalid value in ``found``."""
    dtypes = dict(df.dtypes)

    def build_violation(check: RowCheck) -> Column:
        value = col(check.subject)
        text = (
            format_utc_timestamp(value)
            if dtypes[check.subject] == "timestamp"
            else value.cast("string")
        )
        details = [lit(check.kind).alias("kind"), lit(check.subject).alias("subject")]
        return when(check.broken, struct(*details, text.alias("found")))

    violations = [build_violation(check) for check in checks]
    invalid_df = df.filter(coalesce(*violations).isNotNull())
    return invalid_df.select(key, inline(array_compact(array(*violations))))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys; ``distinct_rows`` is 1 when a key's rows are exact duplicates."""
    compare_columns = [
        (
            digest(name).alias(name)
            if dtype == "string" and name not in key_columns
            else name
        )
        for name, dtype in df.dtypes
    ]
    row_counts_df = df.groupBy(*compare_columns).agg(count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(*key_columns).agg(
        F.sum("_copies").alias("copies"), count("*").alias("distinct_rows")
    )
    return key_counts_df.filter(col("copies") > 1).select(
        lit(",".join(key_columns)).alias("key_columns"),
        concat_ws(",", *[col(name).cast("string") for name in key_columns]).alias(
            "key_value"
        ),
        "copies",
        "distinct_rows",
    )


def find_tag_day_violations(tag_daily_df: DataFrame) -> DataFrame:
    """Return one row per tag, day and violated invariant."""
    violations = [
        when(~expr(rule), name) for name, (_, rule) in TAG_DAY_INVARIANTS.items()
    ]
    return tag_daily_df.filter(coalesce(*violations).isNotNull()).select(
        "tag_name",
        "date_day",
        explode(array_compact(array(*violations))).alias("broken_rule"),
        "total_questions",
        "total_answers",
        "questions_with_accepted_answer",
        "questions_with_answers",
    )


def find_malformed_tag_strings(questions_df: DataFrame) -> DataFrame:
    """Return distinct tag strings that are unsorted or have an empty tag or invalid character."""
    tag_strings_df = (
        questions_df.filter(col("tags").isNotNull())
        .groupBy(col("tags").alias("raw_tags"))
        .agg(count("*").alias("questions"))
        .withColumn("names", replace("raw_tags", lit(SEPARATOR)))
    )
    violation_flags = {
        "not_canonical": canonically_ordered("raw_tags").broken.eqNullSafe(True),
        "has_empty_piece": array_contains(split_tags("raw_tags"), ""),
        "has_bad_name": (col("names") != "")
        & matches("names", TAG_NAME_PATTERN).broken,
    }
    malformed_df = tag_strings_df.withColumns(violation_flags).filter(
        greatest(*violation_flags)
    )
    reordered_tags = canonical_tag_group("raw_tags").alias("reordered_tags")
    return malformed_df.select(
        "raw_tags", reordered_tags, *violation_flags, "questions"
    )
