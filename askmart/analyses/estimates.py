"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from askmart.analyses.tags import explode_tags
from askmart.functions.tags import canonical_tag_group
from askmart.functions.times import utc_year
from askmart.operators.skew import estimate_size_bytes
from askmart.reports.profiles import ENGAGEMENT_BUCKETS, LENGTH_BUCKETS

BUCKETED_QUALITIES = (*LENGTH_BUCKETS, *ENGAGEMENT_BUCKETS)

# A single task merges all sketches, so keep their number low while leaving enough partitions
# to fully use a large cluster.
_BYTES_PER_SKETCH = 1 << 30
_MIN_SKETCHES = 512


def approx_quality_deciles(
    questions: DataFrame,
    quality_cols: Sequence[str] = BUCKETED_QUALITIES,
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate the nine decile boundaries per column, with relative rank error ``1 / accuracy``."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    summary_exprs = [
        struct(
            count(name).alias("questions"),
            percentile_approx(name, probabilities, accuracy).alias("bounds"),
        ).alias(name)
        for name in quality_cols
    ]
    summaries = _limit_sketch_partitions(questions).agg(*summary_exprs)
    unpivoted = summaries.unpivot([], quality_cols, "quality", "summary")
    bounds = unpivoted.select(
        "*", posexplode("summary.bounds").alias("index", "upper_bound")
    )
    decile = (col("index") + 1).cast("long").alias("decile")
    return bounds.select("quality", decile, "summary.questions", "upper_bound")


def approx_askers_by_tag(questions: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct askers per tag and year, plus an all-time rollup with a null year.

    Distinct counts are not additive, so the rollup merges the yearly HyperLogLog sketches. A sketch
    has ``2 ** precision`` registers; the default gives a standard error of about 1.2%.
    """
    valid_questions = questions.dropna(subset=["owner_user_id", "creation_date"])
    by_tag_year = explode_tags(valid_questions).groupBy(
        "tag", utc_year("creation_date").alias("question_year")
    )
    sketches = by_tag_year.agg(
        count("*").alias("questions"),
        hll_sketch_agg("owner_user_id", precision).alias("askers"),
    )
    return sketches.groupingSets(
        [["tag", "question_year"], ["tag"]], "tag", "question_year"
    ).agg(
        F.sum("questions").alias("questions"),
        hll_sketch_estimate(hll_union_agg("askers")).alias("approx_askers"),
    )


def approx_frequent_tag_groups(
    questions: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find tag groups that account for at least ``min_share`` of tagged questions.

    A Misra-Gries sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts only those candidates, which avoids shuffling millions of rare groups.
    """
    groups = questions.select(canonical_tag_group("tags").alias("tags_group")).dropna()
    sketch = _limit_sketch_partitions(groups).freqItems(
        ["tags_group"], float(min_share / 2)
    )
    group = col("tags_group")
    candidate = when(group.isin(sketch.first()[0]), group).alias("tags_group")
    volumes = groups.groupBy(candidate).agg(count("*").alias("approx_volume"))
    # The unpartitioned window is small: one row per candidate plus one for all other groups.
    volumes = volumes.withColumn("total_questions", expr("sum(approx_volume) OVER ()"))
    volume = col("approx_volume")
    total = col("total_questions")
    is_frequent = volume * min_share.denominator >= total * min_share.numerator
    return volumes.filter(group.isNotNull() & is_frequent)


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a large input to at most one partition (one sketch) per ``_BYTES_PER_SKETCH``."""
    num_partitions = max(estimate_size_bytes(df) // _BYTES_PER_SKETCH, _MIN_SKETCHES)
    return df.coalesce(min(num_partitions, 2**31 - 1))
