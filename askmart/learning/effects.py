"""Relate post features to outcomes using pairwise correlations and multivariable regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from askmart.functions.outcomes import is_answered
from askmart.functions.times import FORUM_START, utc_year
from askmart.learning.regression import LOGISTIC, POISSON, Family, fit_coefficients
from askmart.operators.joins import union_all
from askmart.reports.profiles import (
    DISCRETE_ATTRIBUTES,
    ENGAGEMENT_BUCKETS,
    LENGTH_BUCKETS,
)
from askmart.sources.files import materialized

QUALITIES = (*LENGTH_BUCKETS, *DISCRETE_ATTRIBUTES, *ENGAGEMENT_BUCKETS)


def quality_correlations(questions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each quality-outcome pair; null if either is constant."""
    outcomes = {
        "answer_count": col("answer_count"),
        "is_answered": is_answered().cast("long"),
        "is_accepted": col("has_accepted_answer").cast("long"),
    }
    values = [col(name).cast("long").alias(name) for name in QUALITIES]
    unpivoted = questions.withColumns(outcomes).unpivot(
        list(outcomes), values, "quality", "value"
    )
    results = array(*[_correlation(col("value"), name) for name in outcomes]).alias(
        "results"
    )
    # Add a null placeholder row per quality so that all qualities appear even for empty input.
    placeholders = questions.sparkSession.tvf.explode(lit(list(QUALITIES))).toDF(
        "quality"
    )
    by_quality = union_all([unpivoted, placeholders]).groupBy("quality")
    return by_quality.agg(results).select("quality", inline("results"))


def _correlation(value: Column, outcome: str) -> Column:
    both_non_null = value.isNotNull() & col(outcome).isNotNull()
    x = when(both_non_null, value)
    y = when(both_non_null, col(outcome))
    # Rounding can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return struct(
        lit(outcome).alias("outcome"),
        count(x).alias("questions"),
        when(both_vary, coefficient).alias("correlation"),
    )


def post_features() -> dict[str, Column]:
    """Return the unscaled question features used by the regression models."""
    return {
        "log_body_length": log1p("body_length"),
        "log_title_length": log1p("title_length"),
        "tag_count": col("tag_count"),
        "has_been_edited": col("has_been_edited").cast("long"),
        f"years_since_{FORUM_START.year}": utc_year("creation_date") - FORUM_START.year,
    }


def acceptance_odds_ratios(questions: DataFrame) -> DataFrame:
    """Estimate each term's odds ratio for answer acceptance using logistic regression."""
    accepted = col("has_accepted_answer").cast("long")
    return _fit_effect_ratios(questions, accepted, LOGISTIC, "odds_ratio")


def answer_rate_ratios(questions: DataFrame) -> DataFrame:
    """Estimate each term's rate ratio for the answer count using Poisson regression."""
    answer_count = col("answer_count")
    return _fit_effect_ratios(
        questions.filter(answer_count >= 0), answer_count, POISSON, "rate_ratio"
    )


def _fit_effect_ratios(
    questions: DataFrame, label: Column, family: Family, ratio_col: str
) -> DataFrame:
    """Fit an unpenalised generalised linear model; the ratios are null if it has no unique optimum.

    Questions with identical features are aggregated into one row with their mean label, weighted
    by their count. This preserves the optimum, and each iteration scans far fewer rows.
    """
    terms = {"intercept": lit(1.0), **post_features()}
    aggregated = (
        questions.filter(col("creation_date") >= FORUM_START)
        .groupBy(*[value.alias(name) for name, value in terms.items()])
        .agg(avg(label).alias("label"), count("*").alias("weight"))
        .dropna()
    )
    with materialized(aggregated) as train_df:
        train_count = train_df.agg(zeroifnull(F.sum("weight"))).first()[0]
        coefficients = (
            fit_coefficients(train_df, list(terms), family) if train_count else {}
        )
    rows = [
        struct(
            lit(term).alias("term"),
            exp(lit(coefficients.get(term))).alias(ratio_col),
            lit(train_count).cast("long").alias("training_questions"),
        )
        for term in terms
    ]
    return questions.sparkSession.tvf.inline(array(*rows))
