"""Estimate answer acceptance probabilities for questions and tags."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from askmart.analyses.tags import explode_tags
from askmart.functions.outcomes import acceptance_counts
from askmart.learning.effects import post_features
from askmart.learning.holdout import DEFAULT_CUTOFF, split_by_creation
from askmart.operators.joins import join_dimension
from askmart.sources.files import materialize

# Bounds used to clamp the estimated within-tag correlation of outcomes.
MIN_TAG_CORRELATION = 0.000001
MAX_TAG_CORRELATION = 0.5

# Minimal regularisation to keep the coefficients finite on a small training set.
_L2_PENALTY = 1e-4


def predict_acceptance(
    questions: DataFrame, users: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the acceptance probability of each question created at or after ``cutoff``.

    Trains a logistic regression on earlier questions, using post features, asker reputation and
    historical tag acceptance rates. No feature derives from a scored question's answers or votes.
    """
    examples = materialize(_build_features(questions, users, cutoff)).withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": col("has_accepted_answer").cast("int"),
        }
    )
    train_df, holdout_df = split_by_creation(examples, cutoff)
    train_count, accepted_count = train_df.agg(*acceptance_counts()).first()
    if accepted_count in (0, train_count):
        probability = lit((accepted_count + 1) / (train_count + 2))
    else:
        probability = _build_probability_expr(
            LogisticRegression(regParam=_L2_PENALTY).fit(train_df)
        )
    return holdout_df.select(
        "question_id", "has_accepted_answer", probability.alias("probability")
    )


def _build_probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` would serialise the training summary and the session it references. That
    fails once any job in the session has used an ``Observation``.
    """
    weights = model.coefficients.toArray().tolist()
    terms = [col("inputs")[i] * weight for i, weight in enumerate(weights)]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_features(
    questions: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build each question's ``inputs`` array, imputing nulls with 0 and adding null indicators."""
    askers = users.select(col("user_id").alias("owner_user_id"), "reputation")
    features = [*post_features().values(), log1p("reputation")]
    imputed = [greatest(feature.cast("double"), lit(0.0)) for feature in features]
    null_indicators = [feature.isNull().cast("double") for feature in features]
    inputs = array(*imputed, *null_indicators, zeroifnull("tag_advantage")).alias(
        "inputs"
    )
    return (
        join_dimension(questions, askers, "owner_user_id", "question_id")
        .join(_target_encode_tags(questions, cutoff), "question_id", "left")
        .select("question_id", "creation_date", "has_accepted_answer", inputs)
    )


def _target_encode_tags(questions: DataFrame, cutoff: datetime) -> DataFrame:
    """Encode each question's tags as their mean smoothed acceptance rate minus the prior mean.

    Training questions use leave-one-out rates to prevent label leakage.
    """
    rates = smoothed_tag_acceptance(split_by_creation(questions, cutoff)[0])
    is_training = col("creation_date") < cutoff
    advantage = _smoothed_rate(
        col("accepted") - (is_training & col("has_accepted_answer")).cast("int"),
        col("questions") - is_training.cast("int"),
    ) - col("prior_mean")
    tagged = join_dimension(
        explode_tags(questions), rates, "tag", "question_id", how="inner"
    )
    return tagged.groupBy("question_id").agg(avg(advantage).alias("tag_advantage"))


def smoothed_tag_acceptance(questions: DataFrame) -> DataFrame:
    """Compute per-tag acceptance rates, shrinking rarer tags more toward the global mean.

    The prior is a beta distribution fitted to all tags by the method of moments.
    ``prior_strength`` is its effective sample size, in questions.
    """
    tag_stats = materialize(
        explode_tags(questions).groupBy("tag").agg(*acceptance_counts())
    )
    mean, strength = _fit_beta_prior(tag_stats)
    with_prior = tag_stats.withColumns(
        {"prior_mean": lit(mean), "prior_strength": lit(strength)}
    )
    rate = _smoothed_rate(col("accepted"), col("questions"))
    return with_prior.withColumn("smoothed_rate", rate)


def _smoothed_rate(accepted_count: Column, question_count: Column) -> Column:
    strength = col("prior_strength")
    return (accepted_count + strength * col("prior_mean")) / (question_count + strength)


def _fit_beta_prior(tag_stats: DataFrame) -> tuple[float, float]:
    size = col("questions").cast("double")
    accepted = col("accepted").cast("double")
    tag_count, total, total_accepted, squared_sizes, squared_rates = tag_stats.agg(
        count("*"),
        F.sum(size),
        F.sum(accepted),
        F.sum(size**2),
        F.sum(accepted**2 / size),
    ).first()
    mean = total_accepted / total if tag_count else 0.0
    correlation = MIN_TAG_CORRELATION
    if (
        0 < mean < 1
        and (divisor := total - (tag_count - 1) - squared_sizes / total) > 0
    ):
        between_sum_squares = squared_rates - total_accepted * mean
        correlation = (
            between_sum_squares / (mean * (1 - mean)) - (tag_count - 1)
        ) / divisor
    return mean, 1 / min(max(correlation, MIN_TAG_CORRELATION), MAX_TAG_CORRELATION) - 1
