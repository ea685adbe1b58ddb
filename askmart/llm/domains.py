"""Predict each document's posterior over labelled domains using DataFrame functions.

The classifier is a linear discriminant over a small set of informative binary features: words,
symbol sequences, and length and repetition buckets. Spark counts the features and their
co-occurrences, the weights are solved in closed form, and temperature scaling calibrates them.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    from_json,
    lit,
    log,
    log2,
    lower,
    map_keys,
    regexp_extract_all,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from askmart.operators.skew import repartition_small_input
from askmart.sources.files import materialized

# A token is a run of letters and digits, or of symbols other than full stops and commas.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}.,]+"

# A feature must be statistically significant and explain this fraction of the label variance.
_MIN_CHI_SQUARE = 12.0
_MIN_EFFECT_SIZE = 0.01
# Added to the covariance diagonal to keep it invertible when features are perfectly correlated.
_L2_PENALTY = 1e-3
_TEMPERATURES = [2 ** (step / 2) for step in range(-1, 14)]


class DomainModel(NamedTuple):
    """Per-domain log-odds ``bias`` and the ``weights`` added for each feature present."""

    domains: list[str]
    bias: list[float]
    weights: dict[str, list[float]]


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int | None = None,
    max_features: int = 128,
) -> DomainModel:
    """Fit a classifier for ``domains`` from ``docs`` and ``labels`` (``doc_id``, ``domain``).

    All labels are used unless ``max_labelled`` limits them to a sample chosen by id hash.
    Labels are deduplicated, and those that are null, outside ``domains`` or without a matching
    document are ignored. With no usable labels, the model predicts a uniform distribution.
    """
    valid_labels = (
        labels.select("doc_id", "domain")
        .filter(col("domain").isin(*domains))
        .distinct()
    )
    if max_labelled is not None:
        valid_labels = valid_labels.orderBy(xxhash64("doc_id"), "domain").limit(
            max_labelled
        )
    # Labels grow with the corpus, so don't broadcast. A shuffle hash join avoids sorting the texts.
    labelled_docs = repartition_small_input(docs.select("doc_id", "text")).join(
        valid_labels.hint("shuffle_hash"), "doc_id"
    )
    domain_counts = array(*[count_if(col("domain") == domain) for domain in domains])

    with materialized(
        _with_features(labelled_docs).select("domain", "features")
    ) as examples:
        class_sizes = examples.agg(domain_counts).first()[0]
        exploded = examples.select("domain", explode("features").alias("feature"))
        feature_counts = exploded.groupBy("feature").agg(domain_counts.alias("counts"))
        chi_square = _chi_square(col("counts"), class_sizes)
        significant_features = feature_counts.filter(
            chi_square >= max(_MIN_CHI_SQUARE, _MIN_EFFECT_SIZE * sum(class_sizes))
        )
        selected = dict(
            significant_features.orderBy(chi_square.desc(), "feature").take(
                max_features
            )
        )
        cooccurrences = _count_cooccurrences(examples, list(selected))
        return _calibrate_temperature(
            _fit_linear_discriminant(
                list(domains), class_sizes, selected, cooccurrences
            ),
            examples,
        )


def predict_domain_posteriors(
    docs: DataFrame, model: DomainModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns, ``n_tokens`` and ``posteriors`` in model domain order.

    Null text is treated as empty. Texts are never truncated, and scoring requires no shuffle.
    Each input row produces one output row, and other columns are ignored.
    """
    featurized = _with_features(
        repartition_small_input(docs.select(*dict.fromkeys([*carry, "text"])))
    )
    scored = featurized.select(*carry, "n_tokens", _scores(model).alias("scores"))
    return scored.select(
        *carry, "n_tokens", _softmax(len(model.domains)).alias("posteriors")
    )


def _with_features(docs: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(_TOKEN_PATTERN), 0
    )
    tokenized = docs.withColumn("tokens", tokens).withColumns(
        {
            "n_tokens": F.size("tokens").cast("long"),
            "distinct": array_distinct("tokens"),
        }
    )
    # Tokens never contain spaces, so these feature names cannot collide with them.
    length_feature = concat(lit("length "), floor(log2(col("n_tokens") + 1)))
    repetition_bucket = floor(log2((col("n_tokens") + 1) / (F.size("distinct") + 1)))
    bucket_features = array(length_feature, concat(lit("repeats "), repetition_bucket))
    return tokenized.withColumn("features", concat("distinct", bucket_features))


def _chi_square(counts: Column, class_sizes: list[int]) -> Column:
    base_rate = try_divide(
        sum(counts[i] for i in range(len(class_sizes))), lit(sum(class_sizes))
    )
    sum_of_squares = sum(
        (counts[i] - size * base_rate) ** 2 / max(size, 1)
        for i, size in enumerate(class_sizes)
    )
    return try_divide(sum_of_squares, base_rate * (1 - base_rate))


def _count_cooccurrences(examples: DataFrame, features: list[str]) -> np.ndarray:
    """Return a matrix counting the examples that contain each pair of features."""
    feature_to_index = from_json(
        lit(json.dumps({feature: i for i, feature in enumerate(features)})),
        "map<string, int>",
    )
    active_indices = transform(
        array_intersect("features", map_keys(feature_to_index)),
        lambda feature: feature_to_index[feature],
    )
    exploded = examples.select(active_indices.alias("present")).withColumn(
        "row", explode("present")
    )
    grouped_pairs = exploded.select("row", explode("present").alias("column")).groupBy(
        "row", "column"
    )
    cooccurrences = np.zeros((len(features), len(features)))
    for row, column, count in grouped_pairs.count().collect():
        cooccurrences[row, column] = count
    return cooccurrences


def _fit_linear_discriminant(
    domains: list[str],
    class_sizes: list[int],
    feature_counts: dict[str, list[int]],
    cooccurrences: np.ndarray,
) -> DomainModel:
    count_matrix = np.array(list(feature_counts.values()), float).reshape(
        len(feature_counts), len(domains)
    )
    means = count_matrix / np.maximum(class_sizes, 1)
    pooled_covariance = (cooccurrences - count_matrix @ means.T) / max(
        sum(class_sizes), 1
    )
    weights = np.linalg.solve(
        pooled_covariance + _L2_PENALTY * np.eye(len(feature_counts)), means
    )
    bias = np.log(np.add(class_sizes, 1)) - (means * weights).sum(axis=0) / 2
    return DomainModel(
        domains, bias.tolist(), dict(zip(feature_counts, weights.tolist()))
    )


def _calibrate_temperature(model: DomainModel, examples: DataFrame) -> DomainModel:
    """Scale the model by the temperature that maximizes the likelihood of the labels."""
    label_position = array_position(lit(model.domains), col("domain")).cast("int")
    scored = examples.select("domain", _scores(model).alias("scores"))
    scored = scored.withColumn("temperature", explode(lit(_TEMPERATURES)))
    label_prob = element_at(
        _softmax(len(model.domains), col("temperature")), label_position
    )
    log_likelihoods = dict(
        scored.groupBy("temperature").agg(F.sum(log(label_prob + 1e-12))).collect()
    )
    temperature = max(sorted(log_likelihoods), key=log_likelihoods.get, default=1.0)

    def apply_temperature(values: list[float]) -> list[float]:
        return [value / temperature for value in values]

    weights = {
        feature: apply_temperature(values) for feature, values in model.weights.items()
    }
    return DomainModel(model.domains, apply_temperature(model.bias), weights)


def _scores(model: DomainModel) -> Column:
    weights = from_json(lit(json.dumps(model.weights)), "map<string, array<double>>")
    return aggregate(
        array_intersect("features", map_keys(weights)),
        lit(model.bias),
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )


def _softmax(num_classes: int, temperature: Column | float = 1.0) -> Column:
    scores = col("scores")
    exp_scores = [
        exp((scores[i] - array_max(scores)) / temperature) for i in range(num_classes)
    ]
    total = sum(exp_scores)
    return array(*[exp_score / total for exp_score in exp_scores])
