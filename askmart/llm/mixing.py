"""Resample a corpus to target domain weights, given soft domain assignments.

Document i has t_i tokens and a posterior p_i over the domains. At sampling rate r_i, its expected
contribution to the domain token totals is r_i t_i p_i. Projected gradient descent, starting from
uniform rates, finds nonnegative rates that minimise the squared error between totals and targets.

Each step updates every rate using its own gradient, and needs only one global aggregation of a few
values per domain. The error is weighted by the inverse of the posteriors' Gram matrix, so a step of
size 1 always reduces the loss, however much the domains overlap. Once some rates are clipped to
their bounds, larger steps are tried first, scaled to the remaining unclipped rates.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from askmart.llm.batches import uniform_hash, unique_column_name
from askmart.operators.joins import join_null_safe
from askmart.sources.files import materialize

_log = logging.getLogger(__name__)

# Pseudoinverse cutoff: ignore domain combinations that the posteriors can barely distinguish.
_EIGENVALUE_CUTOFF = 1e-9
# Stop when a step reduces the loss by less than this fraction.
_MIN_IMPROVEMENT = 0.005


class _DomainTotals(NamedTuple):
    """Expected token counts per domain, and the Gram matrix of the rows with unclipped rates."""

    tokens: np.ndarray
    gram: np.ndarray


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Add ``rate`` and ``copies`` to ``memberships`` (``doc_id``, ``n_tokens``, ``posteriors``).

    ``copies`` is the rate rounded up or down using a hash of the ID, so its expected value equals
    the rate. Rows with equal posteriors, including duplicates, get equal rates. Rows with a zero or
    null token count, or null posteriors, get rate 0. If the targets are infeasible, the closest mix
    is returned and a warning is logged. Empty input produces empty output. Other columns are
    preserved, but existing ``rate`` and ``copies`` columns are replaced.

    Args:
        weights: the target weight of each domain, in posterior order; need not sum to 1.
        epochs: the size of the mix, as a multiple of the input token count.
        max_rate: the maximum number of copies of a document.
        tolerance: the allowed error per domain, as a fraction of the total target token count.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    input_df = materialize(memberships.drop("rate", "copies"))
    is_valid = (col("n_tokens") > 0) & col("posteriors").isNotNull()
    posteriors = [col("posteriors")[i] for i in range(len(weights))]

    def build_rate(steps: list[np.ndarray]) -> Column:
        return _build_rate_expr(steps, min(epochs, max_rate), max_rate, posteriors)

    def compute_totals(steps: list[np.ndarray]) -> _DomainTotals:
        rates_df = input_df.filter(is_valid).withColumn("rate", build_rate(steps))
        is_unclipped = (
            (col("rate") > 0) & (col("rate") < max_rate) if steps else lit(True)
        )
        factors = [
            col("rate"),
            *[when(is_unclipped, posterior) for posterior in posteriors],
        ]
        domain_tokens = [col("n_tokens") * posterior for posterior in posteriors]
        sum_exprs = [
            F.sum(factor * tokens) for factor in factors for tokens in domain_tokens
        ]
        sums = np.reshape(
            rates_df.agg(*map(zeroifnull, sum_exprs)).first(), (len(factors), -1)
        )
        return _DomainTotals(sums[0], sums[1:])

    target_fractions = epochs * np.divide(weights, sum(weights))
    rate = build_rate(
        _run_gradient_descent(compute_totals, target_fractions, tolerance, max_steps)
    )
    rates_df = input_df.withColumn("rate", when(is_valid, rate).otherwise(0.0))
    copies = floor(col("rate") + uniform_hash("copies", "doc_id")).cast("int")
    return rates_df.withColumn("copies", copies)


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count in ``rates``, keeping all columns."""
    copies_col = unique_column_name("copies", docs)
    copy_counts = (
        rates.filter("copies != 1")
        .groupBy("doc_id")
        .agg(F.max("copies").alias(copies_col))
    )
    docs_with_counts = join_null_safe(
        docs, materialize(copy_counts), ["doc_id"], "left"
    )
    repeats = array_repeat(lit(True), coalesce(copies_col, lit(1)))
    return docs_with_counts.withColumn(copies_col, explode(repeats)).drop(copies_col)


def _run_gradient_descent(
    compute_totals: Callable[[list[np.ndarray]], _DomainTotals],
    target_fractions: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> list[np.ndarray]:
    """Return the steps that bring domain totals closest to their target fractions of all tokens."""
    steps, totals = [], compute_totals([])
    inverse_gram = np.linalg.pinv(totals.gram, _EIGENVALUE_CUTOFF, hermitian=True)
    targets = totals.gram.sum() * target_fractions

    def loss(totals: _DomainTotals) -> float:
        return (totals.tokens - targets) @ inverse_gram @ (totals.tokens - targets)

    while np.abs(residual := totals.tokens - targets).max() > tolerance * targets.sum():
        candidates = _candidate_steps(residual, inverse_gram, totals.gram)
        trials = ((step, compute_totals([*steps, step])) for step in candidates)
        improving_trials = (
            trial
            for trial in trials
            if loss(trial[1]) < (1 - _MIN_IMPROVEMENT) * loss(totals)
        )
        if len(steps) == max_steps or not (accepted := next(improving_trials, None)):
            _log.warning(
                "the mix misses its targets by %s tokens", residual.round().tolist()
            )
            break
        step, totals = accepted
        steps.append(step)
    return steps


def _candidate_steps(
    residual: np.ndarray, inverse_gram: np.ndarray, unclipped_gram: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield steps, most aggressive first: Newton on unclipped rates, line search, plain gradient."""
    yield np.linalg.pinv(unclipped_gram, _EIGENVALUE_CUTOFF, hermitian=True) @ residual
    gradient = inverse_gram @ residual
    token_delta = unclipped_gram @ gradient
    if (curvature := token_delta @ inverse_gram @ token_delta) > 0:
        yield gradient * (gradient @ token_delta / curvature)
    yield gradient


def _build_rate_expr(
    steps: list[np.ndarray],
    initial_rate: float,
    max_rate: float,
    posteriors: list[Column],
) -> Column:
    """Build a rate expression that replays ``steps``, avoiding a table rewrite after each step."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = sum(posterior * step[i] for i, posterior in enumerate(posteriors))
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    history = from_json(
        lit(json.dumps(np.array(steps).tolist())), "array<array<double>>"
    )
    return aggregate(history, lit(float(initial_rate)), apply_step)
