"""Fit unpenalised generalised linear models by Newton's method, with one aggregation per step.

MLlib's ``GeneralizedLinearRegression`` always takes the full step and diverges on extreme
outliers. This implementation halves the step size until the fit improves.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

_MAX_ITERATIONS = 200
# Within this distance of the optimum, one more step converges to floating-point precision.
_STEP_TOLERANCE = 1e-7
# A large step with negligible log-likelihood gain means the coefficients are diverging.
_LONG_STEP, _NO_GAIN = 1e-2, 1e-7
# Allowed relative floating-point error in a sum over all rows.
_NUMERICAL_TOLERANCE = 1e-12


class Family(NamedTuple):
    """A distribution's cumulant and its two derivatives, as SQL over the predictor ``eta``."""

    cumulant: str
    mean: str
    variance: str


LOGISTIC = Family(
    cumulant="greatest(eta, 0) + log1p(exp(-abs(eta)))",
    mean="1 / (1 + exp(-eta))",
    variance="1 / (2 + 2 * cosh(eta))",
)
POISSON = Family(cumulant="exp(eta)", mean="exp(eta)", variance="exp(eta)")


class _FitState(NamedTuple):
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def fit_coefficients(
    df: DataFrame, terms: Sequence[str], family: Family
) -> dict[str, float]:
    """Return maximum-likelihood coefficients by term; empty if no unique finite optimum exists.

    ``df`` must be non-empty and contain ``label``, ``weight`` and a column per term. To fit an
    intercept, include a constant term.
    """
    evaluate = _make_evaluator(df, terms, family)
    coefficients = np.zeros(len(terms))
    step_size = 1.0
    best = evaluate(coefficients)
    for _ in range(_MAX_ITERATIONS):
        if _is_singular(best.information):
            break
        step = np.linalg.solve(best.information, best.gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return dict(zip(terms, (coefficients + step).tolist(), strict=True))
        if np.abs(step).max() > _LONG_STEP and step @ best.gradient < _NO_GAIN:
            break
        trial = evaluate(coefficients + step_size * step)
        if trial.log_likelihood >= best.log_likelihood - _NUMERICAL_TOLERANCE * abs(
            best.log_likelihood
        ):
            coefficients = coefficients + step_size * step
            best = trial
            step_size = 1.0
        else:
            step_size /= 2
    return {}


def _make_evaluator(
    df: DataFrame, terms: Sequence[str], family: Family
) -> Callable[[np.ndarray], _FitState]:
    def weighted_sum(*factors: str) -> str:
        return f"sum(double(weight) * {' * '.join(factors)})"

    def array(items: list[str]) -> str:
        return f"array({', '.join(items)})"

    agg_exprs = [
        weighted_sum("(label * eta - cumulant)"),
        array([weighted_sum("(label - mean)", term) for term in terms]),
        array(
            [
                array([weighted_sum("variance", *sorted((a, b))) for b in terms])
                for a in terms
            ]
        ),
    ]
    derivatives = {name: expr(sql) for name, sql in family._asdict().items()}

    def evaluate(coefficients: np.ndarray) -> _FitState:
        eta = sum(
            col(term) * c for term, c in zip(terms, coefficients.tolist(), strict=True)
        )
        predicted = df.withColumn("eta", eta).withColumns(derivatives)
        return _FitState(*map(np.array, predicted.selectExpr(*agg_exprs).first()))

    return evaluate


def _is_singular(information: np.ndarray) -> bool:
    """Check whether the terms are collinear, regardless of their scales."""
    scales = np.sqrt(np.diag(information))
    return (
        not scales.all()
        or np.linalg.cond(information / np.outer(scales, scales))
        > 1 / _NUMERICAL_TOLERANCE
    )
