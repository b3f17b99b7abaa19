"""Logistic regression that is fitted on a bounded sample and applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit, tanh, zip_with

_MOST_STEPS, _TOLERANCE = 100, 1e-6
# Larger Newton steps can overshoot when the classes are nearly separable.
_MAX_STEP_SIZE = 5.0


@dataclass(frozen=True)
class LogisticModel:
    """The weights and intercept of a fitted logistic regression."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return features @ self.weights + self.intercept

    def column(self, features: Column | str) -> Column:
        """Build the log-odds expression for an array column of features."""
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)


def fit(
    features: np.ndarray, labels: np.ndarray, reg_param: float, prior_log_odds: float
) -> LogisticModel:
    """Fit a logistic regression to 0/1 labels by Newton's method, with L2 penalty ``reg_param`` on the weights.

    The same penalty shrinks the intercept towards ``prior_log_odds``. The intercept therefore stays finite if
    only one class is present, and equals the prior if there are no rows.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior = np.append(np.zeros(features.shape[1]), prior_log_odds)
    coefficients = np.zeros(len(prior))
    for _ in range(_MOST_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (probabilities - labels) + reg_param * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.linalg.norm(step) / _MAX_STEP_SIZE, 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return LogisticModel(coefficients[:-1], float(coefficients[-1]))


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return (
        1 + tanh((col(log_odds) if isinstance(log_odds, str) else log_odds) / 2)
    ) / 2
