"""Aggregate expressions for regression error metrics."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, sqrt, try_divide, var_pop, when

from tillwise.functions.arithmetic import is_constant, coalesce_zero

MapeVariant = Literal["nonzero", "floor", "positive", "ratio"]


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(predicted - actual))


def mse(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error."""
    error = predicted - actual
    return avg(error * error)


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if the actual values have no variance."""
    return when(
        ~is_constant(actual), 1 - try_divide(mse(actual, predicted), var_pop(actual))
    )


def regression_metrics(
    actual: Column, predicted: Column, prefix: str = ""
) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` columns, with ``prefix`` prepended to each name."""
    return [
        mae(actual, predicted).alias(f"{prefix}mae"),
        sqrt(mse(actual, predicted)).alias(f"{prefix}rmse"),
        r2(actual, predicted).alias(f"{prefix}r2"),
    ]


def mape(actual: Column, predicted: Column, variant: MapeVariant) -> Column:
    """Compute the mean absolute percentage error, or 0 if no rows qualify. Variants handle small actuals differently.

    ``nonzero`` skips zero actuals, ``floor`` clamps the denominator to at least 1, ``positive`` skips
    non-positive actuals, and ``ratio`` skips zero actuals, uses a signed denominator and is not scaled to percent.
    """
    denominator, scale = {
        "nonzero": (F.abs(actual), 100),
        "floor": (greatest(actual, lit(1)), 100),
        "positive": (when(actual > 0, actual), 100),
        "ratio": (actual, 1),
    }[variant]
    return coalesce_zero(
        scale * avg(try_divide(F.abs(predicted - actual), denominator))
    )
