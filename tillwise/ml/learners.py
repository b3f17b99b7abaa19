"""Regressors that map textbook hyperparameters to MLlib's, and helpers to prepare their training data.

Every learner implements ``fit(df, target, prediction)``, which returns an MLlib model that adds the column
``prediction``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    isnan,
    lit,
    raise_error,
    stddev_pop,
    struct,
    when,
)

from tillwise.functions.arithmetic import is_constant
from tillwise.ml import ensembles, tree_models, tree_scoring
from tillwise.session import checkpoint, run_concurrently

FEATURES = "features"
SCALED_FEATURES = "scaled_features"
SEED = 42

# Enough split points for a tree to separate every product in the catalog.
_SPLIT_POINTS = 256

# MLlib's default.
_FOREST_SPLIT_POINTS = 32

# A tree makes one pass per level, so overhead would dominate tiny tasks, while huge ones would not fit in cache.
# Between these limits, both task count and task size scale with the square root of the row count.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 2_000_000

# Each running tree fit caches its own binned copy of the training data.
MAX_CONCURRENT_FITS = 3


class NotEnoughDataError(ValueError):
    """Raised when there are too few rows to train a model."""


class Learner(Protocol):
    """Interface for estimators that fit ``target`` on a DataFrame with feature vectors."""

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit a model that predicts ``target`` and writes its output to the ``prediction`` column."""


@dataclass(frozen=True)
class TargetSpec:
    """A model's target and prediction columns, with an optional ``condition`` that filters its training rows."""

    target: str
    prediction: str
    condition: Column | None = None

    @property
    def columns(self) -> dict[str, str]:
        """The label and prediction column names as MLlib parameters."""
        return {"labelCol": self.target, "predictionCol": self.prediction}

    def is_known(self) -> Column:
        """Return the predicate that selects the model's training rows."""
        return lit(True) if self.condition is None else self.condition

    def known_target(self) -> Column:
        """Return the target for training rows and null otherwise. Fails on a null or non-finite training target."""
        target = col(self.target).cast("double")
        message = f"{self.target} must not be null, NaN or infinite."
        return when(
            self.is_known(),
            when(F.abs(target) < math.inf, target).otherwise(raise_error(message)),
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees, each trained on a ``subsample`` of the rows and scaled by the learning ``rate``."""

    trees: int = 200
    depth: int = 6
    rate: float = 0.1
    subsample: float = 0.8
    least_leaf_rows: int = 5

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit the trees sequentially."""
        return self.fit_all(df, [TargetSpec(target, prediction)])[0]

    def fit_all(
        self,
        df: DataFrame,
        specs: Sequence[TargetSpec],
        table: ensembles.BinnedRows | None = None,
    ) -> list[Model]:
        """Fit one model per spec in shared passes, reusing ``table`` from ``build_boosting_table`` if given."""
        table = table or build_boosting_table(df, specs)
        model_trees = ensembles.boost(
            table,
            len(specs),
            self.trees,
            self.depth,
            self.rate,
            self.subsample,
            self.least_leaf_rows,
            SEED,
        )
        params = {
            "maxDepth": self.depth,
            "subsamplingRate": float(self.subsample),
            "minInstancesPerNode": self.least_leaf_rows,
            "maxBins": _SPLIT_POINTS,
            "seed": SEED,
        }
        build_model = partial(
            tree_models.boosted_model, df.sparkSession, len(table.points), self.rate
        )
        builders = [
            partial(build_model, trees, {**params, **spec.columns})
            for spec, trees in zip(specs, model_trees)
        ]
        return run_concurrently(df.sparkSession, builders)


@dataclass(frozen=True)
class Tree:
    """A single regression tree."""

    depth: int = 10

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit a decision tree regressor."""
        return DecisionTreeRegressor(
            labelCol=target,
            predictionCol=prediction,
            maxDepth=self.depth,
            maxBins=_SPLIT_POINTS,
            seed=SEED,
        ).fit(df)


@dataclass(frozen=True)
class Forest:
    """Bagged regression trees that consider all features at each split."""

    trees: int = 100
    depth: int = 10
    least_leaf_rows: int = 1

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit the trees in small batches."""
        spec = TargetSpec(target, prediction)
        table = ensembles.BinnedRows.of(
            df, FEATURES, [spec.known_target()], _FOREST_SPLIT_POINTS, SEED
        )
        trees = ensembles.bag(table, self.trees, self.depth, self.least_leaf_rows, SEED)
        params = {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.least_leaf_rows,
            "featureSubsetStrategy": "all",
            "maxBins": _FOREST_SPLIT_POINTS,
            "seed": SEED,
        }
        return tree_models.forest_model(
            df.sparkSession, len(table.points), trees, {**params, **spec.columns}
        )


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients."""

    penalty: float = 1.0
    features: str = FEATURES

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit with a rescaled penalty, since MLlib weighs it against the mean error of a unit-variance target."""
        count, stddev = df.select(F.count("*"), stddev_pop(target)).first()
        return _build_linear_regression(
            self.features, target, prediction, self.penalty * stddev / count, 0.0
        ).fit(df)


@dataclass(frozen=True)
class Lasso:
    """Minimises half the mean squared error plus ``penalty`` times the sum of absolute coefficients."""

    penalty: float = 0.1
    features: str = SCALED_FEATURES

    def fit(self, df: DataFrame, target: str, prediction: str) -> Model:
        """Fit to convergence."""
        return _build_linear_regression(
            self.features, target, prediction, self.penalty, 1.0
        ).fit(df)


@dataclass(frozen=True)
class ScalingStats:
    """Each feature's training mean and population standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> ScalingStats:
        """Compute the statistics for all features in one pass."""
        means = struct(*(avg(name).alias(name) for name in feature_cols))
        stddevs = [
            when(is_constant(name), 0.0).otherwise(stddev_pop(name)).alias(name)
            for name in feature_cols
        ]
        return cls(
            *(stats.asDict() for stats in df.select(means, struct(*stddevs)).first())
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the standardised feature vector. Features that were constant in training become 0."""
        scaled_cols = {
            f"_scaled_{name}": (
                (col(name) - mean) / self.deviations[name]
                if self.deviations[name]
                else lit(0.0)
            )
            for name, mean in self.means.items()
        }
        return with_feature_vector(
            df.withColumns(scaled_cols), list(scaled_cols), SCALED_FEATURES
        ).drop(*scaled_cols)


def build_boosting_table(
    df: DataFrame, specs: Sequence[TargetSpec], feature_cols: Sequence[str] = ()
) -> ensembles.BinnedRows:
    """Bin the data for boosting, independent of hyperparameters. Pass ``feature_cols`` to skip vector assembly."""
    features = _build_feature_array(feature_cols) if feature_cols else FEATURES
    return ensembles.BinnedRows.of(
        df, features, [spec.known_target() for spec in specs], _SPLIT_POINTS, SEED
    )


def fit_all(
    learner: Learner,
    df: DataFrame,
    specs: Sequence[TargetSpec],
    table: ensembles.BinnedRows | None = None,
    feature_cols: Sequence[str] = (),
) -> list[Model]:
    """Fit one model per spec. Boosted models share passes over the data; others are fitted with bounded concurrency."""
    if isinstance(learner, Boosting):
        return learner.fit_all(
            df, specs, table or build_boosting_table(df, specs, feature_cols)
        )
    fits = [
        partial(learner.fit, df.filter(spec.is_known()), spec.target, spec.prediction)
        for spec in specs
    ]
    return run_concurrently(df.sparkSession, fits, MAX_CONCURRENT_FITS)


def with_feature_vector(
    df: DataFrame, feature_cols: Sequence[str], output_col: str = FEATURES
) -> DataFrame:
    """Assemble ``feature_cols``, in order, into a dense vector column. Fails on null or NaN values.

    Avoids ``VectorAssembler``, which would create an intermediate sparse vector per row on every training pass.
    """
    values = array(
        *(
            coalesce(col(column).cast("double"), lit(math.nan))
            for column in feature_cols
        )
    )
    error = raise_error("Model inputs must not be null or NaN.")
    vector = array_to_vector(when(isnan(array_max(values)), error).otherwise(values))
    return df.withColumn(output_col, vector).withMetadata(
        output_col, {"ml_attr": {"num_attrs": len(feature_cols)}}
    )


def with_predictions(
    df: DataFrame, models: Sequence[Model], feature_cols: Sequence[str]
) -> DataFrame:
    """Add each model's prediction, scoring from leaves and ``feature_cols`` if available, else from feature vectors."""
    if not (feature_cols and all(hasattr(model, "leaves") for model in models)):
        return PipelineModel(list(models)).transform(
            df if FEATURES in df.columns else with_feature_vector(df, feature_cols)
        )
    predictions = tree_scoring.predictions(
        [model.leaves for model in models], _build_feature_array(feature_cols)
    )
    prediction_cols = {
        model.getPredictionCol(): col("_predictions")[i]
        for i, model in enumerate(models)
    }
    return (
        df.withColumn("_predictions", predictions)
        .withColumns(prediction_cols)
        .drop("_predictions")
    )


def prepare_training_table(
    df: DataFrame, feature_cols: Sequence[str], key: str, row_count: int
) -> DataFrame:
    """Repartition and checkpoint about ``row_count`` rows for iterative training, then add feature vectors.

    Seeded subsampling depends on partitioning, so partitions are determined only by ``row_count`` and ``key``.
    This makes training reproducible regardless of storage layout or machine.
    """
    n_partitions = max(
        math.ceil(row_count / _MOST_ROWS_PER_TASK),
        math.isqrt(row_count // _FEWEST_ROWS_PER_TASK),
        1,
    )
    return with_feature_vector(
        checkpoint(df.repartition(n_partitions, key).sortWithinPartitions(key)),
        feature_cols,
    )


def _build_feature_array(feature_cols: Sequence[str]) -> Column:
    return array(*(col(name).cast("double") for name in feature_cols))


def _build_linear_regression(
    features: str, target: str, prediction: str, reg_param: float, l1_ratio: float
) -> LinearRegression:
    """Configure a regressor that builds the normal equations in one pass and iterates without rereading the data."""
    return LinearRegression(
        featuresCol=features,
        labelCol=target,
        predictionCol=prediction,
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        standardization=False,
        solver="normal",
        maxIter=2000,
        tol=1e-12,
    )
