"""Versioned model storage. Each version is a directory of regressors, codebook and metadata, published as a unit."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.ml.learners import with_predictions
from tillwise.ml.tree_scoring import load_model
from tillwise.operators import codebook
from tillwise.session import run_concurrently
from tillwise.sources import folders
from tillwise.sources.outputs import create_literal_df

_REGRESSORS = {
    model_cls.__name__: model_cls
    for model_cls in (GBTRegressionModel, LinearRegressionModel)
}


@dataclass(frozen=True)
class ModelBundle:
    """Regressors keyed by target, with their training codebook and metadata.

    ``metadata`` holds the ordered ``inputs``, the ``row_count`` and the held-out ``metrics`` per target.
    ``version`` and ``location`` are set once the bundle is saved.
    """

    regressors: dict[str, GBTRegressionModel | LinearRegressionModel]
    codebook: DataFrame
    metadata: dict[str, Any]
    version: int = 0
    location: str | None = None

    @property
    def version_name(self) -> str:
        """The version label used in forecasts and predictions. Restored models keep their original label."""
        return self.metadata.get("restores") or f"v{self.version}.0"

    def rmse(self, target: str) -> float | None:
        """Return the held-out root mean squared error for a target."""
        return self.metadata["metrics"][target]["rmse"]

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``predicted_<target>`` column for each target to a DataFrame of encoded features."""
        return with_predictions(
            encoded_df, list(self.regressors.values()), self.metadata["inputs"]
        )

    def splits(self, target: str) -> DataFrame:
        """Return a saved regressor's splits: ``tree``, ``input_number`` and ``gain`` (reduction in squared error)."""
        nodes_df = self.codebook.sparkSession.read.parquet(
            f"{self.location}/{target}/data"
        )
        return nodes_df.filter(col("nodeData.leftChild") >= 0).select(
            col("treeID").alias("tree"),
            col("nodeData.split.featureIndex").alias("input_number"),
            (col("nodeData.gain") * col("nodeData.rawCount")).alias("gain"),
        )

    def save(self, model_dir: str) -> ModelBundle:
        """Publish the bundle as the next version in ``model_dir``, making it the current version."""
        spark = self.codebook.sparkSession
        version = folders.get_latest_version(spark, model_dir) + 1
        saved = replace(
            self, version=version, location=folders.version_path(model_dir, version)
        )
        folders.publish(spark, saved.location, saved._write)
        return saved

    def save_copy(self, model_dir: str) -> ModelBundle:
        """Save the bundle as a new version, preserving its ``version_name``."""
        return replace(
            self, metadata={**self.metadata, "restores": self.version_name}
        ).save(model_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> ModelBundle:
        """Load ``version`` from ``model_dir``, defaulting to the current version."""
        version = version or folders.get_latest_version(spark, model_dir)
        path = folders.version_path(model_dir, version)
        if not folders.exists(spark, path):
            raise FileNotFoundError(
                f"There are no saved models at {path if version else model_dir}"
            )
        metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
        class_names = metadata["targets"]
        loaders = [
            partial(load_model, spark, _REGRESSORS[name], f"{path}/{target}")
            for target, name in class_names.items()
        ]
        regressors = dict(zip(class_names, run_concurrently(spark, loaders)))
        return cls(
            regressors,
            spark.read.schema(codebook.SCHEMA).parquet(f"{path}/codebook"),
            metadata,
            version,
            path,
        )

    def _write(self, path: str) -> None:
        spark = self.codebook.sparkSession
        class_names = {
            target: type(regressor).__name__
            for target, regressor in self.regressors.items()
        }
        metadata = {
            **self.metadata,
            "targets": class_names,
            "version": self.version_name,
        }
        create_literal_df(spark, "value string", [[json.dumps(metadata)]]).write.text(
            f"{path}/metadata"
        )
        self.codebook.write.parquet(f"{path}/codebook")
        run_concurrently(
            spark,
            [
                partial(model.save, f"{path}/{target}")
                for target, model in self.regressors.items()
            ],
        )


def roll_back(spark: SparkSession, model_dir: str, version: int) -> ModelBundle:
    """Republish an earlier version as the current one. Intermediate versions are retained."""
    return ModelBundle.load(spark, model_dir, version).save_copy(model_dir)


def revert_version(
    spark: SparkSession, model_dir: str, version_name: str
) -> ModelBundle | None:
    """Roll back to the version preceding ``version_name`` and return the restored bundle.

    This is a no-op if the named version is the first, was itself restored or is no longer current. The call is
    therefore idempotent and never restores a reverted model.
    """
    current = ModelBundle.load(spark, model_dir)
    if (
        current.version_name != version_name
        or current.version == 1
        or "restores" in current.metadata
    ):
        return None
    return roll_back(spark, model_dir, current.version - 1)
