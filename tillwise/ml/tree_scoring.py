"""Vectorized scoring of gradient-boosted trees, evaluating each tree on thousands of rows at once.

MLlib traverses every tree from its root for each row. Here each leaf is stored as a bin range per feature, so a
few table lookups find the leaves for a whole batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, get

from tillwise.ml import histograms

# Pickle by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(histograms)

# Number of Arrow batches that share one set of lookup tables.
_BATCHES_PER_GROUP = 16


class Leaves(NamedTuple):
    """A tree ensemble stored as split thresholds per feature, plus leaf bin bounds and weighted values per tree."""

    points: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray]]


def load_model(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """Load a saved MLlib model, attaching ``leaves`` to GBT models whose bin indices fit in a byte."""
    model = kind.load(folder)
    if kind is GBTRegressionModel and model.getMaxBins() <= histograms.MAX_BINS:
        model.leaves = _read_leaves(spark, folder, model.numFeatures, model.treeWeights)
    return model


def predictions(models: Sequence[Leaves], features: Column) -> Column:
    """Return an array column with each model's prediction for the ``features`` array. Fails on null or NaN features."""
    model_tuples = list(map(tuple, models))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        while batch_group := list(islice(batches, _BATCHES_PER_GROUP)):
            feature_matrix = np.hstack(list(map(histograms.matrix, batch_group)))
            if np.isnan(feature_matrix).any():
                raise ValueError("Model inputs must not be null or NaN.")
            scores = np.column_stack(
                [histograms.predicted(feature_matrix, *model) for model in model_tuples]
            ).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(scores) + 1, len(model_tuples), np.int32), scores
            )

    return arrow_udf(predict, "array<double>")(features)


def _read_leaves(
    spark: SparkSession, folder: str, num_features: int, weights: Sequence[float]
) -> Leaves:
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    split_columns = "split.featureIndex", get("split.leftCategoriesOrThreshold", 0)
    columns = (
        nodes_df.select(
            "treeID", "id", "prediction", "leftChild", "rightChild", *split_columns
        )
        .toArrow()
        .columns
    )
    *_, feature_indices, thresholds = columns = [
        column.to_numpy() for column in columns
    ]
    split_points = [
        np.unique(thresholds[feature_indices == feature_index])
        for feature_index in range(num_features)
    ]
    nodes_by_tree = groupby(
        sorted(zip(*(column.tolist() for column in columns))), itemgetter(0)
    )
    return Leaves(
        split_points,
        [
            _extract_tree_leaves(nodes, split_points, weights[tree_id])
            for tree_id, nodes in nodes_by_tree
        ],
    )


def _extract_tree_leaves(
    nodes: Iterator[tuple], split_points: Sequence[np.ndarray], weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's bin bounds and weighted value. Assumes the root is node 0 and parents precede children."""
    bounds = {
        0: np.array(
            [[0] * len(split_points), [histograms.MAX_BINS - 1] * len(split_points)],
            np.uint8,
        )
    }
    leaf_values = {}
    for _, node_id, prediction, left_id, right_id, feature_index, threshold in nodes:
        if left_id < 0:
            leaf_values[node_id] = prediction * weight
        else:
            split_bin = split_points[feature_index].searchsorted(threshold)
            bounds[left_id], bounds[right_id] = (
                bounds[node_id].copy(),
                bounds[node_id].copy(),
            )
            bounds[left_id][1, feature_index], bounds[right_id][0, feature_index] = (
                split_bin,
                split_bin + 1,
            )
    return np.array([bounds[node_id] for node_id in leaf_values]), np.array(
        list(leaf_values.values())
    )
