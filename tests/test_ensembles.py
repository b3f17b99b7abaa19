"""Tests for tree ensembles: parity with MLlib and training cost."""

from __future__ import annotations

import gc
import importlib
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col, expr, floor, lit, nullif, rand, when

from tillwise.ml import histograms, learners

FEATURE_COLUMNS = ["wide", "narrow", "flag", "level", "constant"]
SMALL_BOOSTING_CONFIG = learners.Boosting(
    trees=4, depth=3, rate=0.3, subsample=1.0, least_leaf_rows=40
)


@pytest.fixture(scope="module")
def rows(spark):
    wide_col = rand(1)
    narrow_col = floor(rand(20) * 7)
    level_col = floor(rand(40) * 12)
    features_df = spark.range(4000, numPartitions=3).select(
        "id", wide_col, narrow_col, col("id") % 2, level_col, lit(1)
    )
    targets = {
        "revenue": expr("50 * sin(9 * wide) + narrow * level + 5 * flag + randn(60)"),
        "quantity": expr("narrow * wide - level * flag + randn(80)"),
    }
    return learners.with_feature_vector(
        features_df.toDF("txn_id", *FEATURE_COLUMNS)
        .withColumns(targets)
        .localCheckpoint(),
        FEATURE_COLUMNS,
    )


@pytest.fixture
def jobs_of(spark):
    def count_jobs(action) -> int:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    return count_jobs


def predictions(model, df) -> np.ndarray:
    return (
        model.transform(df)
        .orderBy("txn_id")
        .select(model.getPredictionCol())
        .toPandas()
        .to_numpy()
        .ravel()
    )


def test_fit_rejects_null_target(rows):
    with pytest.raises(Exception, match="revenue must not be null"):
        SMALL_BOOSTING_CONFIG.fit(
            rows.withColumn("revenue", nullif("flag", lit(0))), "revenue", "predicted"
        )


def reference_histograms(bins, targets, node_bounds) -> np.ndarray:
    node_mask = (
        (node_bounds[:, 0, :, None] <= bins) & (bins <= node_bounds[:, 1, :, None])
    ).all(axis=1)
    return np.hstack(
        [
            (node_mask * (targets + 1j))
            @ (feature_bins[:, None] == np.arange(feature_bins.max() + 1))
            for feature_bins in bins
        ]
    )


def test_histogram_pass_leaves_few_objects_for_post_task_gc(spark):
    def count_tracked_objects_after_pass(blocks):
        importlib.import_module("pandas")
        list(histograms.compute_histograms(blocks, [], np.array([0])))
        yield len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([], 1)
        .mapPartitions(count_tracked_objects_after_pass)
        .sum()
        < 25_000
    )


@pytest.mark.parametrize("lengths", [(2, 4), (4, 2)])
def test_models_sharing_initial_trees_match_independently_trained_models(rows, lengths):
    target_specs = [learners.TargetSpec("revenue", "predicted")]
    boosting_table = learners.build_boosting_table(rows, target_specs)
    for boosting in (
        replace(SMALL_BOOSTING_CONFIG, trees=num_trees, depth=2, subsample=0.8)
        for num_trees in lengths
    ):
        [shared_model], [independent_model] = boosting.fit_all(
            rows, target_specs, boosting_table
        ), boosting.fit_all(rows, target_specs)
        assert (
            predictions(shared_model, rows).tolist()
            == predictions(independent_model, rows).tolist()
        )


def test_feature_vector_is_dense_even_when_mostly_zero(spark):
    features_df = spark.range(1).withColumns(
        {name: lit(3 * (name == "flag")) for name in FEATURE_COLUMNS}
    )
    vector = learners.with_feature_vector(features_df, FEATURE_COLUMNS).first().features
    assert isinstance(vector, DenseVector) and vector.values.tolist() == [0, 0, 3, 0, 0]


@pytest.mark.parametrize("value", [None, float("nan")])
def test_feature_vector_rejects_null_or_nan(spark, value):
    features_df = spark.range(2).withColumn(
        "level", when(col("id") == 0, 1.0).otherwise(lit(value))
    )
    with pytest.raises(Exception, match="inputs must not be null or NaN"):
        learners.with_feature_vector(features_df, ["id", "level"]).collect()
