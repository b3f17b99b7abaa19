"""Test models against held-out baselines and NumPy solutions. Fewer, faster trees keep the tests short."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit
from tests.rows import at, column, collect_records, sale, table
from tillwise.ml import learners, model_store, queries, retraining, store_sales
from tillwise.ml.model_store import ModelBundle
from tillwise.service.queries import predict_request_validation
from tillwise.sources import folders, text_files
from tillwise.sources.tables import Tables, read_table

FAST_BOOSTING_CONFIG = learners.Boosting(trees=20, rate=0.3)
TINY_BOOSTING_CONFIG = learners.Boosting(trees=2, depth=2)


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def models(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


def test_only_models_that_beat_the_baseline_are_promoted(spark, tmp_path):
    def retrain(revenue_fn) -> str:
        rows = [
            sale(temperature=n % 41 - 20.0, revenue=float(revenue_fn(n % 41 - 20)))
            for n in range(400)
        ]
        sales_df = table(spark, "sales_transactions", rows).withColumn(
            "units_sold", col("revenue").cast("bigint")
        )
        [decision] = set(
            column(
                retraining.retrain_and_promote(
                    sales_df, models_dir, str(tmp_path), TINY_BOOSTING_CONFIG
                ),
                "decision",
            )
        )
        return decision

    models_dir = str(tmp_path / "models")
    assert (retrain(abs), folders.get_latest_version(spark, models_dir)) == (
        "PROMOTE",
        1,
    )
    assert (
        retrain(lambda degrees: 3 * degrees),
        folders.get_latest_version(spark, models_dir),
    ) == ("REJECT", 1)
    assert model_store.roll_back(spark, models_dir, 1).version == 2
    history = retraining.get_history_table(spark, str(tmp_path))
    assert column(history.read(), "model_version", "run_time") == ["v1.0", None]
    retraining.record_run(
        history,
        history.read().limit(1).withColumn("run_time", lit(at(days=-9999))),
        keep=2,
    )
    assert column(history.read(), "decision", "run_time") == ["PROMOTE", "REJECT"]


@pytest.fixture(scope="module")
def store_model(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("store-model"))


@pytest.fixture(scope="module")
def validated_days(spark, medium_folder, store_model, tmp_path_factory) -> pd.DataFrame:
    """Train on CSV files, save the model to ``store_model`` and return predictions for the validation year."""
    export_dir = tmp_path_factory.mktemp("exports")
    for name in ("store_days", "stores"):
        text_files.replace_csv(
            Tables(spark, medium_folder).read(name), f"{export_dir}/{name}.csv"
        )
    return queries.store_sales_training_job(
        spark, str(export_dir), store_model, FAST_BOOSTING_CONFIG
    ).toPandas()


def test_store_model_beats_store_mean_baseline_on_latest_year(
    spark, medium_folder, store_model, validated_days
):
    days = (
        load(medium_folder, "store_days")
        .drop_duplicates("day_id")
        .query("is_open == 1 and daily_sales > 0")
    )
    years = pd.to_datetime(days.sale_date).dt.year
    assert sorted(validated_days.day_id) == sorted(days.day_id[years == years.max()])
    baseline = validated_days.store_id.map(
        days[years < years.max()].groupby("store_id").daily_sales.mean()
    )
    mae = (validated_days.daily_sales - validated_days.predicted_sales).abs().mean()
    assert mae < (validated_days.daily_sales - baseline).abs().mean()
    assert ModelBundle.load(spark, store_model).metadata["metrics"]["daily_sales"][
        "mae"
    ] == pytest.approx(mae)


def test_planned_day_predictions_are_close_to_store_means(
    spark, medium_folder, store_model, validated_days, tmp_path
):
    days = load(medium_folder, "store_days").drop_duplicates("day_id")
    predictions = queries.store_sales_scoring_job(
        spark, medium_folder, store_model, str(tmp_path)
    ).toPandas()
    assert sorted(predictions.day_id) == sorted(days.day_id[days.daily_sales.isna()])
    by_store = (
        predictions[predictions.day_id.isin(days.day_id[days.is_open == 1])]
        .groupby("store_id")
        .predicted_sales
    )
    ratios = (
        by_store.mean()
        / days.query("is_open == 1 and daily_sales > 0")
        .groupby("store_id")
        .daily_sales.mean()
    )
    assert ratios.dropna().between(0.65, 1.35).mean() >= 0.8
    exported = pd.concat(map(pd.read_csv, tmp_path.rglob("*.csv")))
    assert (list(exported.columns), len(exported)) == (
        ["day_id", "predicted_sales"],
        len(predictions),
    )


def test_scoring_handles_unknown_stores_and_null_flags(
    spark, odd_folder, store_model, validated_days
):
    predictions = queries.store_sales_scoring_job(
        spark, odd_folder, store_model
    ).toPandas()
    assert "S99" in set(predictions.store_id)
    assert np.isfinite(predictions.predicted_sales).all()


def test_store_models_are_compared_on_the_validation_year(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    dataset = store_sales.StoreData.of(tables.store_days, tables.stores)
    ranking = collect_records(
        store_sales.compare(
            dataset, {"lasso": learners.Lasso(), "boosting": TINY_BOOSTING_CONFIG}
        ),
        "mae",
    )
    assert [row["mae_rank"] for row in ranking] == [1, 2]
    assert {row["test_rows"] for row in ranking} == {dataset.validation.count()}


def test_planned_days_are_scored_without_reaggregating_history(
    spark, odd_folder, store_model, validated_days
):
    tables = Tables(spark, odd_folder)
    scored_df = store_sales.predict_planned_days(
        tables.store_days, tables.stores, ModelBundle.load(spark, store_model)
    )
    plan_lines = scored_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert (
        len(
            [
                line
                for line in plan_lines
                if "Relation" in line and "daily_sales" in line
            ]
        )
        == 1
    )


def test_recent_store_mean_weights_each_day_of_last_eight_weeks_equally(spark):
    sales = [("A", 0, 10), ("A", 0, 30), ("A", 55, 40), ("A", 56, 900), ("B", 400, 7)]
    days_df = spark.createDataFrame(
        sales, "store_id string, age int, daily_sales bigint"
    )
    means_df = store_sales._compute_recent_means(
        days_df.withColumn("sale_date", expr("DATE '2025-06-30' - age"))
    )
    assert dict(means_df.collect()) == {"A": 30.0, "B": 7.0}
