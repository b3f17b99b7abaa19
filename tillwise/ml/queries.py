"""The model jobs, run on a folder of tables.

``models`` is the folder of saved model versions. Training jobs save there; the jobs that use a model load
its current version from there, and without one they first train their own. Whatever has no location of its
own goes to a new place in the shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from tillwise.ml import model_store, retraining, scoring, store_sales
from tillwise.ml.learners import Boosting, Forest, NotEnoughDataError
from tillwise.ml.model_store import ModelBundle
from tillwise.session import new_scratch_path
from tillwise.sources import schemas
from tillwise.sources.outputs import OutputTable, create_empty_df, replace_table
from tillwise.sources.tables import Tables, read_table
from tillwise.sources.text_files import replace_json

logger = logging.getLogger(__name__)

Query = Callable[..., DataFrame]


def _empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Let a query answer with no rows when there is too little data to train its model."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return query(spark, *arguments, **options)
            except NotEnoughDataError as error:
                logger.warning("%s has no result: %s", query.__name__, error)
                return create_empty_df(spark, schema)

        return guarded

    return decorate


def roll_back_models(spark: SparkSession, models: str, version: int) -> None:
    """Make an earlier version of the saved models current again."""
    model_store.roll_back(spark, models, version)


def store_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """The store-takings model's inputs for every trading day."""
    tables = Tables(spark, folder)
    store_days = tables.store_days
    stores = tables.stores
    return store_sales.build_day_features(
        store_days, stores, store_sales.fit_store_codebook(store_days, stores)
    )


@_empty_on_insufficient_data(
    "day_id bigint, store_id string, sale_date date, daily_sales bigint, predicted_sales double"
)
def store_sales_training_job(
    spark: SparkSession,
    folder: str,
    models: str | None = None,
    boosting: Boosting = store_sales.BOOSTING,
) -> DataFrame:
    """Train and save the store-takings model, and return its predictions for the latest year.

    History and profiles may lie in the folder as ``store_days.csv`` and ``stores.csv``.
    """
    tables = Tables(spark, folder)
    data = store_sales.StoreData.of(tables.store_days, tables.stores)
    model = store_sales.train(data, boosting).save(
        models or new_scratch_path(spark, "store-model")
    )
    return model.predict(data.validation).select(
        "day_id", "store_id", "sale_date", "daily_sales", "predicted_sales"
    )


def store_sales_scoring_job(
    spark: SparkSession,
    folder: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the takings of the planned days with the saved model and write them as CSV."""
    tables = Tables(spark, folder)
    store_days = tables.store_days
    stores = tables.stores
    if models:
        model = ModelBundle.load(spark, models)
    else:
        model = _save_and_reload(
            store_sales.train(
                store_sales.StoreData.of(store_days, stores, validate=False)
            )
        )
    return store_sales.export_planned_days(
        store_days, stores, model, output or new_scratch_path(spark, "planned-days")
    )


def _save_and_reload(bundle: ModelBundle, models: str | None = None) -> ModelBundle:
    spark = bundle.codebook.sparkSession
    models = models or new_scratch_path(spark, "models")
    return ModelBundle.load(spark, models, bundle.save(models).version)


def _write_ranking(ranking: DataFrame, output: str) -> DataFrame:
    best = ranking.select(min_by("model_name", "mae_rank")).scalar()
    return replace_json(ranking.withColumn("best_model", best), output).drop(
        "best_model"
    )
