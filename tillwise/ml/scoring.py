"""Score prediction requests and generate hourly forecasts with the demand models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents
from tillwise.ml.features import calendar_parts, encode_situations
from tillwise.ml.model_store import ModelBundle
from tillwise.operators.ordering import with_new_ids
from tillwise.operators.recency import AsOf, resolve_as_of
from tillwise.reports.sales import aggregate_sales_by
from tillwise.service.predictions import check_requests, build_model_inputs
from tillwise.session import checkpoint
from tillwise.sources.outputs import OutputTable, replace_table

# Half-width of a 95% prediction interval, as a multiple of RMSE.
INTERVAL_Z_SCORE = 1.96

FORECAST_HOURS = 24
ASSUMED_CONDITIONS = {"temperature": 22.0, "is_rainy": 0, "holiday": 0}


def answer(model_inputs: DataFrame, models: ModelBundle) -> DataFrame:
    """Return predictions with 95% intervals. Revenue and lower bounds are floored at 0, and quantity at 1."""
    revenue = col("predicted_revenue")
    quantity = col("predicted_quantity")
    revenue_rmse, quantity_rmse = (
        lit(models.rmse(name)).cast("double") for name in ("revenue", "quantity")
    )
    zero = lit(0)
    return models.predict(encode_situations(model_inputs, models.codebook)).select(
        "request_id",
        "category",
        round_to_cents(greatest(revenue, zero)).alias("predicted_revenue"),
        round_to_cents(greatest(revenue - INTERVAL_Z_SCORE * revenue_rmse, zero)).alias(
            "revenue_lower"
        ),
        round_to_cents(revenue + INTERVAL_Z_SCORE * revenue_rmse).alias(
            "revenue_upper"
        ),
        _round_to_units(greatest(quantity, lit(1))).alias("predicted_quantity"),
        _round_to_units(
            greatest(quantity - INTERVAL_Z_SCORE * quantity_rmse, zero)
        ).alias("quantity_lower"),
        _round_to_units(quantity + INTERVAL_Z_SCORE * quantity_rmse).alias(
            "quantity_upper"
        ),
        revenue_rmse.alias("revenue_rmse"),
        quantity_rmse.alias("quantity_rmse"),
        lit(models.version_name).alias("model_version"),
    )


def score_requests(
    requests: DataFrame, products: DataFrame, models: ModelBundle, output: str
) -> DataFrame:
    """Write ``<output>/predictions`` for the valid requests and ``<output>/invalid_requests`` for the rest."""
    return replace_table(
        answer(validate_requests(requests, products, output), models),
        f"{output}/predictions",
    )


def validate_requests(
    requests: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Return model inputs for valid requests and write invalid ones to ``<output>/invalid_requests``."""
    checked_requests = check_requests(requests)
    invalid_requests = checked_requests.filter(~col("is_valid")).select(
        "request_id", "payload", "errors"
    )
    replace_table(invalid_requests, f"{output}/invalid_requests")
    return build_model_inputs(checked_requests.filter("is_valid"), products)


def select_representative_products(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """For each catalog category, select the frequently sold product with mean revenue closest to the category mean.

    The models require a product, so this one is a proxy for its category. Categories without sales get a null product.
    """
    product_sales = checkpoint(
        aggregate_sales_by(transactions, "category", "product_id")
    )
    category_means = product_sales.groupBy("category").agg(
        avg("tx_count").alias("usual_count"),
        (F.sum("total_revenue") / F.sum("tx_count")).alias("usual_revenue"),
    )
    distance = F.abs(col("avg_revenue") - col("usual_revenue"))
    closest_products = (
        product_sales.join(category_means, "category")
        .filter(col("tx_count") >= col("usual_count") / 2)
        .groupBy("category")
        .agg(min_by("product_id", struct(distance, "product_id")).alias("product_id"))
    )
    return (
        products.select("category")
        .distinct()
        .join(closest_products, "category", "left")
    )


def forecast(
    transactions: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    models: ModelBundle,
    hours: int = FORECAST_HOURS,
    as_of: AsOf = None,
) -> DataFrame:
    """Forecast per-sale revenue and quantity by store, category and upcoming hour, under ``ASSUMED_CONDITIONS``."""
    now = resolve_as_of(transactions, as_of)
    current_hour = clock.window_start(now, clock.HOUR)
    future_hours = sequence(
        current_hour + clock.HOUR, current_hour + hours * clock.HOUR, lit(clock.HOUR)
    )
    categories = select_representative_products(transactions, products).select(
        collect_list(struct("category", "product_id"))
    )
    # Each store explodes into a few hundred rows, so repartition first to use all cores.
    model_inputs = (
        stores.select("store_id")
        .repartition(stores.sparkSession.sparkContext.defaultParallelism, "store_id")
        .select("store_id", inline(categories.scalar()))
        .withColumn("hour", explode(future_hours))
        .withColumns(
            {
                **calendar_parts("hour"),
                **{name: lit(value) for name, value in ASSUMED_CONDITIONS.items()},
            }
        )
    )
    revenue = round_to_cents("predicted_revenue")
    margin = round(INTERVAL_Z_SCORE * (models.rmse("revenue") or 0.0), 2)
    return models.predict(encode_situations(model_inputs, models.codebook)).select(
        to_date("hour").alias("forecast_date"),
        col("sale_hour").alias("forecast_hour"),
        "store_id",
        lit(None).cast("string").alias("product_id"),
        "category",
        _round_to_units(greatest("predicted_quantity", lit(1))).alias(
            "predicted_quantity"
        ),
        revenue.cast("decimal(15,2)").alias("predicted_revenue"),
        (revenue - margin).cast("decimal(15,2)").alias("confidence_lower"),
        (revenue + margin).cast("decimal(15,2)").alias("confidence_upper"),
        lit(models.version_name).alias("model_version"),
        now.alias("created_at"),
    )


def append_forecast(forecasts: DataFrame, table: OutputTable) -> DataFrame:
    """Append forecast rows to the table with new IDs and return the appended rows.

    Rows already written with the same model version and creation time are skipped, so reruns are idempotent.
    """
    join_keys = [
        "forecast_date",
        "forecast_hour",
        "store_id",
        "category",
        "model_version",
        "created_at",
    ]
    existing = table.settled()
    new_forecasts = forecasts.join(
        existing.select(*join_keys).distinct(), join_keys, "anti"
    )
    return table.append_next(with_new_ids(new_forecasts, "forecast_id", existing))


def _round_to_units(quantity: Column) -> Column:
    return F.round(quantity).cast("int")
