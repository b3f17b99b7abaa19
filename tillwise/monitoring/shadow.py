"""Shadow testing: mirror a sample of requests to a candidate model and compare it with the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillwise.functions.arithmetic import is_constant
from tillwise.ml.model_store import ModelBundle
from tillwise.ml.scoring import answer, validate_requests
from tillwise.operators.sampling import is_sampled
from tillwise.service.predictions import ENDPOINT
from tillwise.session import checkpoint
from tillwise.sources import folders
from tillwise.sources.schemas import PREDICTION
from tillwise.sources.text_files import read_json, replace_json

MIN_PAIRS = 50
ROUTED_PERCENT = 10.0


def route_requests(requests: DataFrame, percent: float = ROUTED_PERCENT) -> DataFrame:
    """Flag about ``percent`` percent of prediction requests for the shadow model by hashing the request ID."""
    use_shadow = is_sampled("request_id", percent / 100)
    return requests.filter(col("endpoint") == ENDPOINT).select(
        "request_id", use_shadow.alias("use_shadow")
    )


def run_shadow_test(
    requests: DataFrame,
    products: DataFrame,
    live_bundle: ModelBundle,
    candidate_bundle: ModelBundle,
    output: str,
    percent: float = ROUTED_PERCENT,
) -> DataFrame:
    """Score all valid requests with the live models, and shadow-routed requests with the candidate as well.

    Returns the log written to ``<output>/answers``, readable with ``read_prediction_log``. It holds each request's
    timestamp, inputs, and ``primary`` and ``shadow`` predictions. Each run writes a new log version, which keeps
    runs isolated.
    """
    inputs = checkpoint(
        validate_requests(requests, products, output).join(
            route_requests(requests, percent), "request_id"
        )
    )

    def score_requests(
        df: DataFrame, bundle: ModelBundle, output_col: str
    ) -> DataFrame:
        prediction = struct("predicted_revenue", "predicted_quantity").cast(PREDICTION)
        return answer(df, bundle).select("request_id", prediction.alias(output_col))

    input_struct = struct(*inputs.drop("request_id", "use_shadow").columns)
    log = (
        inputs.select("request_id", "use_shadow", input_struct.alias("inputs"))
        .join(requests.select("request_id", "received_at"), "request_id")
        .join(score_requests(inputs, live_bundle, "primary"), "request_id")
        .join(
            score_requests(inputs.filter("use_shadow"), candidate_bundle, "shadow"),
            "request_id",
            "left",
        )
    )
    return replace_json(log, f"{output}/answers")


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines log of ``primary`` and ``shadow`` predictions."""
    records = read_json(
        spark,
        folders.current_version_path(spark, path),
        f"primary {PREDICTION}, shadow {PREDICTION}",
    )
    return records.toDF("primary_pred", "shadow_pred")


def evaluate_shadow(predictions: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Compare shadow and primary revenue predictions and return one row of metrics with a promotion decision."""
    primary = col("primary_pred.revenue")
    shadow = col("shadow_pred.revenue")
    pearson = try_divide(
        covar_pop(primary, shadow), stddev_pop(primary) * stddev_pop(shadow)
    )
    metric_exprs = {
        "primary_mean": avg(primary),
        "shadow_mean": avg(shadow),
        "primary_std": stddev_pop(primary),
        "shadow_std": stddev_pop(shadow),
        "mean_abs_diff": avg(F.abs(primary - shadow)),
        "max_abs_diff": F.max(F.abs(primary - shadow)),
        "correlation": when(is_constant(primary) | is_constant(shadow), 1.0).otherwise(
            pearson
        ),
    }
    metrics_df = predictions.filter(primary.isNotNull() & shadow.isNotNull()).agg(
        count("*").alias("total_predictions"),
        *(
            when(count("*") >= min_pairs, expr).alias(name)
            for name, expr in metric_exprs.items()
        ),
    )
    correlation = col("correlation")
    mean_abs_diff = col("mean_abs_diff")
    primary_mean = col("primary_mean")
    return metrics_df.withColumn(
        "decision",
        when(col("total_predictions") < min_pairs, "INSUFFICIENT_DATA")
        .when(
            (correlation > 0.95) & (mean_abs_diff < 0.1 * primary_mean),
            "PROMOTE_SHADOW",
        )
        .when(
            (correlation < 0.7) | (mean_abs_diff > 0.3 * primary_mean), "REJECT_SHADOW"
        )
        .otherwise("EXTEND_TESTING"),
    )
