"""Entry points that run the web service jobs on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.service import ingest, predictions
from tillwise.sources.tables import Tables
from tillwise.streaming.runs import StreamRun


def api_ingest_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Ingest the sales events posted to the service and return each event's validation result."""
    run = run or StreamRun.once(spark, "api-ingest")
    ingest.start_ingest(
        run.source(Tables(spark, folder), "api_requests"), run
    ).awaitTermination()
    return ingest.IngestOutput(spark, run.output).verdicts.read()


def predict_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity flag and validation errors for each prediction request."""
    return predictions.check_requests(Tables(spark, folder).requests).select(
        "request_id", "is_valid", "errors"
    )
