"""The nightly pipeline: load staged sales, rebuild the training table, train the models, purge old forecasts."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwise.functions.arithmetic import coalesce_zero
from tillwise.ml import demand
from tillwise.ml.features import TRAINING_PERIOD
from tillwise.ml.learners import Boosting
from tillwise.operators.recency import resolve_as_of
from tillwise.plans.facts import get_fact_table
from tillwise.plans.maintenance import purge_forecasts
from tillwise.plans.summary_tables import rebuild_training_table
from tillwise.sources import schemas
from tillwise.sources.outputs import OutputTable, create_literal_df
from tillwise.sources.tables import Tables
from tillwise.sources.text_files import JSON_READ_OPTIONS
from tillwise.streaming.runs import StreamRun

logger = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "run_id string, step_no int, step_name string, row_count bigint"


def run_nightly(
    transactions: DataFrame,
    forecasts: DataFrame,
    staging: str,
    warehouse: str,
    run_id: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run the four steps in order and return the row count for each.

    Tables are stored under ``warehouse``, which other jobs can use as their input folder. The first run
    initializes them from ``transactions`` and ``forecasts``. A failed step stops the run, and rerunning
    with the same ``run_id`` resumes from that step.
    """
    pipeline = _NightlyPipeline(
        transactions.sparkSession, staging, warehouse, run_id, boosting
    )
    pipeline.facts.start_as_copy_of(transactions)
    pipeline.forecasts.start_as_copy_of(forecasts)
    steps = [
        pipeline.copy_staging,
        pipeline.prepare_training_data,
        pipeline.train_model,
        pipeline.purge_forecasts,
    ]
    for step_no, step in enumerate(steps, start=1):
        entry_id = f"{run_id}-{step_no}"
        if not pipeline.journal.finish(entry_id):
            logger.info("Run %s, step %d: %s", run_id, step_no, step.__name__)
            record = create_literal_df(
                pipeline.spark,
                _JOURNAL_SCHEMA,
                [(run_id, step_no, step.__name__, step())],
            )
            pipeline.journal.append(record, entry_id)
    return pipeline.journal.read().filter(col("run_id") == run_id).drop("run_id")


class _NightlyPipeline:
    """The nightly steps and the warehouse tables they use. Each step returns the number of rows it processed."""

    def __init__(
        self,
        spark: SparkSession,
        staging: str,
        warehouse: str,
        run_id: str,
        boosting: Boosting,
    ) -> None:
        self.spark = spark
        self.staging = staging
        self.warehouse = warehouse
        self.run_id, self.boosting = run_id, boosting
        self.tables = Tables(spark, warehouse)
        self.facts = get_fact_table(spark, warehouse)
        self.forecasts = OutputTable(
            spark, self.tables.path("sales_forecasts"), schemas.SALES_FORECASTS
        )
        self.journal = OutputTable(spark, f"{warehouse}/journal", _JOURNAL_SCHEMA)

    def copy_staging(self) -> int:
        """Append staged files to the fact table. The checkpoint tracks processed files, so none is loaded twice."""
        staged_sales = self.spark.readStream.options(**JSON_READ_OPTIONS).json(
            self.staging, schemas.SALES_TRANSACTIONS
        )
        staging_log = OutputTable(
            self.spark, f"{self.warehouse}/staging_log", "run_id string, copied bigint"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            loaded = self.facts.append(batch, f"staged-{batch_id}")
            staging_log.append(
                loaded.agg(
                    lit(self.run_id).alias("run_id"), count("*").alias("copied")
                ),
                batch_id,
            )

        run = StreamRun(
            staging_log.path, f"{self.warehouse}/staging_checkpoint", drain=True
        )
        run.each_batch(staged_sales, process_batch).awaitTermination()
        return (
            staging_log.read()
            .filter(col("run_id") == self.run_id)
            .select(coalesce_zero(F.sum("copied")))
            .first()[0]
        )

    def prepare_training_data(self) -> int:
        """Rebuild the hourly training table."""
        recent_sales = self.tables.with_recent_sales(TRAINING_PERIOD).transactions
        return rebuild_training_table(
            recent_sales, f"{self.warehouse}/training_table"
        ).rows_prepared

    def train_model(self) -> int:
        """Train both demand models on the full fact table and save them as the next version."""
        data = demand.DemandData.of(self.facts.read())
        demand.train(data, self.boosting).save(f"{self.warehouse}/models")
        return data.row_count

    def purge_forecasts(self) -> int:
        """Delete forecasts dated more than a week before the latest sale."""
        now = resolve_as_of(self.tables.with_recent_sales(timedelta()).transactions)
        return purge_forecasts(
            self.forecasts.read(), now, self.forecasts.path
        ).rows_deleted
