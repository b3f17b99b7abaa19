"""Retrain the demand models and promote them only if both match or outperform a linear baseline."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillwise.ml import demand
from tillwise.ml.features import TARGETS
from tillwise.ml.learners import Boosting, Ridge
from tillwise.session import run_concurrently
from tillwise.sources.outputs import OutputTable, create_literal_df
from tillwise.sources.text_files import JSON_WRITE_OPTIONS, replace_json

RETRAINING_BOOSTING = Boosting(trees=300)
MAX_HISTORY_RUNS = 50

_HISTORY_SCHEMA = """
    run_time timestamp, decision string, model_version string, revenue_r2 double, quantity_r2 double,
    revenue_mae double
"""
_COMPARISON_SCHEMA = """
    target string, train_rows bigint, test_rows bigint, old_mae double, old_rmse double, old_r2 double,
    new_mae double, new_rmse double, new_r2 double
"""


def get_history_table(spark: SparkSession, output: str) -> OutputTable:
    """Return the table of recent retraining runs stored under ``output``."""
    return OutputTable(
        spark, f"{output}/history", _HISTORY_SCHEMA, {}, "json", JSON_WRITE_OPTIONS
    )


def retrain_and_promote(
    transactions: DataFrame,
    model_dir: str,
    output: str,
    boosting: Boosting = RETRAINING_BOOSTING,
) -> DataFrame:
    """Train candidate and baseline models, compare them on the same held-out rows, and return the report.

    The report is also written to ``<output>/comparison``. Promoted models are saved as the next version in
    ``model_dir``; otherwise that directory is unchanged.
    """
    spark = transactions.sparkSession
    data = demand.DemandData.of(transactions)
    candidate, (_, baseline) = run_concurrently(
        spark,
        [
            partial(demand.train, data, boosting),
            partial(demand.fit_and_measure, data, Ridge()),
        ],
    )
    metrics = candidate.metadata["metrics"]
    promoted = all(
        metrics[target]["r2"] is not None
        and metrics[target]["r2"] >= baseline[target]["r2"]
        for target in TARGETS
    )
    decision = "PROMOTE" if promoted else "REJECT"
    report_df = replace_json(
        _compare_models(data, baseline, metrics).withColumn("decision", lit(decision)),
        f"{output}/comparison",
    )
    version = candidate.save(model_dir).version_name if promoted else None
    scores = (
        metrics["revenue"]["r2"],
        metrics["quantity"]["r2"],
        metrics["revenue"]["mae"],
    )
    run = (datetime.now(timezone.utc), decision, version, *scores)
    record_run(
        get_history_table(spark, output),
        create_literal_df(spark, _HISTORY_SCHEMA, [run]),
    )
    return report_df


def record_run(
    history: OutputTable, run_df: DataFrame, keep: int = MAX_HISTORY_RUNS
) -> None:
    """Append a run to the history, retaining only the latest ``keep`` runs."""
    history.replace(
        history.read().unionByName(run_df).orderBy(desc("run_time")).limit(keep)
    )


def _compare_models(
    data: demand.DemandData, baseline: dict[str, dict], candidate: dict[str, dict]
) -> DataFrame:
    test_count = data.held_out.count()
    rows = [
        (
            target,
            data.row_count - test_count,
            test_count,
            *baseline[target].values(),
            *candidate[target].values(),
        )
        for target in TARGETS
    ]
    return create_literal_df(
        data.rows.sparkSession, _COMPARISON_SCHEMA, rows
    ).withColumns(
        {
            "r2_delta": col("new_r2") - col("old_r2"),
            "mae_delta": col("old_mae") - col("new_mae"),
        }
    )
