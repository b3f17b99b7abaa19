"""Data quality checks for a newly loaded week of data."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from tillwise.functions.arithmetic import (
    round_to_cents,
    coalesce_zero,
    relative_change,
    sum_if,
)
from tillwise.reports.regions import TRADING_DAY_REVENUE_THRESHOLD
from tillwise.sources.tables import Tables
from tillwise.sources.text_files import replace_json

logger = logging.getLogger(__name__)

# Inclusive (min, max) bounds for each check.
LIMITS = {
    "row_count": (50_001, math.inf),
    "day_count": (7, 7),
    "avg_order_value": (10, 60),
    "dod_growth_pct": (-30, 30),
    "orphan_stores": (0, 0),
    "orphan_products": (0, 0),
    "region_count": (3, math.inf),
    "products_rows": (1, math.inf),
    "stores_rows": (1, math.inf),
    "forecasts_rows": (1, math.inf),
    "alerts_rows": (1, math.inf),
}

# For tables of any age and size: fail only on an implausible average order value or orphaned rows.
LENIENT_LIMITS = {
    "avg_order_value": (5, 1000),
    "orphan_stores": (0, 0),
    "orphan_products": (0, 0),
}

_COUNTED_TABLES = {
    "products_rows": "products",
    "stores_rows": "stores",
    "forecasts_rows": "sales_forecasts",
    "alerts_rows": "sales_alerts",
}


class AuditFailedError(RuntimeError):
    """Raised when required data quality checks fail."""


class Audit(NamedTuple):
    """Audit results, with one row per check and the names of the failed checks."""

    checks: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed


def run_audit(
    tables: Tables, output: str, limits: Mapping[str, tuple[float, float]] = LIMITS
) -> Audit:
    """Run all checks and write the report. A check on a missing table has a null value and fails."""
    null_metrics = _aggregate_check_values(
        tables.spark.range(1), **dict.fromkeys(limits, F.max(lit(None)))
    )
    name = col("check_name")
    value = col("check_value")
    within_limits = [
        when(name == check, value.between(*bounds)) for check, bounds in limits.items()
    ]
    checks = (
        reduce(DataFrame.union, _collect_metrics(tables), null_metrics)
        .filter(name.isin(*limits))
        .groupBy(name)
        .agg(F.max(value).alias("check_value"))
        .withColumn("passed", coalesce(*within_limits, lit(False)))
    )
    report = replace_json(checks, output)
    failed = sorted(row.check_name for row in report.filter(~col("passed")).collect())
    logger.info("Audit %s", f"FAILED: {', '.join(failed)}" if failed else "PASSED")
    return Audit(report, failed)


def _collect_metrics(tables: Tables) -> Iterator[DataFrame]:
    """Yield metrics for the tables that exist. The three transaction scans read disjoint columns."""
    dfs_by_name = {
        name: tables.find(name)
        for name in ("sales_transactions", *_COUNTED_TABLES.values())
    }
    for check, table in _COUNTED_TABLES.items():
        if dfs_by_name[table] is not None:
            yield _aggregate_check_values(dfs_by_name[table], **{check: count("*")})

    transactions = dfs_by_name["sales_transactions"]
    stores = dfs_by_name["stores"]
    products = dfs_by_name["products"]
    if transactions is None:
        return
    yield _compute_volume_metrics(transactions)
    if stores is not None:
        yield _aggregate_check_values(
            transactions.groupBy("store_id").count().join(stores, "store_id", "left"),
            orphan_stores=sum_if(col("region").isNull(), "count"),
            region_count=count_distinct("region"),
        )
    if products is not None:
        orphan_counts = (
            transactions.groupBy("product_id")
            .count()
            .join(products, "product_id", "anti")
        )
        yield _aggregate_check_values(
            orphan_counts, orphan_products=coalesce_zero(F.sum("count"))
        )


def _compute_volume_metrics(transactions: DataFrame) -> DataFrame:
    daily_totals = transactions.groupBy(to_date("event_time").alias("day")).agg(
        count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        round_to_cents(F.sum("revenue")).alias("takings"),
    )
    trading_day = when(
        col("takings") > TRADING_DAY_REVENUE_THRESHOLD, struct("day", "takings")
    )
    revenue_by_day_desc = sort_array(collect_list(trading_day), asc=False)["takings"]
    return _aggregate_check_values(
        daily_totals,
        row_count=coalesce_zero(F.sum("orders")),
        day_count=count("*"),
        avg_order_value=F.sum("revenue") / F.sum("orders"),
        dod_growth_pct=relative_change(
            get(revenue_by_day_desc, 0), get(revenue_by_day_desc, 1)
        )
        * 100,
    )


def _aggregate_check_values(df: DataFrame, **aggregates: Column) -> DataFrame:
    metrics_df = df.agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )
    return metrics_df.unpivot([], list(aggregates), "check_name", "check_value")
