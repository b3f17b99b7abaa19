"""Access grant and audit trail metrics. Email addresses are compared case-insensitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    month,
    trunc,
    try_divide,
    year,
)

from tillwise.functions import display
from tillwise.functions.arithmetic import coalesce_zero, relative_change, sum_if

ACTIVE = "Active"
PENDING = "Pending"
REVOKED = "Revoked"
DIMENSIONS = ("user_role", "department", "resource_name", "region")


def compute_grant_metrics(grants: DataFrame) -> DataFrame:
    """Compute grant counts and rates, overall and by role, department, resource and region."""
    grant_counts = grants.groupBy(*DIMENSIONS, "status").agg(count("*").alias("grants"))
    total = coalesce_zero(F.sum("grants"))
    active, pending, revoked = (
        sum_if(col("status") == status, "grants")
        for status in (ACTIVE, PENDING, REVOKED)
    )
    metrics = [
        total.alias("all_grants"),
        active.alias("active_grants"),
        pending.alias("pending_grants"),
        revoked.alias("revoked_grants"),
        coalesce_zero(try_divide(active, total)).alias("active_rate"),
        coalesce_zero(try_divide(revoked, total)).alias("revoked_rate"),
        count_distinct("department").alias("department_count"),
        count_distinct("resource_name").alias("resource_count"),
    ]
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no grants.
    overall = grant_counts.agg(
        lit("all").alias("dimension"),
        lit(None).cast("string").alias("member"),
        *metrics,
    )
    unpivoted = grant_counts.unpivot(
        grant_counts.columns, list(DIMENSIONS), "dimension", "member"
    )
    return overall.unionByName(unpivoted.groupBy("dimension", "member").agg(*metrics))


def aggregate_monthly_grants(grants: DataFrame) -> DataFrame:
    """Count users and grants by grant month, role, department and status, with month-over-month growth."""
    group_cols = ["user_role", "department", "status"]
    monthly_totals = (
        grants.filter(col("granted_date").isNotNull())
        .groupBy(trunc("granted_date", "month").alias("month_date"), *group_cols)
        .agg(
            count_distinct(lower("user_email")).alias("user_count"),
            count("*").alias("new_grants"),
            count_if(col("status") == REVOKED).alias("revoked_count"),
        )
    )
    return monthly_totals.withColumns(_monthly_growth(group_cols))


def compute_status_trend(monthly_grants: DataFrame) -> DataFrame:
    """Aggregate grants by month and status, adding arrows and colours for the access page's trend cards."""
    monthly_totals = monthly_grants.groupBy("month_date", "status").agg(
        *(
            F.sum(name).alias(name)
            for name in ("user_count", "new_grants", "revoked_count")
        )
    )
    return monthly_totals.withColumns(_monthly_growth(["status"])).withColumns(
        {
            "growth_text": display.format_trend(
                coalesce_zero("monthly_growth_rate"), flat_within=0
            ),
            "status_colour": display.status_colour(col("status")),
        }
    )


def summarise_denied_attempts(requests: DataFrame) -> DataFrame:
    """Return each user's denied request count and latest denial time. Anonymous requests are grouped into one row."""
    return (
        requests.filter(col("outcome") == "DENIED")
        .groupBy(lower("user_email").alias("user_email"))
        .agg(
            count("*").alias("denied_count"), F.max("received_at").alias("last_attempt")
        )
    )


def _monthly_growth(partition_cols: Sequence[str]) -> dict[str, Column]:
    """Build month-over-month growth columns for ``user_count``, treating a missing previous calendar month as 0."""
    month_index = year("month_date") * 12 + month("month_date")
    previous_month_window = (
        Window.partitionBy(*partition_cols).orderBy(month_index).rangeBetween(-1, -1)
    )
    current = col("user_count")
    previous = coalesce_zero(F.sum("user_count").over(previous_month_window))
    return {
        "monthly_growth": current - previous,
        "monthly_growth_rate": relative_change(current, previous),
    }
