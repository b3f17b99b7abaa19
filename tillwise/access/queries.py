"""Access report queries. Each reads its input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.access import grants, row_security
from tillwise.gold.customers import build_customer_summary, aggregate_customer_totals
from tillwise.session import checkpoint
from tillwise.sources.tables import Tables


def access_rights_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return access grant counts and rates, overall and by role, department, resource and region."""
    return grants.compute_grant_metrics(Tables(spark, folder).grants)


def access_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly grant counts by status, with growth arrows and colours."""
    return grants.compute_status_trend(
        grants.aggregate_monthly_grants(Tables(spark, folder).grants)
    )


def denied_access_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's denied request count and latest denial time, to detect probing or missing grants."""
    return grants.summarise_denied_attempts(Tables(spark, folder).requests)


def rls_region_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the data each user can access by role and region, to audit row-level security."""
    tables = Tables(spark, folder)
    return row_security.summarise_region_visibility(
        tables.grants, tables.transactions, tables.stores
    )


def rls_store_list_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the data each user can access by store allowlist, to audit row-level security."""
    tables = Tables(spark, folder)
    return row_security.summarise_store_list_visibility(
        tables.grants, tables.transactions
    )


def visible_sales(
    spark: SparkSession, folder: str, user_email: str, by_store_list: bool = False
) -> DataFrame:
    """Return the transactions a user can access, either by role and region or by store allowlist."""
    tables = Tables(spark, folder)
    if by_store_list:
        return row_security.filter_facts_by_user_stores(
            tables.transactions, tables.grants, user_email
        )
    return row_security.filter_facts_by_user_regions(
        tables.transactions, tables.stores, tables.grants, user_email
    )


def rls_customer_visibility(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the customers visible to each user: count, total spend and the top 20 by spend."""
    tables = Tables(spark, folder)
    customers = checkpoint(
        aggregate_customer_totals(tables.transactions, tables.stores)
    )
    return row_security.summarise_customer_visibility(tables.grants, customers)


def visible_customers(spark: SparkSession, folder: str, user_email: str) -> DataFrame:
    """Return the customer summary rows a user can access by role and region."""
    tables = Tables(spark, folder)
    customers = build_customer_summary(tables.transactions, tables.stores)
    return row_security.filter_facts_by_user_regions(
        customers, tables.stores, tables.grants, user_email
    )


def rls_role_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals per store for each region's static role."""
    tables = Tables(spark, folder)
    return row_security.compute_role_totals(tables.transactions, tables.stores)


def rls_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, role and regions of every user with an active grant."""
    return row_security.build_user_profiles(Tables(spark, folder).grants)
