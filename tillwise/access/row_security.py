"""Row-level security for the retail chain's two access models: role and region, and store allowlists.

Only active grants give access. A user's access is the union of their grants, and unknown users have none.
Filters use semi joins, so overlapping grants never duplicate rows. The all-user summaries use totals
pre-aggregated by region or store to avoid joining users to individual transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    nullif,
    row_number,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from tillwise.access.grants import ACTIVE
from tillwise.functions.arithmetic import round_to_cents, is_constant, coalesce_zero
from tillwise.operators.joins import look_up
from tillwise.session import checkpoint

ADMIN_ROLE = "Admin"
ACCESS_ADMIN_ROLE = "AccessRightAdmin"

TOP_CUSTOMERS = 20

_REGION_LIST_SQL = "listagg(DISTINCT region, ', ') WITHIN GROUP (ORDER BY region)"


def filter_facts_by_region(
    facts: DataFrame, stores: DataFrame, region: str
) -> DataFrame:
    """Return the rows visible to a region's static role. ``facts`` needs a ``store_id`` or ``region`` column."""
    return _filter_to_regions(facts, stores, stores.filter(col("region") == region))


def filter_facts_by_user_regions(
    facts: DataFrame, stores: DataFrame, grants: DataFrame, user_email: str
) -> DataFrame:
    """Return the rows the user can access by role and region. ``facts`` needs a ``store_id`` or ``region`` column."""
    scopes = _resolve_grant_scopes(_get_user_grants(grants, user_email))
    if not scopes.filter("sees_all_sales").isEmpty():
        return facts
    return _filter_to_regions(facts, stores, scopes)


def filter_grants_by_user_regions(grants: DataFrame, user_email: str) -> DataFrame:
    """Return the grants the user can view by role and region, regardless of grantee or status."""
    scopes = _resolve_grant_scopes(_get_user_grants(grants, user_email))
    return (
        _semi_join(grants, scopes, "region")
        if scopes.filter("sees_all_grants").isEmpty()
        else grants
    )


def filter_facts_by_user_stores(
    facts: DataFrame, grants: DataFrame, user_email: str
) -> DataFrame:
    """Return the rows whose ``store_id`` is in the user's store allowlists."""
    return _semi_join(
        facts, _explode_store_lists(_get_user_grants(grants, user_email)), "store_id"
    )


def summarise_region_visibility(
    grants: DataFrame, transactions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Summarise the transactions, revenue and grants each user can access by role and region."""
    sales = (
        _aggregate_store_totals(transactions)
        .join(stores, "store_id", "left")
        .select("region", "orders", "revenue")
    )
    totals = (
        sales.unionByName(
            grants.select("region", lit(1).alias("grants")), allowMissingColumns=True
        )
        .groupBy("region")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "revenue", "grants")))
    )
    grand_totals = totals.select(
        struct(*(F.sum(name).alias(name) for name in totals.columns[1:]))
    ).scalar()

    def get_visible_total(metric_col: str, full_access_col: str) -> Column:
        return coalesce_zero(
            when(col(full_access_col), grand_totals[metric_col]).otherwise(
                col(metric_col)
            )
        )

    flags = [
        bool_or(name).alias(name) for name in ("sees_all_sales", "sees_all_grants")
    ]
    return (
        _resolve_grant_scopes(grants)
        .groupBy("user_email", "region")
        .agg(*flags)
        .transform(look_up, totals, ["region"])
        .groupBy("user_email")
        .agg(
            expr(_REGION_LIST_SQL).alias("regions"),
            *flags,
            *(F.sum(n).alias(n) for n in totals.columns[1:]),
        )
        .select(
            "user_email",
            "regions",
            get_visible_total("orders", "sees_all_sales").alias("visible_transactions"),
            get_visible_total("revenue", "sees_all_sales").alias("visible_revenue"),
            get_visible_total("grants", "sees_all_grants").alias("visible_grants"),
        )
    )


def summarise_customer_visibility(
    grants: DataFrame, customers: DataFrame, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return totals and the ``top_n`` spenders among the customers each user can access by role and region.

    A user's top customers are a subset of their regions' top customers, so only those are joined to users.
    """
    sort_key = struct((-col("total_spent")).alias("place"), "customer_id")
    rank_order = [desc("total_spent"), "customer_id"]
    top_customers = (
        customers.withColumn(
            "rank", row_number().over(Window.partitionBy("region").orderBy(*rank_order))
        )
        .filter(col("rank") <= top_n)
        .select("region", array(sort_key).alias("leaders"))
    )
    totals = customers.groupBy("region").agg(
        count("*").alias("visible_customers"),
        F.sum("total_spent").alias("visible_spent"),
        F.sum("total_orders").alias("visible_orders"),
    )
    summary_agg = struct(
        *(coalesce_zero(F.sum(name)).alias(name) for name in totals.columns[1:]),
        F.slice(sort_array(flatten(collect_list("leaders"))), 1, top_n).alias(
            "leaders"
        ),
    ).alias("seen")
    regions = (
        totals.unionByName(top_customers, allowMissingColumns=True)
        .groupBy("region")
        .agg(summary_agg)
    )
    regions = checkpoint(regions.select("region", "seen.*"))
    has_full_access = bool_or("sees_all_sales").alias("sees_all_sales")
    top_ids = col("seen.leaders.customer_id")
    return (
        look_up(
            _resolve_grant_scopes(grants)
            .groupBy("user_email", "region")
            .agg(has_full_access),
            regions,
            ["region"],
        )
        .groupBy("user_email")
        .agg(has_full_access, summary_agg)
        .withColumn(
            "seen",
            when(col("sees_all_sales"), regions.select(summary_agg).scalar()).otherwise(
                col("seen")
            ),
        )
        .select(
            "user_email",
            "seen.*",
            when(size(top_ids) > 0, array_join(top_ids, ", ")).alias(
                "top_customer_ids"
            ),
        )
        .drop("leaders")
    )


def summarise_store_list_visibility(
    grants: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each user's allowed store count and the sales totals of those stores."""
    return (
        _explode_store_lists(grants)
        .transform(look_up, _aggregate_store_totals(transactions), ["store_id"])
        .groupBy("user_email")
        .agg(
            count("store_id").alias("allowed_stores"),
            coalesce_zero(F.sum("orders")).alias("visible_transactions"),
            coalesce_zero(F.sum("revenue")).alias("visible_revenue"),
        )
    )


def compute_role_totals(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute control totals by region and store, which each region's static role must match exactly."""
    store_totals = transactions.groupBy("store_id").agg(
        count("*").alias("tx_count"),
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        count_distinct("product_id").alias("unique_products"),
    )
    return (
        stores.select("region", "store_id")
        .join(store_totals, "store_id")
        .select("region", *store_totals.columns)
    )


def build_user_profiles(grants: DataFrame) -> DataFrame:
    """Derive the name, role and regions for each user's report header from their active grants.

    The name or role falls back to a placeholder unless it is the same across all of those grants.
    """

    def get_unique_or_default(col_name: str, default: str) -> Column:
        return (
            when(is_constant(col_name), F.min(col_name))
            .otherwise(default)
            .alias(col_name)
        )

    return (
        grants.filter(col("status") == ACTIVE)
        .groupBy(lower("user_email").alias("user_email"))
        .agg(
            get_unique_or_default("display_name", "Unknown"),
            get_unique_or_default("user_role", "N/A"),
            expr(_REGION_LIST_SQL).alias("regions"),
        )
    )


def _get_user_grants(grants: DataFrame, user_email: str) -> DataFrame:
    return grants.filter(lower("user_email") == lower(lit(user_email)))


def _resolve_grant_scopes(grants: DataFrame) -> DataFrame:
    """Resolve each grant's access scope. Grants that give no access are kept so their users are still listed."""
    is_active = col("status").eqNullSafe(ACTIVE)
    role = col("user_role")
    is_admin = role.isin(ADMIN_ROLE, ACCESS_ADMIN_ROLE)
    return grants.select(
        lower("user_email").alias("user_email"),
        when(is_active & ~is_admin, col("region")).alias("region"),
        (is_active & (role == ADMIN_ROLE)).alias("sees_all_sales"),
        (is_active & is_admin).alias("sees_all_grants"),
    )


def _explode_store_lists(grants: DataFrame) -> DataFrame:
    """Return distinct (user, store) pairs. Inactive grants and empty entries produce a null ``store_id``."""
    store_ids = split(when(col("status") == ACTIVE, col("allowed_store_ids")), ",")
    return (
        grants.select(
            lower("user_email").alias("user_email"),
            explode_outer(store_ids).alias("entry"),
        )
        .select("user_email", nullif(trim("entry"), lit("")).alias("store_id"))
        .distinct()
    )


def _aggregate_store_totals(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("store_id").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )


def _filter_to_regions(
    facts: DataFrame, stores: DataFrame, regions: DataFrame
) -> DataFrame:
    if "store_id" in facts.columns:
        return _semi_join(facts, _semi_join(stores, regions, "region"), "store_id")
    return _semi_join(facts, regions, "region")


def _semi_join(df: DataFrame, allowed_df: DataFrame, join_key: str) -> DataFrame:
    return look_up(df, allowed_df.select(join_key).distinct(), [join_key], "semi")
