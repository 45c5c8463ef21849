"""Account permissions, sign-in history and grouping by shared IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from reelwright.functions.common import page_number
from reelwright.operators.graphs import connected_components
from reelwright.operators.ordering import row_number_in_groups
from reelwright.operators.skew import skew_shuffle_join

ADMIN_ROLE = "admin"


def permissions(accounts: DataFrame) -> DataFrame:
    """Return each user's distinct roles and whether they have full access as a superuser or admin."""
    roles_expr = (
        "sort_array(array_distinct(array_compact(coalesce(role_names, array()))))"
    )
    full_access_expr = (
        f"(is_superuser OR array_contains(role_names, '{ADMIN_ROLE}')) IS TRUE"
    )
    return accounts.selectExpr(
        "user_id",
        f"{roles_expr} AS role_list",
        f"{full_access_expr} AS has_full_access",
    )


def explode_sign_ins(accounts: DataFrame) -> DataFrame:
    """Explode the nested sign-ins into one row each, adding the array ``position`` and the sign-in year."""
    exploded = accounts.selectExpr(
        "user_id", "posexplode(logins) AS (position, sign_in)"
    ).filter("sign_in IS NOT NULL")
    return exploded.selectExpr(
        "user_id", "position", "sign_in.*", "year(sign_in.created_at) AS login_year"
    )


def paginate_sign_ins(sign_ins: DataFrame, page_size: int = 20) -> DataFrame:
    """Paginate each user's sign-ins, newest first."""
    sort_order = [desc_nulls_last("created_at"), asc_nulls_last("login_id"), "position"]
    return row_number_in_groups(sign_ins, ["user_id"], {"place": sort_order}).select(
        "user_id",
        "place",
        page_number("place", page_size).alias("page_no"),
        "login_id",
        "ip_address",
        "user_agent",
        "created_at",
        "login_year",
    )


def shared_address_groups(accounts: DataFrame, gateway_users: int = 20) -> DataFrame:
    """Group accounts that share sign-in IP addresses, directly or transitively.

    Addresses with more than ``gateway_users`` accounts are treated as gateways and ignored. For any
    other address, each account gets an edge to the smallest user id, which is enough to connect them all.
    """
    addresses = accounts.selectExpr(
        "user_id", "explode(array_distinct(logins.ip_address)) AS address"
    )
    valid_addresses = addresses.filter("address != ''")
    address_stats = valid_addresses.groupBy("address").agg(
        count("*").alias("users"), F.min("user_id").alias("neighbour")
    )
    edges = skew_shuffle_join(
        valid_addresses,
        address_stats.filter(col("users").between(2, gateway_users)),
        "address",
    )
    components = connected_components(edges.selectExpr("user_id AS node", "neighbour"))
    component_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    members = skew_shuffle_join(components, component_sizes, "root").unionByName(
        component_sizes.withColumn("node", col("root"))
    )
    return accounts.join(
        members.withColumnRenamed("node", "user_id").hint("merge"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(root, user_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
