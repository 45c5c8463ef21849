"""User account jobs. When given a store, they exclude the accounts that were purged from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import accounts, statistics
from reelwright.operators.keyed import union_all
from reelwright.operators.skew import materialize_with_size
from reelwright.plans.campaign_marts import CONTACTS_COUNTED
from reelwright.plans.community import CALL_TABLES
from reelwright.plans.viewing_marts import REFRESHED_AT_KEY
from reelwright.session import map_in_parallel
from reelwright.sources.kept_tables import current_table, kept_table
from reelwright.sources.purges import build_purge_writes
from reelwright.sources.store import Store

# Tables in which each row belongs to a user.
USER_TABLES = ["user_events", "dispatch_history", "outbox_messages", "community_calls"]
LOGIN_HISTORY = "login_history"


def user_permissions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List every user's roles and whether they have full access."""
    return accounts.permissions(
        current_table(Store(spark, target_dir), source_dir, "accounts")
    )


def login_history_pages(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Write the sign-in history partitioned by year, and paginate it per user, newest first."""
    store = Store(spark, target_dir)
    sign_ins = accounts.explode_sign_ins(current_table(store, source_dir, "accounts"))
    return accounts.paginate_sign_ins(
        store.save(LOGIN_HISTORY, sign_ins, "login_year"), page_size
    )


def shared_login_groups(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    gateway_users: int = 20,
) -> DataFrame:
    """Group the accounts that sign in from the same addresses, to find households and shared access."""
    users = current_table(Store(spark, target_dir), source_dir, "accounts")
    return accounts.shared_address_groups(users, gateway_users)


def demo_account_purge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Purge demo users from the accounts and per-user tables, and report how many rows were removed.

    They are also deleted from every other table in the store, along with the votes on their reviews,
    and later loads do not restore them. Warehouse aggregates are updated at the next refresh.
    """
    store = Store(spark, target_dir)
    accounts_table, *_ = tables = map_in_parallel(
        spark, partial(kept_table, store, source_dir), ["accounts", *USER_TABLES]
    )

    def count_rows() -> DataFrame:
        return statistics.row_counts({table.name: table.read() for table in tables})

    counts_before = count_rows().withColumnRenamed("row_count", "rows_before")
    demo_users = materialize_with_size(
        accounts_table.read().filter("is_demo").select("user_id")
    ).join_side
    call_table_writes = [
        write for table in CALL_TABLES for write in table.forget(store, demo_users)
    ]
    other_tables = store.tables() - {write.table for write in call_table_writes}
    reset_marks = dict.fromkeys([REFRESHED_AT_KEY, CONTACTS_COUNTED])
    store.commit(
        *call_table_writes,
        *build_purge_writes(store, other_tables, demo_users),
        marks=reset_marks,
    )
    return counts_before.join(count_rows(), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_before - row_count AS rows_removed",
        "row_count AS rows_after",
    )


def random_id_sample(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible uniform sample of user ids and of film ids for spot checks."""
    store = Store(spark, target_dir)
    return union_all(
        statistics.sample_ids(
            current_table(store, source_dir, table), f"{kind}_id", size, seed
        ).selectExpr(f"'{kind}' AS kind", "*")
        for kind, table in {"user": "accounts", "film": "films"}.items()
    )
