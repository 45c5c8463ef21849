"""Permanently delete users from a store. Digests of their IDs are retained so later loads can exclude them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex

from reelwright.sources.store import Store, Write, replace

PURGED_USERS_TABLE = "purged_users"
# Columns that identify the user a row belongs to. Topic records are keyed by user ID.
OWNER_COLUMNS = ("user_id", "record_key")


def user_digest(column: str = "user_id") -> Column:
    """Return the SHA-256 digest of a user ID, for use where the raw ID must not be stored."""
    return unhex(sha2(column, 256)).alias("user_digest")


def exclude_purged_users(store: Store, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to purged users from a batch or streaming DataFrame."""
    owner_col = _find_owner_column(df)
    if not (owner_col and store.has(PURGED_USERS_TABLE)):
        return df
    return df.join(
        store.read(PURGED_USERS_TABLE),
        user_digest(owner_col) == col("user_digest"),
        "left_anti",
    )


def build_purge_writes(
    store: Store, tables: Iterable[str], user_ids_df: DataFrame
) -> list[Write]:
    """Build writes that delete the given users from tables with an owner column and record them as purged."""
    digests_df = user_ids_df.select(user_digest())
    writes = [
        replace(
            PURGED_USERS_TABLE,
            (
                digests_df.union(store.read(PURGED_USERS_TABLE)).distinct()
                if store.has(PURGED_USERS_TABLE)
                else digests_df
            ),
        )
    ]
    for name in tables:
        if owner_col := _find_owner_column(store.read(name, ())):
            retained_df = store.read(name).join(
                user_ids_df.toDF("gone"), col(owner_col) == col("gone"), "left_anti"
            )
            writes.append(replace(name, retained_df, store.partition_column(name)))
    return writes


def _find_owner_column(df: DataFrame) -> str | None:
    return next((name for name in OWNER_COLUMNS if name in df.columns), None)
