"""Stored copies of the source tables that jobs modify. Each copy combines job writes with source changes.

This is how jobs that share a store exchange data: loaded events reach the marts, a rule's
dispatches reach the conversion mart, and rule runs use the edited version of a rule.

History tables are loaded incrementally, from new source files only. Source row hashes are stored with each
copy for change detection, and only source changes are merged in. All other job writes are preserved, so a sent
message does not revert to pending and a disabled task is not re-enabled. Jobs that write commit the merge;
reports apply the same changes at read time (merge-on-read) and commit nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, isnull, lit, struct, xxhash64
from pyspark.sql.types import DataType

from reelwright.operators.events import ARRIVAL_ORDER, EVENT_KEY
from reelwright.operators.keyed import get_latest_rows, union_all, anti_join
from reelwright.operators.skew import (
    SizedDataFrame,
    skew_join,
    filter_by_key_hashes,
    materialize_with_size,
    find_common_hashes,
)
from reelwright.session import create_small_df, materialize
from reelwright.sources.arrivals import read_new_files
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.store import (
    ConcurrentCommitError,
    Store,
    Write,
    append,
    collect_partition_values,
    replace,
)
from reelwright.sources.tables import read_table, get_table_fingerprint

# Messages that may still change share one partition. The rest are partitioned by run week.
OPEN_MESSAGES_PARTITION = "open"
RUN_WEEK_EXPR = "string(trunc(run_at, 'week'))"
TABLE_LAYOUTS = {
    # Server time is reliable, so new events land in the most recent partitions. Source events
    # have null arrival-order columns, so any loaded event takes precedence over them.
    "user_events": {
        "keys": EVENT_KEY,
        "partition_by": "to_date(server_time)",
        "newest_by": ARRIVAL_ORDER,
        "indexed": True,
        "defers_rewrites": True,
    },
    "dispatch_history": {
        "keys": ["dispatch_id"],
        "partition_by": "trunc(sent_at, 'week')",
    },
    "outbox_messages": {
        "keys": ["message_id"],
        "partition_by": f"if(status IN ('sent', 'dead'), {RUN_WEEK_EXPR}, '{OPEN_MESSAGES_PARTITION}')",
    },
    "worker_log": {"keys": ["log_id"], "partition_by": "trunc(created_at, 'week')"},
    "community_calls": {
        "keys": ["call_id"],
        "partition_by": "trunc(called_at, 'week')",
    },
    "accounts": {"keys": ["user_id"]},
    "alert_rules": {"keys": ["rule_id"]},
    "notify_tasks": {"keys": ["task_id"]},
}
# Source deletes propagate to these tables. The others are history tables, which retain old rows.
MIRRORED_TABLES = {"accounts", "alert_rules", "notify_tasks"}
STORED_EVENT_SCHEMA = f"{SCHEMAS['user_events']}, appended_at TIMESTAMP, partition_no INT, offset_no BIGINT"


@dataclass(frozen=True)
class _SourceChange:
    """Rows that replace the keys in ``scope`` (or are inserted if it is None), and the write that stores their hashes."""

    rows: DataFrame
    scope: SizedDataFrame | None
    hashes: Write


def open_stored_table(store: Store, name: str) -> KeyedTable:
    """Open the stored copy of a source table without syncing. Safe for inserts; source rows are merged on read."""
    return KeyedTable(store, name, **TABLE_LAYOUTS[name])


def kept_table(store: Store, source_dir: str, name: str) -> KeyedTable:
    """Create or sync the stored copy of a source table and return it."""
    table = open_stored_table(store, name)
    with store.lock(name):
        try:
            _sync_from_source(table, source_dir)
        except ConcurrentCommitError:
            store.reopen()
            _sync_from_source(table, source_dir)
    return table


def current_table(store: Store, source_dir: str, name: str) -> DataFrame:
    """Read a source table with all job writes applied. Without a stored copy, read the source directly."""
    if not (name in TABLE_LAYOUTS and store.has(name)):
        return read_table(store.spark, source_dir, name)
    table = open_stored_table(store, name)
    with store.lock(name):
        df = table.read()
        if batch := read_new_files(store, source_dir, name, name):
            change = _compute_source_change(table, source_dir, batch.rows)
            df = (
                table.merged(df, change.rows, change.scope)
                if change.scope
                else df.unionByName(change.rows)
            )
    return df.select(*DataType.fromDDL(SCHEMAS[name]).names)


def settled_table(store: Store, source_dir: str, name: str) -> DataFrame:
    """Commit source changes to the stored copy, if any, then read the current table. For jobs that write anyway."""
    if name in TABLE_LAYOUTS and store.has(name):
        kept_table(store, source_dir, name)
    return current_table(store, source_dir, name)


def read_current_tables(store: Store, source_dir: str, *names: str) -> list[DataFrame]:
    """Read the current version of each table, in the order given."""
    return [current_table(store, source_dir, name) for name in names]


def get_current_fingerprint(store: Store, source_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever the table's current content may have changed."""
    if not (name in TABLE_LAYOUTS and store.has(name)):
        return get_table_fingerprint(store.spark, source_dir, name)
    return " ".join(store.position(kept_table(store, source_dir, name).name))


def align_to_stored_event_schema(events_df: DataFrame) -> DataFrame:
    """Align events to the stored event schema, filling missing columns with null."""
    return union_all(
        [create_small_df(events_df.sparkSession, [], STORED_EVENT_SCHEMA), events_df]
    )


def _sync_from_source(table: KeyedTable, source_dir: str) -> None:
    if batch := read_new_files(table.store, source_dir, table.name, table.name):
        change = _compute_source_change(table, source_dir, batch.rows)
        if change.scope:
            merge_write = table.upsert(change.rows, change.scope)
        else:
            merge_write = (
                table.insert(change.rows)
                if table.exists()
                else table.overwrite(change.rows)
            )
            if table.name == "user_events":
                # Skip the shuffle: repartitioning the largest table by day costs more than a few extra files.
                merge_write = merge_write.unshuffled()
        table.store.commit(merge_write, change.hashes, *batch.writes, marks=batch.marks)


def _compute_source_change(
    table: KeyedTable, source_dir: str, incoming_df: DataFrame
) -> _SourceChange:
    store = table.store
    name = table.name
    hash_table = f"{table.name}_source_hashes"
    source_df = exclude_purged_users(
        store,
        (
            read_table(store.spark, source_dir, name)
            if name in MIRRORED_TABLES
            else incoming_df
        ),
    )
    column_hashes = array(
        *[xxhash64(column, isnull(column)) for column in source_df.columns]
    )
    if name == "user_events":
        source_df = align_to_stored_event_schema(source_df)
    if name in MIRRORED_TABLES:
        tracking_cols = {"row_hash": column_hashes}
    else:
        period = expr(table.partition_by).cast("string")
        tracking_cols = {
            "row_hash": xxhash64(column_hashes),
            "period": period,
            "load_no": lit(store.version),
        }
    hashed_df = source_df.withColumns(tracking_cols)
    hash_overwrite = replace(hash_table, hashed_df.select(*table.keys, *tracking_cols))

    if not store.has(hash_table):
        if table.exists():
            stored_keys_df = table.read().select(*table.keys)
            overlap = materialize_with_size(
                filter_by_key_hashes(
                    stored_keys_df,
                    find_common_hashes(stored_keys_df, source_df, table.keys),
                    table.keys,
                )
            )
            source_df = anti_join(source_df, overlap.join_side, table.keys)
        return _SourceChange(source_df, None, hash_overwrite)
    if name in MIRRORED_TABLES:
        changed_df = materialize(
            _get_updated_rows(table, hashed_df, store.read(hash_table))
        )
        scope_df = union_all(
            [changed_df, anti_join(store.read(hash_table), source_df, table.keys)]
        ).select(*table.keys)
        return _SourceChange(
            changed_df, materialize_with_size(scope_df), hash_overwrite
        )
    unseen = materialize_with_size(
        _get_unseen_rows(table, hashed_df, store.read(hash_table)), table.keys
    )
    return _SourceChange(
        unseen.rows.drop(*tracking_cols),
        unseen,
        append(hash_table, unseen.rows.select(*table.keys, *tracking_cols)),
    )


def _get_updated_rows(
    table: KeyedTable, hashed_df: DataFrame, stored_hashes_df: DataFrame
) -> DataFrame:
    """Return new or changed source rows, keeping the stored values of columns the source did not change."""
    merge_exprs = [
        f"if(stored IS NOT NULL AND known[{i}] = row_hash[{i}], stored.{column}, {column}) AS {column}"
        for i, column in enumerate(hashed_df.drop("row_hash").columns)
    ]
    return (
        hashed_df.join(
            stored_hashes_df.withColumnRenamed("row_hash", "known"),
            list(table.keys),
            "left",
        )
        .filter("NOT known <=> row_hash")
        .join(
            table.read().select(*table.keys, struct("*").alias("stored")),
            list(table.keys),
            "left",
        )
        .selectExpr(*merge_exprs)
    )


def _get_unseen_rows(
    table: KeyedTable, hashed_df: DataFrame, stored_hashes_df: DataFrame
) -> DataFrame:
    """Return new or changed source rows. Identical rows share a period, so only matching periods are compared."""
    period_hashes_df = stored_hashes_df.filter(
        col("period").isin(*collect_partition_values(hashed_df, "period"))
    )
    matched_hashes_df = skew_join(
        period_hashes_df, hashed_df.select(*table.keys), table.keys, "left_semi"
    )
    return anti_join(
        hashed_df,
        get_latest_rows(matched_hashes_df, table.keys, ["load_no"]),
        [*table.keys, "row_hash"],
    )
