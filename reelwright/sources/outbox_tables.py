"""Exactly-once inserts and state transitions for messages in the stored outbox."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from reelwright.operators.outbox import (
    MESSAGE_KEY,
    build_log_entries,
    build_pending_messages,
)
from reelwright.operators.skew import SizedDataFrame, materialize_with_size
from reelwright.session import collect_small, materialize
from reelwright.sources.kept_tables import (
    OPEN_MESSAGES_PARTITION,
    RUN_WEEK_EXPR,
    open_stored_table,
)
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import MAX_PARTITIONS, Write, replace

TASK_RUN_KEY = ["task_id", "run_at"]


def read_open_messages(outbox: KeyedTable) -> DataFrame:
    """Read the messages that are neither sent nor dead, scanning only the open partition."""
    return outbox.read({OPEN_MESSAGES_PARTITION})


def build_transition_writes(
    outbox: KeyedTable,
    changed_messages: SizedDataFrame,
    worker_id: str,
    operation: Column,
    note: Column,
    logged_at: Column,
) -> list[Write]:
    """Build writes that upsert open messages with their new state and log those with a non-null ``operation``."""
    if changed_messages.is_empty:
        return []
    messages_df = changed_messages.rows.select(*outbox.read(()).columns)
    log_entries_df = build_log_entries(
        changed_messages.rows.filter(operation.isNotNull()),
        worker_id,
        operation,
        note,
        logged_at,
    )
    return [
        outbox.upsert(messages_df, changed_messages, {OPEN_MESSAGES_PARTITION}),
        open_stored_table(outbox.store, "worker_log").insert(log_entries_df),
    ]


def read_messages_for_runs(outbox: KeyedTable, runs: DataFrame) -> DataFrame:
    """Read stored messages for the given (task_id, run_at) pairs, pruning closed partitions to those runs' weeks."""
    runs = materialize_with_size(runs.select(*TASK_RUN_KEY))
    first_runs_df = runs.rows.groupBy(expr(RUN_WEEK_EXPR)).agg(
        unix_micros(F.min("run_at"))
    )
    first_run_by_week = dict(collect_small(first_runs_df, MAX_PARTITIONS, "weeks"))
    min_run_at = timestamp_micros(lit(min(first_run_by_week.values(), default=0)))
    candidates_df = outbox.read({*first_run_by_week, OPEN_MESSAGES_PARTITION}).filter(
        col("run_at") >= min_run_at
    )
    return candidates_df.join(runs.join_side, TASK_RUN_KEY, "left_semi")


def add_messages(
    outbox: KeyedTable,
    runs_df: DataFrame,
    drafts_df: DataFrame,
    as_of: datetime,
    *extra_writes: Write
) -> DataFrame:
    """Insert and return the runs' drafts not yet in the outbox. Skipped drafts are recorded in ``skipped_recipients``."""
    if outbox.exists():
        drafts_df = drafts_df.join(
            read_messages_for_runs(outbox, runs_df), MESSAGE_KEY, "left_anti"
        )
    drafts_df = materialize(drafts_df)
    messages_df = build_pending_messages(drafts_df.filter("skip_reason IS NULL"), as_of)
    skipped_df = drafts_df.filter("skip_reason IS NOT NULL").select(
        *MESSAGE_KEY, "skip_reason"
    )
    outbox.store.commit(
        outbox.insert(messages_df),
        replace("skipped_recipients", skipped_df),
        *extra_writes
    )
    return messages_df
