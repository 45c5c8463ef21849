"""Incremental refresh of the dispatch log and conversion mart from changes made by ticks, loads and retention.

The log is partitioned by week, like the history. The mart applies the changed directories of the log and the
event table through a keyed table of contacts, so a refresh reads neither old dispatches nor old events.
Each table is committed atomically with its input checkpoints.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwright.operators import dimensions
from reelwright.operators.contacts import (
    CONTACT_KEY,
    merge_contact_deltas,
    contact_deltas,
    rule_total_deltas,
    merge_rule_totals,
)
from reelwright.operators.dispatch import MAX_RULES
from reelwright.operators.marts import click_percent
from reelwright.operators.skew import materialize_with_size
from reelwright.session import collect_small, materialize
from reelwright.sources.changes import (
    TableChanges,
    get_checkpoint_marks,
    read_changes_since_checkpoint,
)
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import (
    Store,
    Write,
    append,
    collect_partition_values,
    replace,
    replace_partitions,
)

HISTORY = "dispatch_history"
EVENTS = "user_events"
LOG = "dispatch_log"
CONVERSION = "mart_rule_conversion"
CONTACTS = "rule_contacts"
TOTALS = "rule_contact_totals"
SENT_WEEK_SQL = "trunc(sent_at, 'week')"
LOGGED_CODES_KEY = f"codes:{LOG}"
# If this mark is unset, the next refresh recomputes all contacts from scratch.
CONTACTS_COUNTED = "rule_contacts_counted"


def refresh_dispatch_log(store: Store, rules: DataFrame, marks: dict[str, Any]) -> None:
    """Append a store's new dispatches to the log.

    A weekly partition is rewritten only if dispatches were deleted from it, or if it has dispatches
    for a rule that was added, removed or given a new code.
    """
    rule_codes = dict(
        collect_small(rules.select("rule_id", "rule_code"), MAX_RULES, "rules")
    )

    def build_log_rows(dispatches: DataFrame) -> DataFrame:
        return dimensions.dispatch_log(dispatches, rules).selectExpr(
            "*", f"{SENT_WEEK_SQL} AS period"
        )

    # If another job has fully overwritten the log, it is no longer partitioned.
    if not store.partition_column(LOG):
        writes = [replace(LOG, build_log_rows(store.read(HISTORY)), "period")]
    else:
        changes = read_changes_since_checkpoint(store, LOG, HISTORY)
        changed_rule_ids = {
            rule_id
            for rule_id, _ in rule_codes.items() ^ store.mark(LOGGED_CODES_KEY).items()
        }
        if stale_weeks := changes.lost_partitions() | _get_rule_partitions(
            store, changed_rule_ids
        ):
            dispatches = store.read_folders(
                HISTORY,
                changes.gained_folders.union(store.folders(HISTORY, stale_weeks)),
            )
            writes = [
                replace_partitions(
                    LOG, stale_weeks, build_log_rows(dispatches), "period"
                )
            ]
        else:
            writes = (
                [append(LOG, build_log_rows(changes.gained()), "period")]
                if changes
                else []
            )
    store.commit(
        *writes,
        marks=marks
        | get_checkpoint_marks(store, LOG, HISTORY)
        | {LOGGED_CODES_KEY: rule_codes},
    )


def refresh_conversion(store: Store, marks: dict[str, Any]) -> None:
    """Refresh the conversion mart from a store's log and events, retracting any rows deleted from them."""
    contacts = KeyedTable(
        store,
        CONTACTS,
        CONTACT_KEY,
        partition_by="trunc(touched_at, 'week')",
        indexed=True,
    )
    checkpoint_marks = get_checkpoint_marks(store, CONVERSION, LOG, EVENTS) | {
        CONTACTS_COUNTED: True
    }
    log_changes, event_changes = (
        read_changes_since_checkpoint(store, CONVERSION, table)
        for table in (LOG, EVENTS)
    )
    if (
        store.mark(CONTACTS_COUNTED)
        and log_changes.is_readable()
        and event_changes.is_readable()
    ):
        writes, totals = _apply_contact_changes(
            contacts, contact_deltas(log_changes.signed(), event_changes.signed())
        )
    else:
        all_contacts = materialize(
            contact_deltas(
                *(TableChanges(store, table, ()).signed() for table in (LOG, EVENTS))
            )
        )
        writes = [contacts.overwrite(all_contacts)]
        totals = merge_rule_totals(rule_total_deltas(all_contacts))
    # Other jobs may overwrite the mart, so the totals are stored separately to stay consistent with the contacts.
    totals = materialize(totals)
    mart = totals.select("*", click_percent())
    store.commit(
        *writes,
        replace(TOTALS, totals),
        replace(CONVERSION, mart),
        marks=marks | checkpoint_marks,
    )


def _apply_contact_changes(
    contacts: KeyedTable, changes: DataFrame
) -> tuple[list[Write], DataFrame]:
    """Return the writes that merge ``changes`` into the stored contacts, and the updated totals per rule."""
    deltas = materialize_with_size(changes, CONTACT_KEY)
    totals = contacts.store.read(TOTALS)
    if deltas.is_empty:
        return [], totals
    before = materialize(contacts.lookup(deltas))
    after = materialize(merge_contact_deltas(before, deltas.rows))
    return [contacts.upsert(after, deltas)], merge_rule_totals(
        totals, rule_total_deltas(before, -1), rule_total_deltas(after)
    )


def _get_rule_partitions(store: Store, rule_ids: set[str]) -> set[str]:
    if not rule_ids:
        return set()
    return collect_partition_values(
        store.read(HISTORY).filter(col("rule_id").isin(*rule_ids)), "period"
    )
