"""Ingestion into the store's single event table from batch loads, streams and link clicks."""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from reelwright.operators import events
from reelwright.operators.events import EVENT_COLUMNS, KAFKA_RECORD_KEY
from reelwright.session import materialize, run_concurrently
from reelwright.sources.kept_tables import (
    align_to_stored_event_schema,
    open_stored_table,
)
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import Store, Write


def read_topic_events(store: Store) -> DataFrame:
    """Read the stored events whose current version came from a Kafka topic."""
    return (
        open_stored_table(store, "user_events")
        .read()
        .filter("offset_no IS NOT NULL")
        .select(*EVENT_COLUMNS)
    )


def quarantine(store: Store) -> KeyedTable:
    """Return the quarantine table of records that could not be loaded."""
    return KeyedTable(store, "rejected_records", KAFKA_RECORD_KEY)


def parse_and_deduplicate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse topic records once and return the latest event per key and the rejected records."""
    parsed_df = events.parse_records(records).withColumn(
        "record_value", expr("nvl2(rejection, record_value, NULL)")
    )
    parsed_df = materialize(parsed_df.drop("record_key"))
    return events.get_latest_events(parsed_df), events.rejected_records(parsed_df)


def build_event_writes(
    store: Store, events_df: DataFrame, rejected_df: DataFrame, ingestion_time: Column
) -> list[Write]:
    """Build the writes that upsert events and quarantine rejected records.

    A late-arriving older version never overwrites a newer one.
    """
    updates_df = align_to_stored_event_schema(
        exclude_purged_users(store, events_df).withColumn(
            "ingestion_time", ingestion_time
        )
    )
    table = open_stored_table(store, "user_events")
    return run_concurrently(
        store.spark,
        lambda: table.upsert(updates_df),
        lambda: quarantine(store).upsert(rejected_df),
    )


def build_click_upsert(store: Store, clicks: DataFrame) -> Write:
    """Build the write that upserts link click events, always overwriting existing rows with the same key."""
    timestamp_columns = dict.fromkeys(
        ["appended_at", "ingestion_time"], col("server_time")
    )
    table = dataclasses.replace(open_stored_table(store, "user_events"), newest_by=())
    return table.upsert(
        align_to_stored_event_schema(clicks.withColumns(timestamp_columns))
    )
