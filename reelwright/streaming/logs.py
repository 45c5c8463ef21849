"""Streaming jobs for the container logs and the delivery worker log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, to_date

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import logs, outbox, rate_limits
from reelwright.operators.rate_limits import (
    CLIENT_KEY,
    MAX_HITS,
    PERIOD_SECONDS,
    WINDOW_KEY,
)
from reelwright.operators.skew import materialize_with_size, filter_new_rows
from reelwright.session import materialize
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import Store, Write, append, collect_partition_values
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.sink import (
    StoreSink,
    process_available_data,
    filter_unseen_keys,
)

LOG_LINES_TABLE = "log_lines"
LIMITED_HITS_TABLE = "limited_hits"


def rate_windows(store: Store) -> KeyedTable:
    """Return the table of rate-limit windows and their hit counts."""
    return KeyedTable(
        store, "rate_windows", WINDOW_KEY, partition_by="to_date(window_start)"
    )


def message_states(store: Store) -> KeyedTable:
    """Return the table that holds the latest state of each message."""
    return KeyedTable(store, "message_states", ["message_id"])


def ingest_logs(lines: DataFrame, store: Store) -> StoreSink:
    """Parse and deduplicate log lines, and append each to its date partition, however late it arrives."""

    def build_writes(batch: DataFrame) -> list[Write]:
        new_lines = logs.parse_container_logs(batch.distinct())
        if store.has(LOG_LINES_TABLE):
            new_lines = materialize(new_lines)
            existing_lines = store.read(
                LOG_LINES_TABLE, collect_partition_values(new_lines, "log_date")
            )
            new_lines = filter_new_rows(new_lines, existing_lines, "line_id")
        return [append(LOG_LINES_TABLE, new_lines, "log_date")]

    return StoreSink(lines, store, "ingest_logs", build_writes)


def track_rate_limits(
    lines: DataFrame, store: Store, period_seconds: int = PERIOD_SECONDS
) -> StoreSink:
    """Maintain exact rate-limit windows for each client.

    A late hit can shift all of its client's later windows. Hits are therefore stored, and each batch
    recomputes a client's windows starting from the one that was open at its earliest new hit.
    """
    windows = rate_windows(store)
    period = timedelta(seconds=period_seconds)

    def build_writes(batch: DataFrame) -> list[Write]:
        hits = materialize(
            rate_limits.limited_hits(batch).withColumn(
                "log_date", to_date("event_time")
            )
        )
        if not windows.exists():
            counts = rate_limits.count_hits_per_window(hits, period_seconds)
            return [
                append(LIMITED_HITS_TABLE, hits, "log_date"),
                windows.overwrite(counts),
            ]
        (first_day,) = hits.agg(
            to_date(F.min("event_time") - period).cast("string")
        ).first()
        if first_day is None:
            return []
        days = {day for day in store.partitions(LIMITED_HITS_TABLE) if day >= first_day}
        earliest_hits = materialize_with_size(
            hits.groupBy(*CLIENT_KEY).agg(F.min("event_time").alias("since"))
        )
        is_affected = col("window_start") + period > col("since")
        affected_windows = materialize_with_size(
            windows.read(days)
            .join(earliest_hits.join_side, CLIENT_KEY)
            .filter(is_affected)
        )
        recompute_from = materialize_with_size(
            affected_windows.rows.groupBy(*CLIENT_KEY).agg(
                F.min("window_start").alias("since")
            )
        )
        client_hits = store.read(LIMITED_HITS_TABLE, days).join(
            recompute_from.join_side, CLIENT_KEY
        )
        old_hits = client_hits.filter("event_time >= since").drop("since")
        # A duplicate of a stored hit falls in an affected window, so it is deduplicated against the original here.
        combined = old_hits.withColumn("is_new", lit(False)).unionByName(
            hits.withColumn("is_new", lit(True))
        )
        unique_hits = materialize(
            combined.groupBy(*hits.columns).agg(bool_and("is_new").alias("is_new"))
        )
        new_hits = unique_hits.filter("is_new").drop("is_new")
        counts = rate_limits.count_hits_per_window(unique_hits, period_seconds)
        return [
            append(LIMITED_HITS_TABLE, new_hits, "log_date"),
            windows.upsert_in_place(counts, affected_windows),
        ]

    return StoreSink(lines, store, "rate_limits", build_writes)


def track_messages(worker_log: DataFrame, store: Store) -> StoreSink:
    """Maintain the latest state of each message. A late row is counted, but never overwrites a newer state."""
    table = message_states(store)

    def build_writes(batch: DataFrame) -> list[Write]:
        log_entries = outbox.extract_message_states(batch).distinct()
        log_entries, seen_ids_write = filter_unseen_keys(
            store, "counted_log_ids", log_entries, "log_id", "state_since"
        )
        updates = materialize_with_size(outbox.combine_states(log_entries), table.keys)
        states = (
            updates.rows.unionByName(table.lookup(updates))
            if table.exists()
            else updates.rows
        )
        return [table.upsert(outbox.combine_states(states), updates), seen_ids_write]

    return StoreSink(worker_log, store, "message_states", build_writes)


def log_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the container logs into daily partitions, and return the main columns of the stored lines."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["container_logs"], ingest_logs, batch_bytes
    )
    return store.read(LOG_LINES_TABLE).select(
        "line_id",
        "service",
        "line_kind",
        "event_time",
        "log_date",
        "log_level",
        "status",
        "body_bytes",
        "parse_failed",
    )


def stream_rate_limit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_hits: int = MAX_HITS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the container logs into rate-limit windows, and return the windows that exceed ``max_hits``."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["container_logs"], track_rate_limits, batch_bytes
    )
    return (
        rate_windows(store)
        .read()
        .withColumn("violations", col("hits") - max_hits)
        .filter("violations > 0")
    )


def stream_message_state(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the worker log into the message state table, and flag messages that have been queued for too long."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["worker_log"], track_messages, batch_bytes
    )
    states = message_states(store).read()
    return states.select(
        "message_id",
        "state",
        "state_since",
        "claims",
        outbox.is_overdue(as_of).alias("overdue"),
    )
