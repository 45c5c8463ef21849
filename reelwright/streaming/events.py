"""Streaming event ingestion and enrichment."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelwright.clock import DEFAULT_AS_OF
from reelwright.functions.times import week_start
from reelwright.operators import events
from reelwright.operators.skew import filter_new_rows
from reelwright.plans.warehouse import Warehouse
from reelwright.session import materialize
from reelwright.sources.event_tables import (
    build_event_writes,
    parse_and_deduplicate_records,
    read_topic_events,
)
from reelwright.sources.store import Store, Write, append, collect_partition_values
from reelwright.sources.tables import BATCH_BYTES
from reelwright.sources.topics import kafka_stream
from reelwright.streaming.sink import StoreSink, process_available_data

ENRICHED_EVENTS_TABLE = "enriched_events"
REJECTION_COUNTS_TABLE = "rejection_counts"


def load_events(
    records: DataFrame, store: Store, name: str = "load_events"
) -> StoreSink:
    """Upsert topic records into the event table; rejected records are quarantined and counted per batch."""

    def build_writes(batch: DataFrame) -> list[Write]:
        accepted, rejected = parse_and_deduplicate_records(batch)
        counts = (
            rejected.groupBy("topic", "rejection")
            .count()
            .withColumn("load_no", lit(store.version + 1))
        )
        return [
            *build_event_writes(store, accepted, rejected, col("appended_at")),
            append(REJECTION_COUNTS_TABLE, counts),
        ]

    return StoreSink(records, store, name, build_writes)


def enrich_events(
    user_events: DataFrame,
    store: Store,
    dimensions: Callable[[], tuple[DataFrame, DataFrame]],
) -> StoreSink:
    """Append deduplicated events enriched with film and user attributes. ``dimensions`` is called for each batch."""
    event_cols = ["user_id", "film_id", "client_time"]

    def build_writes(batch: DataFrame) -> list[Write]:
        dim_films, dim_users = dimensions()
        new_events = materialize(
            events.get_last_ingested_events(batch, *event_cols).withColumn(
                "week", week_start("client_time")
            )
        )
        if store.has(ENRICHED_EVENTS_TABLE):
            new_events = filter_new_rows(
                new_events,
                store.read(
                    ENRICHED_EVENTS_TABLE, collect_partition_values(new_events, "week")
                ),
                *events.EVENT_KEY,
            )
        # The film dimension is wider, so join it last and write the result without another shuffle.
        enriched = new_events.join(dim_users, "user_id", "left").join(
            dim_films, "film_id", "left"
        )
        columns = [
            *events.EVENT_KEY,
            *event_cols,
            "title",
            "is_new",
            "genres",
            "segment_code",
            "week",
        ]
        return [
            append(
                ENRICHED_EVENTS_TABLE, enriched.select(*columns), "week"
            ).unshuffled()
        ]

    return StoreSink(user_events, store, "enrich_events", build_writes)


def follow_topics(
    spark: SparkSession, servers: str, target_dir: str, every_seconds: int = 20
) -> StreamingQuery:
    """Start a query that loads the Kafka event topics from the store's last checkpoint and runs until stopped."""
    sink = load_events(
        kafka_stream(spark, servers, events.TOPICS),
        Store(spark, target_dir),
        "follow_topics",
    )
    return sink.start(processingTime=f"{every_seconds} seconds")


def stream_event_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new topic records into the event table, and return all stored events that came from a topic."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["topic_records"], load_events, batch_bytes
    )
    return read_topic_events(store)


def stream_event_enrichment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_bytes: int = BATCH_BYTES,
    static_dir: str | None = None,
) -> DataFrame:
    """Join the event stream with the film and user dimensions, which are rebuilt whenever their sources change.

    The dimension sources are read from ``static_dir``, which defaults to ``source_dir``.
    """
    store = Store(spark, target_dir)
    warehouse = Warehouse(store, static_dir or source_dir, as_of)

    def load_dimensions() -> tuple[DataFrame, DataFrame]:
        warehouse.refresh(["dim_films", "dim_users"])
        return warehouse.read("dim_films"), warehouse.read("dim_users")

    process_available_data(
        store,
        source_dir,
        ["user_events"],
        partial(enrich_events, dimensions=load_dimensions),
        batch_bytes,
    )
    return store.read(ENRICHED_EVENTS_TABLE).drop("week")
