"""Run periodic refreshes as streaming queries, so they can be monitored and stopped like any other query."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwright.plans.viewing_marts import MART_KEYS
from reelwright.plans.warehouse import Warehouse
from reelwright.session import new_scratch_path
from reelwright.sources.kept_tables import kept_table
from reelwright.sources.store import Store

REFRESH_SECONDS = 10


def run_periodically(
    spark: SparkSession, action: Callable[[], object], every_seconds: int
) -> StreamingQuery:
    """Run ``action`` immediately and then at a fixed interval, never concurrently. It must track its own progress."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(lambda *_: action()).trigger(
        processingTime=f"{every_seconds} seconds"
    )
    return writer.option("checkpointLocation", new_scratch_path(spark, "timer")).start()


def start_mart_refresh(
    store: Store,
    source_dir: str,
    clock: Callable[[], datetime],
    tables: Collection[str] = tuple(MART_KEYS),
    every_seconds: int = REFRESH_SECONDS,
) -> StreamingQuery:
    """Start a query that keeps the viewing marts, or other warehouse tables, in sync with the data loaded into a store.

    A refresh is a no-op if no input has changed and ``clock`` returns the same time. The clock's granularity
    (e.g. hourly) therefore controls how often the windows advance, while new loads appear on the next refresh.
    """
    refresh_store = Store(store.spark, store.folder.root)

    def refresh() -> None:
        refresh_store.reopen()
        kept_table(refresh_store, source_dir, "user_events")
        Warehouse(refresh_store, source_dir, clock()).refresh(tables)

    return run_periodically(store.spark, refresh, every_seconds)
