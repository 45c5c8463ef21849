"""Commit micro-batches to a store with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwright.functions.times import week_start
from reelwright.operators.skew import filter_new_rows
from reelwright.session import create_small_df, materialize, temporary_settings
from reelwright.sources.feeds import stream_inserted_rows
from reelwright.sources.kept_tables import TABLE_LAYOUTS
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import Store, Write, append, collect_partition_values
from reelwright.sources.tables import stream_table, get_table_version

# RocksDB keeps state on the executors' disks, and changelog checkpointing writes only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StoreSink:
    """A streaming sink that commits ``writes_for(batch)`` for each micro-batch. Reprocessing a row must be idempotent."""

    stream: DataFrame
    store: Store
    name: str
    writes_for: Callable[[DataFrame], Iterable[Write]]
    output_mode: str = "append"

    def start(self, source_version: str = "", **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint, which holds offsets and any state under the store's ``checkpoints/``.

        Each commit records its batch ID, so a batch that Spark replays after a crash is not written
        twice. If ``source_version`` has changed since the last run, the input is read from the beginning.
        """
        last_version, attempt = self.store.mark(f"edition:{self.name}", (None, 0))
        if source_version != last_version:
            self._begin(source_version, attempt + 1)
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit
        )
        writer = writer.option(
            "checkpointLocation", self.store.folder.path(self._checkpoint)
        )
        # A query copies the session config when it starts.
        with _query_start_lock, temporary_settings(
            self.stream.sparkSession, STATE_STORE_CONFIG
        ):
            return writer.trigger(**trigger or {"processingTime": "0 seconds"}).start()

    def drain(self, source_version: str = "") -> None:
        """Process all available data, then stop. The output tables are created even if there is no input."""
        self.start(source_version, availableNow=True).awaitTermination()
        self._create_tables()

    @property
    def _checkpoint(self) -> str:
        _, attempt = self.store.mark(f"edition:{self.name}")
        return f"checkpoints/{self.name}-{attempt}"

    def _begin(self, source_version: str, attempt: int) -> None:
        self.store.commit(
            marks={
                f"edition:{self.name}": [source_version, attempt],
                f"batch:{self.name}": -1,
            }
        )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        self.store.reopen()
        if batch_id > get_last_batch_id(self.store, self.name):
            self.store.commit(
                *self._writes(batch, batch_id), marks={f"batch:{self.name}": batch_id}
            )
        else:
            # Consume the replayed batch anyway: Spark commits a batch's state only when its rows are read.
            batch.write.format("noop").mode("append").save()

    def _writes(self, batch: DataFrame, batch_id: int) -> Iterable[Write]:
        return self.writes_for(batch)

    def _create_tables(self) -> None:
        if get_last_batch_id(self.store, self.name) < 0:
            self.store.commit(
                *self._writes(
                    create_small_df(self.store.spark, [], self.stream.schema.toDDL()), 0
                )
            )


def get_last_batch_id(store: Store, name: str) -> int:
    """Return the ID of the stream's last committed batch for the current source version, or -1 if there is none."""
    return store.mark(f"batch:{name}")


def filter_unseen_keys(
    store: Store, table: str, df: DataFrame, key: str, time_column: str
) -> tuple[DataFrame, Write]:
    """Return the rows whose key is not yet in ``table``, and the write that records those keys.

    Used by additive sinks to deduplicate across batches. Duplicates share the same ``time_column``
    value, so only the week partitions present in the batch are scanned.
    """
    df = materialize(df.withColumn("week", week_start(time_column)))
    if store.has(table):
        df = materialize(
            filter_new_rows(
                df, store.read(table, collect_partition_values(df, "week")), key
            )
        )
    return df, append(table, df.select(key, "week"), "week")


def open_source_streams(
    store: Store, source_dir: str, tables: Sequence[str], batch_bytes: int
) -> tuple[list[DataFrame], str]:
    """Return a stream per source table, excluding the store's purged users, and their combined source version.

    For a directory table, each file is read once. A single-file table gets a new version when it is rewritten.
    """
    streams = [
        exclude_purged_users(
            store, stream_table(store.spark, source_dir, name, batch_bytes)
        )
        for name in tables
    ]
    return streams, " ".join(
        get_table_version(store.spark, source_dir, name) for name in tables
    )


def process_available_data(
    store: Store,
    source_dir: str,
    tables: Sequence[str],
    sink_factory: Callable[..., StoreSink],
    batch_bytes: int,
) -> None:
    """Stream new rows of ``tables``, from the source or the store's own jobs, into ``sink_factory(*streams, store)``."""
    streams, source_version = open_source_streams(
        store, source_dir, tables, batch_bytes
    )
    for index, name in enumerate(tables):
        if name in TABLE_LAYOUTS:
            streams[index] = streams[index].union(
                exclude_purged_users(store, stream_inserted_rows(store, name))
            )
    sink_factory(*streams, store).drain(source_version)
