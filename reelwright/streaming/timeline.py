"""Watermark handling for streams that emit final results and evict expired state.

Spark advances a watermark only when rows arrive, and silently drops late rows. ``StreamWatermark``
addresses both. Heartbeat rows (ticks), read from a store directory, advance the watermark while the input is idle.
The input is also unioned with the results, so the sink receives exactly the rows that Spark dropped as late.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_trunc,
    expr,
    struct,
    trunc,
    unix_millis,
    when,
)

from reelwright.operators.keyed import union_all
from reelwright.operators.skew import materialize_with_size
from reelwright.session import create_small_df
from reelwright.sources.feeds import stream_stored_rows
from reelwright.sources.kept_tables import kept_table
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import Store, Write, append
from reelwright.streaming.sink import StoreSink, get_last_batch_id, open_source_streams

# Event time, truncated to milliseconds to match watermark precision.
STREAM_TIME_COLUMN = "stream_time"
DEFAULT_LATENESS = timedelta(minutes=1)


@dataclass(frozen=True)
class StreamWatermark:
    """A stream's watermark: the latest event time of its slowest input, minus the allowed ``lateness``.

    If ``is_final`` is set, the stream rejects a replaced input, since reprocessing would duplicate its results.
    """

    store: Store
    name: str
    lateness: timedelta = DEFAULT_LATENESS
    is_final: bool = True

    def timed(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add ``STREAM_TIME_COLUMN``, with a watermark driven by both ``time_column`` and the ticks."""
        # Spark optimizes a tick-only batch based on the tick columns, so they must be nullable and non-constant.
        reader = df.sparkSession.readStream.schema(
            df.withColumn("tick", col(time_column)).schema
        )
        ticks = reader.json(self.store.folder.path(self._tick_file("*")))
        tick = col("tick")
        # A join would filter out ticks with null keys before they could advance the watermark.
        placeholders = {
            name: when(tick.isNotNull(), "")
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        return (
            union_all([df, ticks.withColumns(placeholders | {time_column: tick})])
            .withColumn(STREAM_TIME_COLUMN, date_trunc("millisecond", time_column))
            .withWatermark(
                STREAM_TIME_COLUMN,
                f"{self.lateness // timedelta(milliseconds=1)} milliseconds",
            )
            # Referencing the watermark column stops Spark from pushing this filter below the watermark.
            .where(f"tick IS NULL OR {STREAM_TIME_COLUMN} IS NULL")
            .drop("tick")
        )

    def advance(self, timestamp: datetime) -> None:
        """Advance the watermark to ``timestamp``. Any rows up to that time that arrive afterwards are late."""
        self._tick(
            f"at-{round(1000 * timestamp.timestamp())}", timestamp + self.lateness
        )

    def wake(self) -> None:
        """Trigger one more micro-batch without advancing the watermark.

        Spark applies a new watermark in the following batch. A query stopped just before that batch
        would otherwise wait for new rows on restart.
        """
        self._tick(
            f"after-{get_last_batch_id(self.store, self.name)}",
            datetime.fromtimestamp(0, UTC),
        )

    def sink(
        self,
        results: DataFrame,
        inputs: DataFrame,
        expiry_expr: str,
        build_writes: Callable[[DataFrame, DataFrame], Iterable[Write]],
    ) -> "TimedSink":
        """Build a sink that commits ``build_writes(results, late_rows)`` for each batch.

        An input row is late if the watermark has already reached its ``expiry_expr``.
        """
        tagged_streams = [
            results.drop(STREAM_TIME_COLUMN).select(struct("*").alias("result")),
            inputs.select(
                struct("*").alias("input"),
                unix_millis(expr(expiry_expr)).alias("expiry"),
            ),
        ]

        def split_and_build_writes(batch: DataFrame) -> Iterable[Write]:
            return build_writes(
                *[
                    batch.where(f"{tag} IS NOT NULL").select(f"{tag}.*")
                    for tag in ("result", "input")
                ]
            )

        return TimedSink(
            union_all(tagged_streams),
            self.store,
            self.name,
            split_and_build_writes,
            timeline=self,
        )

    def _tick(self, label: str, timestamp: datetime) -> None:
        if not self.store.folder.exists(self._tick_file(label)):
            self.store.folder.publish_text(
                self._tick_file(label), json.dumps({"tick": timestamp.isoformat()})
            )

    def _tick_file(self, label: str) -> str:
        return f"ticks/{self.name}/{label}.json"


@dataclass(frozen=True, kw_only=True)
class TimedSink(StoreSink):
    """A sink that also receives late rows and whose watermark can be advanced explicitly."""

    timeline: StreamWatermark

    def drain(self, source_version: str = "", until: datetime | None = None) -> None:
        """Process all available data first, then advance the watermark to ``until`` if given, and stop."""
        self.timeline.wake()
        query = self.start(source_version)
        try:
            query.processAllAvailable()
            if until:
                self.timeline.advance(until)
                query.processAllAvailable()
        finally:
            query.stop()
        self._create_tables()

    def _begin(self, source_version: str, attempt: int) -> None:
        if attempt > 1 and self.timeline.is_final:
            raise ValueError(
                f"The input of {self.name} was replaced. Deliver new rows as new files of a folder."
            )
        super()._begin(source_version, attempt)

    def _writes(self, batch: DataFrame, batch_id: int) -> Iterable[Write]:
        output = materialize_with_size(
            batch.where(
                f"result IS NOT NULL OR expiry <= {self._late_until(batch_id)}"
            ),
            ["expiry"],
        )
        if output.is_empty and batch_id > 0:
            return []
        # Adaptive query execution is disabled in a stateful query's session, so move the rows to the store's session.
        return self.writes_for(
            create_small_df(self.store.spark, [], "expiry BIGINT").unionByName(
                output.rows, True
            )
        )

    def _late_until(self, batch_id: int) -> int:
        """Return the previous batch's watermark (ms) from the offset log, which Spark uses to drop late rows."""
        if batch_id == 0:
            return 0
        _, metadata, *_ = self.store.folder.read_text(
            f"{self._checkpoint}/offsets/{batch_id - 1}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]


def open_ordered_streams(
    store: Store,
    source_dir: str,
    tables: Sequence[str],
    batch_bytes: int,
    from_store: bool,
) -> tuple[list[DataFrame], str]:
    """Return a stream per source table and their combined source version. Files must arrive in event-time order.

    ``from_store`` streams the store's copies instead, which include rows added by its own jobs.
    """
    if not from_store:
        return open_source_streams(store, source_dir, tables, batch_bytes)
    stored_tables = [kept_table(store, source_dir, name) for name in tables]
    return [
        exclude_purged_users(store, stream_stored_rows(store, table.name))
        for table in stored_tables
    ], "store"


def append_by_week(table: str, df: DataFrame, time_column: str) -> Write:
    """Return a write that appends rows to ``table``, partitioned by the ``week`` of ``time_column``."""
    return append(table, df.withColumn("week", trunc(time_column, "week")), "week")


def merge_state_rows(
    state_bytes: bytes, batches: Iterable[pd.DataFrame], columns: list[str]
) -> np.ndarray:
    """Merge a stateful function's serialized int64 rows with incoming batches into a sorted, deduplicated array."""
    state_rows = np.frombuffer(state_bytes, np.int64).reshape(-1, len(columns))
    new_rows = [
        np.column_stack([batch[name].to_numpy(np.int64) for name in columns])
        for batch in batches
    ]
    return np.unique(np.vstack([state_rows, *new_rows]), axis=0)
