"""Expose changes committed to a store as a streaming source.

Spark cannot stream directly from a stored table's directories, since it would read uncommitted and rewritten files.
Committed changes are therefore copied to a separate directory, where a rename publishes each batch exactly once.
"""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from reelwright.operators.keyed import anti_join
from reelwright.sources.changes import (
    get_checkpoint_marks,
    read_changes_since_checkpoint,
)
from reelwright.sources.kept_tables import TABLE_LAYOUTS
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.store import Store


@dataclass(frozen=True)
class ChangeFeed:
    """A directory of change batches under a store's ``feeds/``. Streams consume each batch atomically."""

    store: Store
    name: str
    schema: str

    def stream(self) -> DataFrame:
        self._reveal()
        return self.store.spark.readStream.schema(self.schema).parquet(
            self.store.folder.path(self._path("ready", "*"))
        )

    def publish(self, df: DataFrame, checkpoint_marks: dict[str, Any]) -> None:
        """Publish the rows as a batch if and only if the checkpoint marks are committed."""
        self._reveal()
        batch_id = uuid.uuid4().hex
        df.write.parquet(self.store.folder.path(self._path("draft", batch_id)))
        self.store.commit(marks=checkpoint_marks | {f"feed:{self.name}": batch_id})
        self._reveal()

    def _reveal(self) -> None:
        """Promote the last committed batch from draft to ready. This also recovers from a crash before the rename."""
        batch_id = self.store.mark(f"feed:{self.name}")
        if batch_id and self.store.folder.exists(self._path("draft", batch_id)):
            self.store.folder.move(
                self._path("draft", batch_id), self._path("ready", batch_id)
            )

    def _path(self, state: str, batch_id: str) -> str:
        return f"feeds/{self.name}/{state}-{batch_id}"


def stream_stored_rows(store: Store, table: str) -> DataFrame:
    """Stream the stored copy of a source table up to the latest commit, emitting each row once, when its key is new."""
    return _stream_new_keys(ChangeFeed(store, table, SCHEMAS[table]), table, "true")


def stream_inserted_rows(store: Store, table: str) -> DataFrame:
    """Like ``stream_stored_rows``, for consumers that also read the source. May still include some source rows."""
    insert_condition = "appended_at IS NOT NULL" if table == "user_events" else "true"
    return _stream_new_keys(
        ChangeFeed(store, f"added_{table}", SCHEMAS[table]), table, insert_condition
    )


def _stream_new_keys(feed: ChangeFeed, table: str, condition: str) -> DataFrame:
    if changes := read_changes_since_checkpoint(feed.store, feed.name, table):
        inserted_df = anti_join(
            changes.gained().filter(condition),
            changes.lost(),
            TABLE_LAYOUTS[table]["keys"],
        )
        feed.publish(inserted_df, get_checkpoint_marks(feed.store, feed.name, table))
    return feed.stream()
