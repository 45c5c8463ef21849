"""Change data capture for stored tables: the rows added and removed since a consumer's last checkpoint.

Stored folders are immutable, so only those added to or removed from the table need to be read. A row that
was rewritten unchanged appears on both sides and cancels out. Consumers must therefore read their changes
before the retired folders expire. Rows superseded within a retained folder also count as removed.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelwright.sources.store import (
    ROW_ADDRESS,
    Store,
    partition_of,
    collect_partition_values,
    get_superseded_table_name,
)


class TableChanges:
    """The diff between a table's current state and an earlier checkpoint. Falsy if nothing changed."""

    def __init__(self, store: Store, table: str, checkpoint_folders: Collection[str]):
        self.store, self.table = store, table
        self._superseded_before = {
            folder
            for folder in checkpoint_folders
            if folder.startswith(f"{get_superseded_table_name(table)}/")
        }
        self._superseded_since = (
            set(store.folders(get_superseded_table_name(table)))
            - self._superseded_before
        )
        current = set(store.folders(table))
        previous = set(checkpoint_folders) - self._superseded_before
        self.gained_folders = current - previous
        self._lost = previous - current
        self._staying = current & previous

    def __bool__(self) -> bool:
        return bool(self.gained_folders or self._lost or self._superseded_since)

    def is_readable(self) -> bool:
        """Return whether the retired folders needed to compute the diff still exist."""
        return all(map(self.store.folder.exists, self._lost | self._superseded_before))

    def lost_partitions(self) -> set[str]:
        """Return the partitions with changes other than appends."""
        folders_with_deletes = (
            collect_partition_values(self._newly_superseded(), "folder")
            if self._superseded_since
            else set()
        )
        return set(map(partition_of, self._lost | folders_with_deletes))

    def gained(self) -> DataFrame:
        return self._plain(self.store.read_live(self.table, self.gained_folders))

    def lost(self) -> DataFrame:
        removed_df = self._plain(
            self.store.read_live(self.table, self._lost, self._superseded_before)
        )
        return (
            removed_df.union(self._newly_superseded().select(*removed_df.columns))
            if self._superseded_since
            else removed_df
        )

    def signed(self) -> DataFrame:
        """Return added rows with a ``sign`` of 1 and removed rows with a ``sign`` of -1."""
        return (
            self.gained()
            .withColumn("sign", lit(1))
            .union(self.lost().withColumn("sign", lit(-1)))
        )

    def _newly_superseded(self) -> DataFrame:
        """Return the rows superseded in retained folders since the checkpoint.

        A rewrite of the superseded-rows table repeats earlier entries, so those are excluded.
        """
        superseded_table = get_superseded_table_name(self.table)
        superseded_df = self.store.read_folders(
            superseded_table, self._superseded_since
        ).filter(col("folder").isin(*self._staying))
        if rewritten_folders := self._superseded_before.difference(
            self.store.folders(superseded_table)
        ):
            return superseded_df.join(
                self.store.read_folders(superseded_table, rewritten_folders),
                ROW_ADDRESS,
                "left_anti",
            )
        return superseded_df

    def _plain(self, df: DataFrame) -> DataFrame:
        partition_column = self.store.partition_column(self.table)
        return df.drop(partition_column) if partition_column else df


def read_changes_since_checkpoint(
    store: Store, consumer: str, table: str
) -> TableChanges:
    """Return the changes since ``consumer`` last committed ``get_checkpoint_marks``, or the whole table on first read."""
    return TableChanges(store, table, store.mark(f"read:{consumer}:{table}", []))


def get_checkpoint_marks(
    store: Store, consumer: str, *tables: str
) -> dict[str, list[str]]:
    """Return the marks that checkpoint ``consumer`` at the current position of each table."""
    return {f"read:{consumer}:{table}": store.position(table) for table in tables}
