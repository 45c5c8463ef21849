"""A stored table with a primary key. Key conflicts are resolved on write, so reads need no shuffle."""

import dataclasses
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from reelwright.operators.keyed import get_latest_rows, semi_join, union_all, anti_join
from reelwright.operators.skew import (
    HASH_BYTES,
    SizedDataFrame,
    filter_by_key_hashes,
    hash_keys,
    max_broadcast_bytes,
    materialize_with_size,
    get_shuffle_partitions,
)
from reelwright.session import collect_small, materialize
from reelwright.sources.store import (
    ADDRESS_BYTES,
    MAX_PARTITIONS,
    ROW_FOLDER_EXPR,
    ROW_ADDRESS,
    Store,
    Write,
    append,
    collect_partition_values,
    replace,
    get_superseded_table_name,
)

BUCKET_PREFIX = "bucket_of_"
# Spark pushes an IN filter down to Parquet value by value, enabling page skipping, for up to this many values.
MAX_PUSHDOWN_KEYS = 10
# Write amplification threshold: compact a folder once that copies at most this many rows per dropped row.
COPIES_PER_DROPPED_ROW = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table with last-write-wins upserts; with ``newest_by``, the row with the highest values in those columns wins.

    Rows are partitioned by the SQL expression ``partition_by``, usually a date. Without one, they are
    bucketed by key hash, with the bucket count fixed to the session's shuffle partitions at table creation.

    A row's partition cannot be derived from its key, so an ``indexed`` table maintains an index from key
    hash to partition for partition pruning. Stale index entries slow lookups but never affect correctness.

    If an indexed table also sets ``defers_rewrites``, replaced rows are marked as superseded until their folder
    has enough of them to compact. This avoids a full table rewrite when a load updates a few rows per partition.
    """

    store: Store
    name: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    indexed: bool = False
    defers_rewrites: bool = False

    def exists(self) -> bool:
        return self.store.has(self.name)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.store.read(self.name, partitions).drop(self._column)

    def lookup(self, lookup_keys: SizedDataFrame) -> DataFrame:
        """Return the stored rows that match the given keys."""
        if lookup_keys.is_small or not self._has_index:
            return semi_join(
                self.read(self._partitions_of(lookup_keys)),
                lookup_keys.join_side,
                self.keys,
            )
        # The join will shuffle, so prefilter the stored rows to candidate matches.
        index_matches = materialize_with_size(
            self._index_entries(lookup_keys), ["key_hash"]
        )
        stored_df = self.read(collect_partition_values(index_matches.rows, "stored_in"))
        return semi_join(
            (
                filter_by_key_hashes(stored_df, index_matches, self.keys)
                if index_matches.is_small
                else stored_df
            ),
            lookup_keys.rows,
            self.keys,
        )

    def overwrite(self, df: DataFrame) -> Write:
        """Build a write that replaces the table's contents with ``df``."""
        return self._write(df, lambda folder: True, "replace", df)

    def insert(self, df: DataFrame) -> Write:
        """Build a write that appends rows whose keys are known to be new."""
        return self._write(df, lambda folder: False, "append", df)

    def upsert(
        self,
        updates_df: DataFrame,
        scope: SizedDataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> Write:
        """Build a write that inserts or replaces whole rows. Only folders containing a replaced key are rewritten.

        ``scope`` holds all affected keys; those with no row in ``updates_df`` are deleted. ``partitions``
        restricts the search and must include every partition that stores one of those keys.
        """
        if not self.exists():
            return self.overwrite(
                materialize(updates_df)
                if self.indexed and scope is None
                else updates_df
            )
        if scope is None:
            scope = materialize_with_size(updates_df, self.keys)
            updates_df = scope.rows
        may_delete = not self.newest_by and updates_df is not scope.rows
        if self.defers_rewrites and self._has_index and not may_delete:
            return self._upsert_deferring(updates_df, scope)
        candidate_folders = self.store.folders(
            self.name, self._partitions_of(scope) if partitions is None else partitions
        )
        if not candidate_folders:
            return self.insert(updates_df)
        key_locations_df = self.store.read_located(self.name, candidate_folders).select(
            *self.keys, "folder"
        )
        affected_folders = collect_partition_values(
            semi_join(key_locations_df, scope.join_side, self.keys), "folder"
        )
        if not affected_folders:
            return self.insert(updates_df)
        merged_df = self.merged(
            self.store.read_live(self.name, affected_folders).drop(self._column),
            updates_df,
            scope,
        )
        return self._write(
            merged_df, affected_folders.__contains__, "append", updates_df
        )

    def upsert_in_place(self, updates_df: DataFrame, scope: SizedDataFrame) -> Write:
        """Build an upsert for keys that determine their partition, searching only those partitions."""
        return self.upsert(
            updates_df, scope, collect_partition_values(scope.rows, self._partition)
        )

    def merged(
        self, stored_df: DataFrame, updates_df: DataFrame, scope: SizedDataFrame
    ) -> DataFrame:
        """Return the result of upserting ``updates_df`` into ``stored_df``."""
        if self.newest_by:
            versions_df = union_all(
                [
                    semi_join(stored_df, scope.join_side, self.keys),
                    updates_df.selectExpr("*", "true AS is_new"),
                ]
            )
            updates_df = get_latest_rows(
                versions_df, self.keys, [*self.newest_by, "is_new"]
            ).drop("is_new")
        return anti_join(stored_df, scope.join_side, self.keys).unionByName(updates_df)

    def _upsert_deferring(self, updates_df: DataFrame, scope: SizedDataFrame) -> Write:
        """Upsert with deferred compaction. Only rows whose hash is in the index are deduplicated, by full key."""
        index_matches = materialize_with_size(self._index_entries(scope), ["key_hash"])
        candidate_folders = self.store.folders(
            self.name,
            (
                ()
                if index_matches.is_empty
                else collect_partition_values(index_matches.rows, "stored_in")
            ),
        )
        if not candidate_folders:
            return self.insert(updates_df)
        stored_df = self.store.read_located(self.name, candidate_folders).drop(
            self._column
        )
        versions_df = union_all(
            [
                stored_df.withColumn("is_new", lit(False)),
                updates_df.withColumn("is_new", lit(True)),
            ]
        )
        latest_first_window = Window.partitionBy(*self.keys).orderBy(
            *map(desc, [*self.newest_by, "is_new"])
        )
        versions_df = filter_by_key_hashes(
            versions_df, index_matches, self.keys
        ).withColumn("wins", row_number().over(latest_first_window) == 1)
        versions_df = materialize(versions_df)
        latest_updates_df = versions_df.filter("is_new AND wins").select(
            *updates_df.columns
        )
        inserts_df = filter_by_key_hashes(
            updates_df, index_matches, self.keys, "left_anti"
        ).union(latest_updates_df)
        return self._supersede(
            versions_df.filter("NOT is_new AND NOT wins").drop("is_new", "wins"),
            inserts_df,
        )

    def _supersede(self, superseded_df: DataFrame, inserts_df: DataFrame) -> Write:
        """Build a write that inserts rows and removes superseded ones, using tombstones or folder compaction."""
        store = self.store
        tombstone_table = get_superseded_table_name(self.name)
        tombstones_df = (
            superseded_df.unionByName(store.read(tombstone_table))
            if store.has(tombstone_table)
            else superseded_df
        )
        tombstone_counts = _count_rows_per_folder(tombstones_df)
        live_folder_counts = {
            folder: tombstone_counts[folder]
            for folder in store.folders(self.name)
            if folder in tombstone_counts
        }
        if not live_folder_counts:
            return self.insert(inserts_df)
        folders_to_compact = self._due_folders(live_folder_counts)
        deferred_folders = live_folder_counts.keys() - folders_to_compact
        output_df = inserts_df
        if folders_to_compact:
            dropped_addresses = materialize_with_size(
                superseded_df.filter(col("folder").isin(*folders_to_compact)).select(
                    *ROW_ADDRESS
                )
            )
            retained_df = store.read_located(self.name, folders_to_compact).join(
                dropped_addresses.join_side, ROW_ADDRESS, "left_anti"
            )
            output_df = inserts_df.union(retained_df.select(*inserts_df.columns))
        write = self._write(
            output_df, folders_to_compact.__contains__, "append", inserts_df
        )
        if deferred_folders == tombstone_counts.keys():
            tombstone_write = append(tombstone_table, superseded_df)
        elif deferred_folders or store.folders(tombstone_table):
            tombstone_write = replace(
                tombstone_table,
                (
                    tombstones_df.filter(col("folder").isin(*deferred_folders))
                    if deferred_folders
                    else None
                ),
            )
        else:
            return write
        return dataclasses.replace(
            write,
            also=[*write.also, tombstone_write],
            marks={tombstone_table: sum(map(live_folder_counts.get, deferred_folders))},
        )

    def _due_folders(self, tombstone_counts: dict[str, int]) -> set[str]:
        """Select folders to compact from their tombstone counts. The remaining tombstones must fit in a broadcast."""
        row_folders_df = self.store.read_folders(
            self.name, tombstone_counts
        ).selectExpr(f"{ROW_FOLDER_EXPR} AS folder")
        write_amplification = {
            folder: row_count / tombstone_counts[folder] - 1
            for folder, row_count in _count_rows_per_folder(row_folders_df).items()
        }
        folders_to_compact = set()
        remaining_tombstones = sum(tombstone_counts.values())
        max_tombstones = max_broadcast_bytes(row_folders_df) // ADDRESS_BYTES
        for folder in sorted(write_amplification, key=write_amplification.get):
            if (
                write_amplification[folder] <= COPIES_PER_DROPPED_ROW
                or remaining_tombstones > max_tombstones
            ):
                folders_to_compact.add(folder)
                remaining_tombstones -= tombstone_counts[folder]
        return folders_to_compact

    @property
    def _has_index(self) -> bool:
        return self.indexed and self.store.has(self._index)

    @property
    def _column(self) -> str:
        default_column = (
            "period"
            if self.partition_by
            else f"{BUCKET_PREFIX}{get_shuffle_partitions(self.store.spark)}"
        )
        return self.store.partition_column(self.name) or default_column

    @property
    def _partition(self) -> str:
        return (
            self.partition_by
            or f"int(pmod({self._key_hash}, {self._column.removeprefix(BUCKET_PREFIX)}))"
        )

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    @property
    def _index(self) -> str:
        return f"{self.name}_keys"

    def _partitions_of(self, keys: SizedDataFrame) -> set[str] | None:
        """Return the partitions that may contain the given keys, or None to scan all partitions."""
        if keys.is_empty:
            return set()
        if self._has_index:
            return collect_partition_values(self._index_entries(keys), "stored_in")
        likely_hits_all_buckets = keys.count > 10 * len(
            self.store.partitions(self.name)
        )
        return (
            None
            if self.partition_by or likely_hits_all_buckets
            else collect_partition_values(keys.rows, self._partition)
        )

    def _index_entries(self, keys: SizedDataFrame) -> DataFrame:
        index_df = self.store.read(self._index)
        hashes_df = hash_keys(keys.rows, self.keys)
        if keys.count <= MAX_PUSHDOWN_KEYS:
            return index_df.filter(
                index_df.key_hash.isin([row.key_hash for row in hashes_df.collect()])
            )
        return index_df.join(
            SizedDataFrame(hashes_df, keys.count, keys.count * HASH_BYTES).join_side,
            "key_hash",
            "left_semi",
        )

    def _write(
        self,
        df: DataFrame,
        should_drop_folder: Callable[[str], bool],
        kind: str,
        new_rows_df: DataFrame,
    ) -> Write:
        """Build the table and index writes. An index must cover the whole table, so only a full write creates one."""
        index_writes = []
        is_full_write = kind == "replace" or not self.exists()
        if self.indexed and (is_full_write or self.store.has(self._index)):
            index_entries_df = new_rows_df.selectExpr(
                f"{self._key_hash} AS key_hash", f"{self._partition} AS stored_in"
            )
            index_writes = [
                Write(
                    self._index,
                    index_entries_df.hint("rebalance"),
                    None,
                    lambda _: is_full_write,
                    kind,
                    ["key_hash"],
                )
            ]
        partitioned_df = df.selectExpr("*", f"{self._partition} AS {self._column}")
        return Write(
            self.name,
            partitioned_df,
            self._column,
            should_drop_folder,
            kind,
            self.sort_by,
            index_writes,
        )


def _count_rows_per_folder(df: DataFrame) -> dict[str, int]:
    return dict(collect_small(df.groupBy("folder").count(), MAX_PARTITIONS, "folders"))
