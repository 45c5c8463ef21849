"""Parquet tables with atomic multi-table commits.

Spark's built-in overwrite deletes a folder before rewriting it, and cannot span two tables.
Here every write goes to a new folder, and a small manifest file then lists the folders that
make up each table. A job that fails before the manifest is written has no visible effect::

    <root>/commits/0000000007.json
    <root>/<table>/write=<id>/[tasks=<n>/<column>=<value>/]part-*.parquet

To avoid rewriting whole folders when only a few rows are replaced, those rows can be recorded as
positional deletes in the table ``<table>_superseded``. Reads filter them out (merge-on-read).
"""

import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.operators.skew import ROW_OVERHEAD_BYTES, SizedDataFrame
from reelwright.session import (
    collect_small,
    configure,
    map_in_parallel,
    new_scratch_path,
)
from reelwright.sources.files import Folder

MAX_PARTITIONS = 1_000_000
# Number of appends that triggers compaction, and the maximum number of tasks that write to one folder.
MAX_APPENDS, TASKS_PER_FOLDER = 32, 64
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The tables consist mostly of hex IDs, which Spark's default codec cannot compress.
COMPRESSION = "zstd"
# A row's file path ends with the table, write, task group, partition and file name.
ROW_FOLDER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -5), '/', 4)"
)
ROW_ADDRESS = ["file_id", "row_no"]
ADDRESS_BYTES = ROW_OVERHEAD_BYTES + 16
_locks: dict[tuple[str, str], threading.Lock] = {}


class ConcurrentCommitError(RuntimeError):
    """Another writer changed the same table or mark since this store was opened."""


@dataclass(frozen=True, eq=False)
class Write:
    """One table's part of a commit: the rows to add, the folders to drop, and any dependent writes in ``also``."""

    table: str
    rows: DataFrame | None
    partition_by: str | None
    drops: Callable[[str], bool]
    kind: str = "replace"
    sort_by: Sequence[str] = ()
    also: Sequence["Write"] = ()
    marks: dict[str, Any] = field(default_factory=dict)
    rebalance: bool = True

    def unshuffled(self) -> "Write":
        """Return a copy that skips the rebalance shuffle, so each task writes one file per partition it touches."""
        return dataclasses.replace(self, rebalance=False)


def replace(
    table: str, rows: DataFrame | None, partition_by: str | None = None
) -> Write:
    """Build a write that overwrites a table with ``rows``; ``None`` truncates it."""
    return Write(table, rows, partition_by, lambda folder: True)


def append(table: str, rows: DataFrame, partition_by: str | None = None) -> Write:
    """Build a write that appends rows to a table, creating the table if needed."""
    return Write(table, rows, partition_by, lambda folder: False, "append")


def replace_partitions(
    table: str,
    partition_values: Collection[str],
    rows: DataFrame | None,
    partition_by: str | None = None,
) -> Write:
    """Build a write that overwrites only the given partitions with ``rows``; ``None`` drops them."""
    return Write(
        table,
        rows,
        partition_by,
        lambda folder: partition_of(folder) in partition_values,
    )


def get_superseded_table_name(table: str) -> str:
    """Return the name of a table's positional delete table, which is also the mark that holds its row count."""
    return f"{table}_superseded"


def collect_partition_values(rows: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values of ``rows``. Partition columns are dates or small numbers."""
    distinct_rows = collect_small(
        rows.selectExpr(f"string({column})").distinct(), MAX_PARTITIONS, "partitions"
    )
    return {NULL_PARTITION if value is None else value for (value,) in distinct_rows}


class Store:
    """A snapshot of the tables under one root, taken when the store is opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self.version, self._state = self._latest(known=0)
        self._own_folders: set[str] = set()

    def reopen(self) -> None:
        """Refresh the snapshot to include commits from other writers."""
        self.version, self._state = self._latest(self.version)

    def lock(self, name: str) -> threading.Lock:
        """Return the lock that serializes the named operation on this store across this process's threads."""
        return _locks.setdefault((self.folder.root, name), threading.Lock())

    def tables(self) -> set[str]:
        return set(self._state["tables"])

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a mark: a small metadata value saved with a commit, such as a load's progress."""
        return self._state["marks"].get(name, default)

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the folders of a table, or of the given partitions, relative to the root."""
        folders = self._state["tables"][table]["folders"] if self.has(table) else []
        return [
            folder
            for folder in folders
            if partitions is None or partition_of(folder) in partitions
        ]

    def partition_column(self, table: str) -> str | None:
        return self._state["tables"][table]["partition_by"] if self.has(table) else None

    def partitions(self, table: str) -> set[str]:
        """Return the partition values of a partitioned table as strings."""
        return {partition_of(folder) for folder in self.folders(table)}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or the given partitions. Later commits do not affect the DataFrame."""
        return self.read_live(table, self.folders(table, partitions))

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read all rows in the given folders, including superseded rows."""
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        reader = self.spark.read.schema(schema)
        paths = map(self.folder.path, sorted(folders))
        if not (folders and self.partition_column(table)):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.folder.path(table))
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_live(
        self,
        table: str,
        folders: Collection[str],
        superseded_folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read folders, excluding the rows listed in ``superseded_folders`` (by default, all now superseded)."""
        superseded_folders = (
            self.folders(get_superseded_table_name(table))
            if superseded_folders is None
            else superseded_folders
        )
        if not (folders and superseded_folders):
            return self.read_folders(table, folders)
        return self._located(table, folders, superseded_folders).drop(
            "folder", *ROW_ADDRESS
        )

    def read_located(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read folders of a partitioned table, adding each row's ``folder`` and ``ROW_ADDRESS`` columns."""
        return self._located(
            table, folders, self.folders(get_superseded_table_name(table))
        )

    def position(self, table: str) -> list[str]:
        """List the data and positional delete folders that define a table's current snapshot."""
        return self.folders(table) + self.folders(get_superseded_table_name(table))

    def commit(self, *writes: Write, marks: dict[str, Any] | None = None) -> None:
        """Execute the writes, one per table, then publish them and the marks atomically."""
        writes = [part for write in writes for part in (write, *write.also)]
        marks = {
            name: value for write in writes for name, value in write.marks.items()
        } | (marks or {})
        folders_by_write = dict(
            zip(
                writes,
                map_in_parallel(self.spark, self._write_rows, writes),
                strict=True,
            )
        )
        with self.lock("commits"):
            tables = {
                write.table: self._entry_after(write, folders)
                for write, folders in folders_by_write.items()
            }
            changes = {"tables": tables, "marks": marks}
            version, latest = self._latest(self.version)
            if any(
                latest[kind].get(name) != self._state[kind].get(name)
                for kind in changes
                for name in changes[kind]
            ):
                raise ConcurrentCommitError(
                    f"Another writer has overtaken this one in {self.folder.root}."
                )
            dropped = [
                folder
                for write in writes
                for folder in self.folders(write.table)
                if write.drops(folder)
            ]
            manifest = {kind: latest[kind] | changes[kind] for kind in changes} | {
                "retired": dropped
            }
            self.folder.publish_text(
                _get_commit_path(version + 1), json.dumps(manifest)
            )
            self.version, self._state = version + 1, {
                kind: self._state[kind] | changes[kind] for kind in changes
            }
            self._own_folders.update(*folders_by_write.values())
        for write in writes:
            self.merge_appends(write.table, write.sort_by)

    def save(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(replace(table, rows, partition_by))
        return self.read(table)

    def merge_appends(self, table: str, sort_by: Sequence[str] = ()) -> None:
        """Compact a table's appends into one write once there are ``MAX_APPENDS``. It is not compacted again."""
        append_folders = {
            folder for folder in self.folders(table) if "/write=append-" in folder
        }
        if len({folder.split("/")[1] for folder in append_folders}) >= MAX_APPENDS:
            rows = self.read_live(table, append_folders).hint("rebalance")
            self.commit(
                Write(
                    table,
                    rows,
                    self.partition_column(table),
                    append_folders.__contains__,
                    sort_by=sort_by,
                )
            )

    def sweep(self) -> None:
        """Delete unreferenced folders written by this instance. Folders from earlier runs are never deleted."""
        for folder in self._own_folders.difference(
            *map(self.folders, self._state["tables"])
        ):
            self.folder.remove(folder)
            self._own_folders.remove(folder)

    def _located(
        self, table: str, folders: Collection[str], superseded_folders: Collection[str]
    ) -> DataFrame:
        # A file name identifies its write and task but repeats across partitions, so hash the partition value too.
        file_id = (
            f"xxhash64(_metadata.file_name, {self.partition_column(table)}) AS file_id"
        )
        location_exprs = (
            f"{ROW_FOLDER_EXPR} AS folder",
            file_id,
            "_metadata.row_index AS row_no",
        )
        rows = self.read_folders(table, folders).selectExpr("*", *location_exprs)
        if not superseded_folders:
            return rows
        superseded = self.read_folders(
            get_superseded_table_name(table), superseded_folders
        )
        count = self.mark(get_superseded_table_name(table))
        superseded = SizedDataFrame(
            superseded.select(*ROW_ADDRESS), count, count * ADDRESS_BYTES
        )
        return rows.join(superseded.join_side, ROW_ADDRESS, "left_anti")

    def _write_rows(self, write: Write) -> list[str]:
        if write.rows is None:
            return []
        folder = f"{write.table}/write={write.kind}-{uuid.uuid4().hex}"
        if write.partition_by is None:
            rows = (
                write.rows.sortWithinPartitions(*write.sort_by)
                if write.sort_by
                else write.rows
            )
            rows.write.parquet(self.folder.path(folder), compression=COMPRESSION)
            return [folder]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rows = (
            write.rows.hint("rebalance", write.partition_by)
            if write.rebalance
            else write.rows
        )
        partition_cols = ["tasks", write.partition_by]
        rows = rows.selectExpr(
            "*", f"spark_partition_id() DIV {TASKS_PER_FOLDER} AS tasks"
        )
        writer = rows.sortWithinPartitions(
            *partition_cols, *write.sort_by
        ).write.partitionBy(*partition_cols)
        writer.parquet(self.folder.path(folder), compression=COMPRESSION)
        return [
            part
            for group in self.folder.partitions(folder)
            for part in self.folder.partitions(group)
        ]

    def _entry_after(self, write: Write, new_folders: list[str]) -> dict:
        entry = self._state["tables"].get(write.table)
        retained_folders = [
            folder for folder in self.folders(write.table) if not write.drops(folder)
        ]
        if write.rows is not None and not retained_folders:
            entry = {
                "schema": write.rows.schema.jsonValue(),
                "partition_by": write.partition_by,
            }
        elif write.rows is not None:
            stored_types = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(entry["schema"])
            }
            if (dict(write.rows.dtypes), write.partition_by) != (
                stored_types,
                entry["partition_by"],
            ):
                raise ValueError(
                    f"The new rows do not have the columns and partitioning of table {write.table}."
                )
        return entry | {"folders": retained_folders + new_folders}

    def _latest(self, known: int) -> tuple[int, dict]:
        """Return the latest version and its state. Versions have no gaps, so probe from ``known`` in smaller steps."""
        for step in (4096, 64, 1):
            while self.folder.exists(_get_commit_path(known + step)):
                known += step
        return known, (
            json.loads(self.folder.read_text(_get_commit_path(known)))
            if known
            else {"tables": {}, "marks": {}}
        )


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]
