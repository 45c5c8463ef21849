"""Incremental file ingestion: read only the source files that a job has not yet processed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelwright.operators.keyed import anti_join
from reelwright.session import collect_small
from reelwright.sources.store import Store, Write, replace
from reelwright.sources.tables import (
    read_files,
    read_table,
    get_table_version,
    list_table_files,
    get_table_fingerprint,
)

MAX_NEW_FILES = 1_000_000


@dataclass(frozen=True)
class FileBatch:
    """The ``rows`` of new and modified files. Commit ``writes`` and ``marks`` to record the files as processed."""

    rows: DataFrame
    writes: list[Write]
    marks: dict[str, str]


def read_new_files(
    store: Store, source_dir: str, name: str, consumer: str
) -> FileBatch | None:
    """Read the source files added or modified since ``consumer`` last committed, or return None if nothing changed."""
    source_args = (store.spark, source_dir, name)
    processed_files_table = f"{consumer}_source_files"
    mark_key = f"source:{consumer}"
    fingerprint = get_table_fingerprint(*source_args)
    if store.mark(mark_key) == fingerprint:
        return None
    if get_table_version(*source_args):
        return FileBatch(read_table(*source_args), [], {mark_key: fingerprint})
    files_df = list_table_files(*source_args)
    if store.has(processed_files_table):
        new_files = collect_small(
            anti_join(files_df, store.read(processed_files_table), files_df.columns),
            MAX_NEW_FILES,
            "new files",
        )
        df = read_files(*source_args, [file.path for file in new_files])
    else:
        df = read_table(*source_args)
    return FileBatch(
        df, [replace(processed_files_table, files_df)], {mark_key: fingerprint}
    )
