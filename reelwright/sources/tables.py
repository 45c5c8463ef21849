"""Readers for the source tables: one Parquet file or folder per table, named ``<table>.parquet``."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.session import configure
from reelwright.sources.files import Folder
from reelwright.sources.schemas import SCHEMAS

BATCH_BYTES = 2**30


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(_get_table_path(source_dir, name))
    )


def read_files(
    spark: SparkSession, source_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given files of a source table stored as a folder."""
    options = {"basePath": _get_table_path(source_dir, name)} if paths else {}
    return (
        configure(spark).read.schema(SCHEMAS[name]).options(**options).parquet(*paths)
    )


def read_table_for_parsing(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Read a source table whose rows are expensive to parse.

    A single file may hold only one row group and run as one task, so it is repartitioned first.
    """
    df = read_table(spark, source_dir, name)
    is_single_file = Folder(spark, source_dir).is_file(f"{name}.parquet")
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_single_file else df
    )


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the given order."""
    return [read_table(spark, source_dir, name) for name in names]


def stream_table(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a source table in place, oldest file first, in batches of up to ``batch_bytes`` (at least one file)."""
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    if not Folder(spark, source_dir).is_file(f"{name}.parquet"):
        # By default, Spark would skip a file that is moved in a week after it was written.
        return reader.option("maxFileAge", "36500d").parquet(
            _get_table_path(source_dir, name)
        )
    # The file stream source accepts a folder or a glob pattern, but not a plain file path.
    return reader.parquet(_get_table_path(source_dir, f"{{{name}}}")).repartition(
        spark.sparkContext.defaultParallelism
    )


def get_table_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a version string that changes when a single-file table is rewritten, or an empty string for a folder."""
    folder = Folder(spark, source_dir)
    return folder.stamp(f"{name}.parquet") if folder.is_file(f"{name}.parquet") else ""


def list_table_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """List the ``path``, size and modification time of a table's files, in parallel and without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_get_table_path(source_dir, name))
    )
    return files.select("path", "length", "modificationTime")


def get_table_fingerprint(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever one of a table's files is added, removed or rewritten."""
    if version := get_table_version(spark, source_dir, name):
        return version
    return str(
        list_table_files(spark, source_dir, name)
        .selectExpr("bit_xor(xxhash64(*))")
        .first()[0]
    )


def _get_table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")
