"""Spark session configuration, the shared scratch directory, and helpers for running actions concurrently."""

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelwright.sources.files import Folder

# Settings the jobs depend on, applied to any session passed to them.
REQUIRED_SETTINGS = {
    # All day, hour and week boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike Spark's default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # A long-running stream would otherwise keep every batch's checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single batch or pass generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARALLEL_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_contexts_with_library = WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelwright").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        # In local mode, the default of 200 shuffle partitions only creates more streaming state files.
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the SQL settings of ``spark`` plus ``settings``. Temporary views are not shared."""
    session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_settings | settings).items():
        session.conf.set(key, value)
    return configure(session)


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings temporarily, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so Python workers on the executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write_bytes("reelwright-workers.zip", zip_buffer.getvalue())
    folder.remove_at_exit("")
    spark.sparkContext.addPyFile(folder.path("reelwright-workers.zip"))
    _contexts_with_library.add(spark.sparkContext)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="reelwright-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return os.path.join(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so it is computed once and survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def iter_partitions(df: DataFrame, partition_expr: Column) -> Iterator[DataFrame]:
    """Yield one DataFrame per integer value of ``partition_expr``, in ascending order.

    The data is written once, partitioned by that value, so each DataFrame scans only its own partition.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "parts"))
    df.withColumn("part_no", partition_expr).write.partitionBy("part_no").parquet(
        folder.root
    )
    folder.remove_at_exit("")
    for part_no in sorted(
        int(name.partition("=")[2]) for name in folder.partitions("")
    ):
        yield df.sparkSession.read.schema(df.schema).parquet(
            folder.path(f"part_no={part_no}")
        )


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as rules or dates, to the driver; raise if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, so that small jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_in_parallel(spark, lambda step: step(), steps)


def create_small_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows. Missing values become null."""
    struct_type = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
