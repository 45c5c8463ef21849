"""Shared helpers for the corpus operators: Python worker setup, size-bounded Arrow batches and staging tables."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelwright.session import (
    configure,
    new_scratch_path,
    ship_library,
    temporary_settings,
)
from reelwright.sources.files import Folder

# Size limits for the Arrow batches Spark sends to a Python worker, and for the text a worker processes at once.
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**19
ROWS_PER_BATCH = 10_000
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set the Arrow batch size limit if it is not already configured."""
    configure(spark).conf.set(
        MAX_BATCH_BYTES_CONF, spark.conf.get(MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )
    ship_library(spark)


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to read in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_text_batches(
    spark: SparkSession, func: Callable[[pa.Array], Iterable], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. ``func`` takes a slice of texts and returns one value per text."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(list(func(text_slice)), arrow_type)
                for text_slice in slice_texts(texts)
            ]
        )

    return map_slices(sanitize_text())


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split the array into consecutive slices of whole texts, each at most ``max_bytes`` plus one text in size."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(pc.binary_length(texts), max_bytes)
    )


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Return consecutive row slices whose total size, excluding each slice's first row, is at most ``limit``."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    return starmap(
        slice, pairwise([0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(sizes)])
    )


def with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing unused worker memory to the OS before the first and after the last."""
    _release_unused_memory()
    yield from batches
    _release_unused_memory()


def rows_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the resulting tuples. Suits processing one text at a time."""
    prepare_workers(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            output_rows = (row for values in rows_in(batch) for row in func(*values))
            while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(map_batches, schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back, so that it survives executor loss.

    Unlike a checkpoint, the staging table is compressed and supports column pruning. Upstream shuffle
    files are cleaned up immediately, and the table itself is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with temporary_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path, compression="zstd")
    Folder(spark, path).remove_at_exit("")
    return spark.read.schema(df.schema).parquet(path)


def _release_unused_memory() -> None:
    """Release unused memory from Arrow's own pool and from the C heap, where NumPy and the tokenizers allocate."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
