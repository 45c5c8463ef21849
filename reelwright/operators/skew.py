"""Data skew helpers that prevent hot keys from causing straggler tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from reelwright.operators.keyed import semi_join, anti_join
from reelwright.session import SHUFFLE_PARTITIONS_SETTING, materialize

MAX_GROUP_ROWS_SETTING = "spark.reelwright.maxGroupRows"
MAX_BROADCAST_BYTES_SETTING = "spark.reelwright.maxBroadcastBytes"
DEFAULTS = {MAX_GROUP_ROWS_SETTING: 100_000, MAX_BROADCAST_BYTES_SETTING: 32 * 2**20}
# Approximate per-row overhead of a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 48
HASH_BYTES = ROW_OVERHEAD_BYTES + 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def is_empty(self) -> bool:
        return self.count == 0

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast. Always false if the session has broadcasts disabled."""
        broadcast_enabled = not self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return broadcast_enabled and self.size_bytes <= _get_int_setting(
            self.rows, MAX_BROADCAST_BYTES_SETTING
        )

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to use in a join: broadcast if small, otherwise shuffled, with AQE splitting hot keys."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialize_with_size(
    df: DataFrame, joined_columns: Sequence[str] | None = None
) -> SizedDataFrame:
    """Materialize a DataFrame and estimate its size, or that of ``joined_columns``, before a join with a much larger one.

    Otherwise, Spark discovers that a computed side is small only after shuffling the large side
    by its skewed key. Spark also splits a skewed join only if both sides come directly from a
    shuffle, which holds for a materialized side but not for an aggregate on the join key.
    """
    size_exprs = [
        _byte_size_sql(name, dtype)
        for name, dtype in df.dtypes
        if joined_columns is None or name in joined_columns
    ]
    observation = Observation()
    total_bytes = expr(f"sum({ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)})")
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows"), total_bytes.alias("bytes"))
    )
    return SizedDataFrame(
        materialized_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return _get_int_setting(df, MAX_GROUP_ROWS_SETTING)


def max_broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum size, in bytes, of a join side that may be broadcast."""
    return _get_int_setting(df, MAX_BROADCAST_BYTES_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def transform_by_group_size(
    df: DataFrame, group_keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to the rest.

    The groups are counted first, so ``df`` is read more than once; materialize it
    beforehand if it is expensive to compute.
    """
    hot_keys = materialize_with_size(
        df.groupBy(*group_keys).count().filter(f"count > {max_group_rows(df)}")
    )
    if hot_keys.is_empty:
        return small(df)
    return small(anti_join(df, hot_keys.join_side, group_keys)).unionByName(
        large(semi_join(df, hot_keys.join_side, group_keys))
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left`` to a computed ``right``, which is materialized first and broadcast if small."""
    return left.join(
        materialize_with_size(right).join_side,
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def skew_shuffle_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge variant of ``skew_join`` for similarly sized sides.

    ``right`` never passes through the driver, and AQE splits hot keys.
    """
    return left.join(materialize(right).hint("merge"), key, how)


def hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``key_hash``, which is much cheaper to shuffle or broadcast than the key itself."""
    return df.select(xxhash64(*keys).alias("key_hash"))


def filter_by_key_hashes(
    df: DataFrame, hashes: SizedDataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join ``df`` against a set of ``key_hash`` values. Hash collisions can cause false matches."""
    return df.join(
        hashes.join_side.select("key_hash"), xxhash64(*keys) == col("key_hash"), how
    )


def find_common_hashes(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> SizedDataFrame:
    """Return the ``key_hash`` values present in both DataFrames. Only hashes are shuffled or broadcast."""
    return materialize_with_size(
        skew_join(
            hash_keys(large_df, keys),
            hash_keys(small_df, keys),
            "key_hash",
            "left_semi",
        )
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in the much larger ``existing_df``. When few keys overlap, only hashes are shuffled."""
    common_hashes = find_common_hashes(df, existing_df, keys)
    return (
        df
        if common_hashes.is_empty
        else skew_join(
            df,
            filter_by_key_hashes(existing_df.select(*keys), common_hashes, keys),
            keys,
            "left_anti",
        )
    )


def _byte_size_sql(column: str, dtype: str) -> str:
    """Return SQL that estimates a value's size in bytes. Only nested types need to be cast to string to be measured."""
    if dtype in ("string", "binary"):
        return f"coalesce(octet_length(`{column}`), 0)"
    if dtype.startswith(("array", "map", "struct", "variant")):
        return f"coalesce(octet_length(string(`{column}`)), 0)"
    return "8"


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(DEFAULTS[name])))
