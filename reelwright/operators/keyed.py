"""Key-based deduplication, top-N and join helpers. Hot keys are reduced map-side, before any shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order_by`` columns."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS winner"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(*[c if c in keys else f"winner.{c}" for c in df.columns])
    )


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    For limits up to 1000, Spark trims every input partition to ``limit`` rows per key before
    the shuffle, so no single task receives all the rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns from ``left``."""
    key_aliases = {key: f"other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
