"""Exact row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. The ``by_ranges`` operators instead range-partition
the rows across the cluster and apply the group-wide window to only one summary row per partition. The
``in_groups`` operators suit keys such as user ids, where nearly all groups are small: they use a plain window
for those and range partitioning for the rest. ``order_by`` must uniquely order the rows within a group.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    row_number,
)

from reelwright.operators.keyed import null_safe_join
from reelwright.operators.skew import transform_by_group_size, materialize_with_size
from reelwright.session import materialize

SortOrder = Sequence[Column | str]
RunningAggregate = Literal["sum", "max", "min"]

# Each entry is (aggregate function, function combining the preceding partitions' result with the local one).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda prefix, local: coalesce(prefix + local, prefix, local)),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def row_number_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str = "place",
    total: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group (global if ``keys`` is empty) and, optionally, the group size as ``total``."""
    if not keys:
        return row_number_by_ranges(
            df.withColumn("whole", lit(0)), ["whole"], order_by, output_col, total
        ).drop("whole")
    partitioned = _range_partition(df, keys, order_by)
    sizes = partitioned.groupBy(*keys, "slice_no").agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    offsets = sizes.select(
        *keys,
        "slice_no",
        (
            F.sum("size").over(_cumulative_window(keys, ["slice_no"])) - col("last_id")
        ).alias("id_offset"),
        *(
            [F.sum("size").over(Window.partitionBy(*keys)).alias(total)]
            if total
            else []
        ),
    )
    return (
        null_safe_join(
            partitioned, materialize_with_size(offsets).join_side, [*keys, "slice_no"]
        )
        .withColumn(output_col, expr("row_id + id_offset"))
        .drop("slice_no", "row_id", "id_offset")
    )


def row_number_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    orderings: Mapping[str, SortOrder],
    total: str | None = None,
) -> DataFrame:
    """Like ``row_number_by_ranges``, but for mostly small groups. Adds one column per entry in ``orderings``."""
    window = Window.partitionBy(*keys)
    columns = {
        name: row_number().over(window.orderBy(*order_by)).cast("long")
        for name, order_by in orderings.items()
    }
    if total:
        columns[total] = count("*").over(window)

    def number_large_groups(subset: DataFrame) -> DataFrame:
        for index, (name, order_by) in enumerate(orderings.items()):
            subset = row_number_by_ranges(
                subset, keys, order_by, name, None if index else total
            )
        return subset

    return transform_by_group_size(
        df,
        keys,
        small=lambda subset: subset.withColumns(columns),
        large=number_large_groups,
    )


def lag_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` (null for a group's first row) as ``output_col``, for mostly small groups."""

    def lag_large_groups(subset: DataFrame) -> DataFrame:
        numbered = row_number_by_ranges(subset, keys, order_by)
        shifted = numbered.select(
            *keys, (col("place") + 1).alias("place"), col(value_col).alias(output_col)
        )
        return null_safe_join(numbered, shifted, [*keys, "place"], "left").drop("place")

    previous = lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    return transform_by_group_size(
        df,
        keys,
        small=lambda subset: subset.withColumn(output_col, previous),
        large=lag_large_groups,
    )


def running_agg_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_name: RunningAggregate,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's running sum, max or min of ``value_col``, including the current row, as ``output_col``."""
    aggregate, combine = _RUNNING_AGGREGATES[agg_name]
    partitioned = _range_partition(df, keys, order_by)
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        partitioned.groupBy(*keys, "slice_no")
        .agg(aggregate(value_col).alias("carried"))
        .withColumn("carried", aggregate("carried").over(preceding_partitions))
    )
    local_aggs = partitioned.withColumn(
        output_col,
        aggregate(value_col).over(_cumulative_window([*keys, "slice_no"], ["row_id"])),
    )
    return (
        null_safe_join(
            local_aggs,
            materialize_with_size(prefix_aggs).join_side,
            [*keys, "slice_no"],
        )
        .withColumn(output_col, combine(col("carried"), col(output_col)))
        .drop("slice_no", "row_id", "carried")
    )


def running_agg_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_name: RunningAggregate,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Like ``running_agg_by_ranges``, but for mostly small groups."""
    aggregate, _ = _RUNNING_AGGREGATES[agg_name]
    return transform_by_group_size(
        df,
        keys,
        small=lambda subset: subset.withColumn(
            output_col, aggregate(value_col).over(_cumulative_window(keys, order_by))
        ),
        large=lambda subset: running_agg_by_ranges(
            subset, keys, order_by, agg_name, value_col, output_col
        ),
    )


def _cumulative_window(keys: Sequence[str], order_by: SortOrder):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id (``slice_no``) and a ``row_id`` consecutive within it.

    The range bounds are sampled, so the result is materialized: the partition summaries and the
    rows they are joined back to must see the same bounds, even after an executor is lost.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            "monotonically_increasing_id() AS row_id",
        )
    )
