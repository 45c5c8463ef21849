"""Validate and apply batches of admin calls to a configuration table, such as rules or mailing tasks.

Calls are ordered by ``call_no``. Each gets an ``outcome`` and, if rejected, its validation ``errors``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from reelwright.functions.common import failed_checks
from reelwright.operators.skew import skew_join

CHANNELS = ["email", "ws"]

# Maps a check name to the column it validates and the condition that must hold.
Checks = dict[str, tuple[str, Column]]


def delivery_checks() -> Checks:
    """Return the channel and template checks shared by rules and tasks."""
    return {
        "channel": ("channel", col("channel").isin(CHANNELS)),
        "template": ("msg_template", col("msg_template.is_active")),
    }


def get_failed_checks(
    checks: Checks, edited_columns: Collection[str] | None = None
) -> Column:
    """Return the checks a row fails. For an edit, only non-null values in ``edited_columns`` are checked."""
    if edited_columns is None:
        return failed_checks(
            {name: condition for name, (_, condition) in checks.items()}
        )
    return failed_checks(
        {
            name: isnull(column) | condition
            for name, (column, condition) in checks.items()
            if column in edited_columns
        }
    )


def validate_registrations(
    table: DataFrame,
    calls: DataFrame,
    idempotency_key: str,
    name_column: str,
    errors: Column,
) -> DataFrame:
    """Classify each insert as ``applied``, ``repeated`` or ``refused``.

    A valid call is a repeat if its idempotency key is already in the table or appeared earlier in
    the batch; null keys never match. Any other call must have a unique value in ``name_column``.
    """
    key_checked = _flag_duplicates(
        table,
        calls.withColumn("errors", errors),
        idempotency_key,
        "size(errors) = 0",
        "is_repeat",
    )
    name_checked = _flag_duplicates(
        table,
        key_checked,
        name_column,
        "size(errors) = 0 AND NOT is_repeat",
        "is_taken",
    )
    return (
        name_checked.withColumn(
            "errors", expr(f"if(is_taken, array('{name_column}_taken'), errors)")
        )
        .withColumn(
            "outcome",
            expr(
                "if(size(errors) > 0, 'refused', if(is_repeat, 'repeated', 'applied'))"
            ),
        )
        .drop("is_repeat", "is_taken")
    )


def validate_edits(
    table: DataFrame, edits: DataFrame, key: str, errors: Column
) -> DataFrame:
    """Classify each edit as ``applied`` or ``refused``. An invalid value or unknown key rejects the whole edit."""
    return (
        edits.withColumn("errors", errors)
        .join(table.selectExpr(key, "true AS is_known"), key, "left")
        .withColumn("errors", expr("if(is_known, errors, array('not_found'))"))
        .withColumn("outcome", expr("if(size(errors) > 0, 'refused', 'applied')"))
        .drop("is_known")
    )


def apply_edits(table: DataFrame, validated_edits: DataFrame, key: str) -> DataFrame:
    """Update each row with the latest non-null value per column from its applied edits."""
    edited_columns = [
        name
        for name in table.columns
        if name in validated_edits.columns and name != key
    ]
    latest_values = [
        expr(f"max_by({name}, call_no) FILTER (WHERE {name} IS NOT NULL) AS new_{name}")
        for name in edited_columns
    ]
    updates = (
        validated_edits.filter("outcome = 'applied'").groupBy(key).agg(*latest_values)
    )
    return table.join(updates, key, "left").selectExpr(
        *[
            (
                f"coalesce(new_{name}, {name}) AS {name}"
                if name in edited_columns
                else name
            )
            for name in table.columns
        ]
    )


def _flag_duplicates(
    table: DataFrame, calls: DataFrame, column: str, condition: str, flag_column: str
) -> DataFrame:
    """Flag calls matching ``condition`` whose ``column`` value is already in the table or an earlier matching call."""
    existing_values = table.selectExpr(column, "true AS is_stored")
    all_values = (
        calls.filter(condition)
        .select(column, "call_no")
        .unionByName(existing_values, allowMissingColumns=True)
    )
    first_seen = all_values.groupBy(column).agg(
        F.max("is_stored").alias("is_stored"), F.min("call_no").alias("first_call")
    )
    is_duplicate = expr(
        f"({condition} AND (is_stored OR call_no > first_call)) IS TRUE"
    )
    return (
        skew_join(calls, first_seen, column, "left")
        .withColumn(flag_column, is_duplicate)
        .drop("is_stored", "first_call")
    )
