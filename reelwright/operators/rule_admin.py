"""Validate, register, edit and list rules and their runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    forall,
    map_entries,
    regexp_replace,
    rint,
)
from pyspark.sql.types import DataType

from reelwright.functions.common import with_bound_value, evaluate_once
from reelwright.functions.cron import next_time, parse_schedule
from reelwright.functions.json_text import as_number, json_object, members
from reelwright.operators.dispatch import INTERVAL_KEY
from reelwright.operators.edits import (
    Checks,
    apply_edits,
    get_failed_checks,
    delivery_checks,
    validate_edits,
    validate_registrations,
)
from reelwright.operators.ordering import row_number_in_groups
from reelwright.sources.schemas import RUN_STRUCT

CRON_SHAPE_PATTERN = r"\A\S+(?:\s+\S+){4}\z"


def rule_checks() -> Checks:
    """Return the validation checks for a rule's settings. The SQL is checked statically and never executed."""
    sql_without_comments = regexp_replace(
        regexp_replace("sql_query", r"(?s)/\*.*?\*/", " "), r"--[^\n]*", " "
    )

    def is_valid_interval(entry: Column) -> Column:
        days = as_number(entry["value"])
        return (entry["key"] == INTERVAL_KEY) & (days >= 1) & (days == rint(days))

    cap_entries = with_bound_value(
        json_object(col("frequency_cap")), lambda cap: map_entries(members(cap))
    )
    return delivery_checks() | {
        "sql_start": (
            "sql_query",
            sql_without_comments.rlike(r"(?i)\A\s*(?:select|with)(?![\p{L}\p{N}_])"),
        ),
        "sql_multiple": ("sql_query", ~sql_without_comments.rlike(r";\s*[^;\s]")),
        "sql_user_id": ("sql_query", sql_without_comments.rlike("(?i)user_id")),
        "cron": ("cron_expression", col("cron_expression").rlike(CRON_SHAPE_PATTERN)),
        "cap": ("frequency_cap", forall(cap_entries, is_valid_interval)),
        "max_users": ("max_users", col("max_users") >= 1),
    }


def rule_errors() -> Column:
    """Return a column listing the registration checks that a rule fails."""
    return get_failed_checks(rule_checks())


def register_rules(
    rules: DataFrame, registrations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert the valid new rules. ``rule_id`` is the idempotency key, so registering an existing id is a no-op.

    Returns the updated rules, and the registrations with ``outcome`` and ``errors``.
    """
    validated = validate_registrations(
        rules, registrations, "rule_id", "rule_code", rule_errors()
    )
    return (
        rules.unionByName(
            validated.filter("outcome = 'applied'").select(*rules.columns)
        ),
        validated,
    )


def edit_rules(rules: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits by ``rule_code`` in ``call_no`` order; this is also how rules are enabled and disabled.

    Returns the updated rules, and the edits with ``outcome`` and ``errors``.
    """
    validated = validate_edits(
        rules, edits, "rule_code", get_failed_checks(rule_checks(), edits.columns)
    )
    return apply_edits(rules, validated, "rule_code"), validated


def build_rule_overview(
    rules: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each rule with its effective status and its send count for the last 24 hours."""
    recent_send_counts = (
        history.filter(col("sent_at") > as_of - timedelta(hours=24))
        .groupBy("rule_id")
        .count()
    )
    return rules.join(recent_send_counts, "rule_id", "left").selectExpr(
        "rule_code",
        "CASE WHEN NOT is_enabled THEN 'disabled' WHEN status = 'invalid' THEN status ELSE 'active' END"
        " AS effective_status",
        "channel",
        "msg_template.code AS template_code",
        "coalesce(count, 0) AS sent_last_24h",
    )


def get_due_rules(rules: DataFrame, after: datetime, until: datetime) -> DataFrame:
    """Return the rules whose cron schedule fires in (after, until]. Rules with an unparsable schedule are never due."""
    scheduled = rules.withColumn(
        "schedule", evaluate_once(parse_schedule(col("cron_expression")))
    )
    return scheduled.filter(next_time(col("schedule"), after) <= until).drop("schedule")


def rule_runs(rules: DataFrame) -> DataFrame:
    """Explode each rule's nested runs into rows; ``entry_no`` is the run's 1-based position in the array."""
    exploded = rules.selectExpr(
        "rule_id", "rule_code", "posexplode(runs) AS (position, run)"
    ).filter("run IS NOT NULL")
    return exploded.selectExpr(
        "rule_id", "rule_code", "position + 1 AS entry_no", "run.*"
    )


def build_run_history(runs: DataFrame) -> DataFrame:
    """Cast runs to the rule table's run schema and rank them per rule by ``recency``, where 1 is the latest."""
    sort_order = [
        desc_nulls_last("started_at"),
        asc_nulls_last("run_id"),
        "entry_no",
        "is_dry_run",
    ]
    run_columns = [
        col(field.name).try_cast(field.dataType).alias(field.name)
        for field in DataType.fromDDL(RUN_STRUCT)
    ]
    ranked_runs = row_number_in_groups(runs, ["rule_id"], {"place": sort_order})
    return ranked_runs.select("rule_code", expr("int(place) AS recency"), *run_columns)


def rule_states(rules: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each rule's ``validation_errors`` and the start time of its last successful run (``last_run_at``)."""
    last_runs = (
        runs.filter("status = 'success'")
        .groupBy("rule_id")
        .agg(F.max("started_at").alias("last_run_at"))
    )
    return rules.select("rule_id", rule_errors().alias("validation_errors")).join(
        last_runs, "rule_id", "left"
    )


def find_interrupted_runs(
    runs: DataFrame, as_of: datetime, grace_seconds: int = 300
) -> DataFrame:
    """Return the runs still marked as running after the grace period, excluding dry runs."""
    is_stale = col("started_at") < as_of - timedelta(seconds=grace_seconds)
    return runs.filter("status = 'running' AND NOT is_dry_run").filter(is_stale)
