"""Jobs that maintain the rule table and the dispatch history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from reelwright.clock import DEFAULT_AS_OF, utc_date
from reelwright.functions.times import week_start
from reelwright.operators import rule_admin
from reelwright.operators.keyed import union_all
from reelwright.session import create_small_df, materialize
from reelwright.sources.kept_tables import (
    current_table,
    read_current_tables,
    kept_table,
    open_stored_table,
)
from reelwright.sources.run_ledger import (
    CLOSED_RUNS,
    HISTORY_TABLE,
    OPEN_RUNS,
    STATES_TABLE,
    RunLedger,
)
from reelwright.sources.store import Store, replace, replace_partitions

RULES_TABLE = "alert_rules"
WEEK = timedelta(days=7)


def rule_validation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate every rule with the registration checks, without running its SQL."""
    rules = current_table(Store(spark, target_dir), source_dir, RULES_TABLE)
    return rules.select("rule_code", rule_admin.rule_errors().alias("errors"))


def rule_overview(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return every rule with its effective status and its dispatch count for the last 24 hours."""
    return rule_admin.build_rule_overview(
        *read_current_tables(
            Store(spark, target_dir), source_dir, RULES_TABLE, HISTORY_TABLE
        ),
        as_of,
    )


def rule_run_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List the runs of every rule, newest first."""
    return rule_admin.build_run_history(
        RunLedger(Store(spark, target_dir), source_dir).all_runs()
    )


def audit_runs(store: Store, source_dir: str, as_of: datetime) -> DataFrame:
    """Return each stored run's counts, task and outcome, joined with its rule's state. No rules are executed."""
    ledger = RunLedger(store, source_dir)
    overview = rule_admin.build_rule_overview(
        ledger.rules, current_table(store, source_dir, HISTORY_TABLE), as_of
    )
    return (
        ledger.own_runs()
        .join(ledger.stored(STATES_TABLE), "rule_id", "left")
        .join(overview, "rule_code", "left")
        .select(
            "rule_code",
            "run_id",
            "status",
            "matched_users",
            "dispatched_users",
            "task_id",
            "finished_at",
            "error_text",
            "last_run_at",
            "sent_last_24h",
            "validation_errors",
        )
    )


def patch_rules(
    store: Store, source_dir: str, registrations: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply registrations, then edits; store the rules and the rejected calls.

    Returns the stored rules with the ``outcome`` of their last edit, or null if they had none.
    """
    table = kept_table(store, source_dir, RULES_TABLE)
    registered_rules, registrations = rule_admin.register_rules(
        table.read(), registrations
    )
    edited_rules, edits = rule_admin.edit_rules(materialize(registered_rules), edits)
    calls = union_all(
        call_results.selectExpr(
            f"'{kind}' AS kind", "call_no", "rule_code", "outcome", "errors"
        )
        for kind, call_results in {"register": registrations, "edit": edits}.items()
    )
    store.commit(
        table.overwrite(edited_rules),
        replace("refused_rule_calls", calls.filter("outcome = 'refused'")),
    )
    latest_outcomes = edits.groupBy("rule_code").agg(
        max_by("outcome", "call_no").alias("outcome")
    )
    return table.read().join(latest_outcomes, "rule_code", "left")


def rule_delete_cascade(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    condition: str = "NOT is_enabled",
) -> DataFrame:
    """Delete the rules matching a SQL condition along with their runs and history; return deletion counts per rule."""
    store = Store(spark, target_dir)
    table = kept_table(store, source_dir, RULES_TABLE)
    ledger = RunLedger(store, source_dir)
    rules = table.read()
    runs = ledger.own_runs()
    history = ledger.history()

    def exclude_deleted_rules(df: DataFrame) -> DataFrame:
        return df.join(
            rules.filter(condition).select("rule_id"), "rule_id", "left_anti"
        )

    store.commit(
        table.overwrite(exclude_deleted_rules(rules)),
        open_stored_table(store, HISTORY_TABLE).overwrite(
            exclude_deleted_rules(history)
        ),
        *[
            replace(name, exclude_deleted_rules(store.read(name)))
            for name in (OPEN_RUNS, CLOSED_RUNS, STATES_TABLE)
            if store.has(name)
        ],
    )
    partial_counts = union_all(
        [
            rules.selectExpr(
                "rule_id",
                "rule_code",
                f"({condition}) AS deleted",
                "array_size(runs) AS runs",
            ),
            runs.filter("entry_no = 0").selectExpr("rule_id", "1 AS runs"),
            history.selectExpr("rule_id", "1 AS before"),
            ledger.history().selectExpr("rule_id", "1 AS after"),
        ]
    )
    return partial_counts.groupBy("rule_id").agg(
        F.max("rule_code").alias("rule_code"),
        expr("max(deleted) IS TRUE AS deleted"),
        expr("if(max(deleted), coalesce(sum(runs), 0), 0) AS runs_deleted"),
        expr("count(before) - count(after) AS dispatches_deleted"),
        count("after").alias("dispatches_left"),
    )


def dispatch_retention(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = 90,
) -> DataFrame:
    """Drop weekly dispatch history partitions that ended before the retention period; return row counts per week.

    Directories written by an earlier run are removed from the table but stay on disk; ``sources.expiry`` lists them.
    """
    store = Store(spark, target_dir)
    week_col = week_start("sent_at").alias("week_start")
    history = kept_table(store, source_dir, HISTORY_TABLE)
    counts_before = materialize(
        history.read().groupBy(week_col).agg(count("*").alias("rows_before"))
    )
    cutoff_date = utc_date(as_of) - timedelta(days=retention_days) - WEEK
    expired_partitions = [
        partition
        for partition in store.partitions(HISTORY_TABLE)
        if date.fromisoformat(partition) <= cutoff_date
    ]
    if expired_partitions:
        store.commit(replace_partitions(HISTORY_TABLE, expired_partitions, None))
        store.sweep()
    this_week = utc_date(as_of) - timedelta(days=utc_date(as_of).weekday())
    upcoming_weeks = create_small_df(
        spark,
        [{"week_start": this_week}, {"week_start": this_week + WEEK}],
        "week_start DATE",
    )
    retained_rows = history.read().select(week_col, lit(1).alias("kept"))
    return (
        union_all([counts_before, upcoming_weeks, retained_rows])
        .groupBy("week_start")
        .agg(
            expr("coalesce(sum(rows_before), 0) AS rows_before"),
            count("kept").alias("rows_after"),
        )
        .select(
            "week_start",
            "rows_before",
            (col("week_start") <= cutoff_date).alias("dropped"),
            "rows_after",
        )
    )
