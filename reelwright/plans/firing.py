"""Rule run execution: record the run, select its audience, apply the caps, and commit the outcome."""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, UnknownException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.functions.common import evaluate_once
from reelwright.operators import dispatch
from reelwright.operators.dispatch import DAILY_CAP, AudienceSize, Rule
from reelwright.operators.keyed import union_all
from reelwright.operators.rule_sql import RuleError, extract_audience, run_query
from reelwright.plans.warehouse import TABLE_SPECS, Warehouse
from reelwright.session import (
    map_in_parallel,
    create_isolated_session,
    create_small_df,
    materialize,
    run_concurrently,
)
from reelwright.sources.run_ledger import RuleRun, RunLedger
from reelwright.sources.store import Store

MISSING_TEMPLATE_ERROR = "The rule has no active template."
AUDIENCE_SCHEMA = "user_id STRING, source_rows BIGINT, context STRING"
# SQLSTATE classes for query errors: unsupported feature, cardinality, data, syntax, limit exceeded, user-raised.
QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")

Audiences = Mapping[Rule, DataFrame | RuleError]


def sql_audiences(warehouse: Warehouse, rules: Sequence[Rule]) -> Audiences:
    """Run and materialize each rule's SQL, so that one failing rule does not affect the others.

    The SQL runs in an isolated session, where the events and the warehouse tables referenced by
    the rules are registered after a refresh. Cluster and storage failures are not rule errors:
    they are re-raised, which leaves the runs open for recovery.
    """
    store, as_of = warehouse.store, warehouse.as_of
    referenced_tables = {
        token for rule in rules for token in re.findall(r"\w+", rule.sql_query.lower())
    } & TABLE_SPECS.keys()
    warehouse.refresh({*referenced_tables, "user_events"})
    session = create_isolated_session(store.spark, {"spark.sql.runSQLOnFiles": "false"})
    Warehouse(Store(session, store.folder.root), warehouse.source_dir, as_of).register(
        referenced_tables
    )

    def select_audience(rule: Rule) -> DataFrame | RuleError:
        try:
            return materialize(
                extract_audience(run_query(session, rule.sql_query, as_of))
            )
        except RuleError as error:
            return error
        except (PySparkException, Py4JJavaError) as error:
            if not _is_query_error(error):
                raise
            cause = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else str(error)
            )
            return RuleError(cause.strip().partition("\n")[0])

    return dict(
        zip(rules, map_in_parallel(session, select_audience, rules), strict=True)
    )


def union_audiences(
    spark: SparkSession, audiences_by_key: Mapping, key_column: str, key_type: str
) -> DataFrame:
    """Union the successful audiences into one DataFrame, adding each one's key as ``key_column``."""
    successful = {
        key: audience
        for key, audience in audiences_by_key.items()
        if isinstance(audience, DataFrame)
    }
    # With a single audience, Spark would constant-fold a plain literal into later joins and eliminate their join key.
    keyed_audiences = [
        audience.withColumn(key_column, evaluate_once(lit(key)))
        for key, audience in successful.items()
    ]
    return union_all(
        [
            create_small_df(spark, [], f"{key_column} {key_type}, {AUDIENCE_SCHEMA}"),
            *keyed_audiences,
        ]
    )


def fire(
    ledger: RunLedger,
    runs: list[RuleRun],
    select_audiences: Callable[[Sequence[Rule]], Audiences],
    as_of: datetime,
    daily_cap: int = DAILY_CAP,
) -> None:
    """Execute the runs as if sequentially, skipping any that are already closed.

    Dry runs send nothing and are each evaluated against the stored history only. The history,
    tasks and final counts of all runs are written in a single commit.
    """
    runs_by_index = dict(enumerate(ledger.begin(runs, as_of)))
    if not runs_by_index:
        return
    start_time = time.monotonic()
    distinct_rules = list(dict.fromkeys(run.rule for run in runs_by_index.values()))
    history, audiences_by_rule = run_concurrently(
        ledger.store.spark, ledger.history, lambda: select_audiences(distinct_rules)
    )
    audiences = {
        index: audiences_by_rule[run.rule] for index, run in runs_by_index.items()
    }
    rules = {index: run.rule for index, run in runs_by_index.items()}
    live_rules = {
        index: run.rule for index, run in runs_by_index.items() if not run.is_dry_run
    }

    candidates = union_audiences(ledger.store.spark, audiences, "turn", "INT").select(
        "turn", "user_id", "context"
    )
    flagged_users = dispatch.flag_eligible_users(
        candidates, rules, history, as_of, daily_cap
    )
    sizes = dispatch.audience_sizes(flagged_users)
    dispatch_counts, dispatch_writes = {}, []
    if any(sizes[index].unblocked for index in live_rules.keys() & sizes.keys()):
        allocated = materialize(
            dispatch.allocate_dispatches(flagged_users, live_rules, sizes, daily_cap)
        )
        dispatch_counts = dict(allocated.groupBy("turn").count().collect())
        runs_to_send = {
            index: run
            for index, run in runs_by_index.items()
            if index in dispatch_counts and run.rule.has_template
        }
        dispatch_writes = ledger.send(allocated, runs_to_send, as_of)

    duration_ms = int(1000 * (time.monotonic() - start_time))
    records = [
        run.record(
            started_at=as_of,
            finished_at=as_of + timedelta(milliseconds=duration_ms),
            duration_ms=duration_ms,
        )
        | _build_run_outcome(
            run,
            audiences[index],
            sizes.get(index, AudienceSize()),
            dispatch_counts.get(index, 0),
        )
        for index, run in runs_by_index.items()
    ]
    ledger.close(records, *dispatch_writes)


def _build_run_outcome(
    run: RuleRun,
    audience: DataFrame | RuleError,
    size: AudienceSize,
    dispatch_count: int,
) -> dict:
    if isinstance(audience, RuleError):
        return {"status": "failed", "error_text": str(audience)}
    if dispatch_count and not run.rule.has_template:
        return {"status": "failed", "error_text": MISSING_TEMPLATE_ERROR}
    return {
        "status": "success",
        "matched_users": size.matched,
        "unblocked_users": size.unblocked,
        "after_cap_users": (
            max(0, min(size.unblocked, run.rule.max_users))
            if run.is_dry_run
            else dispatch_count
        ),
        "dispatched_users": dispatch_count,
        "task_id": run.task_id if dispatch_count else None,
    }


def _is_query_error(error: PySparkException | Py4JJavaError) -> bool:
    """Return whether the query itself caused the error.

    Spark has dedicated exception classes for most query errors. A failed job can only be classified by its SQLSTATE.
    """
    sql_states = re.findall(r"SQLSTATE: (\w{5})", str(error))
    if isinstance(error, Py4JJavaError | UnknownException):
        return bool(sql_states) and sql_states[0].startswith(
            QUERY_ERROR_SQLSTATE_CLASSES
        )
    return True
