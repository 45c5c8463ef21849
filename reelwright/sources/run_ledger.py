"""Tables written by rule runs: run records, dispatch history, tasks and their recipients."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reelwright.clock import utc_date
from reelwright.functions.ids import derived_uuid
from reelwright.operators.dispatch import Rule
from reelwright.operators.keyed import semi_join, union_all, anti_join
from reelwright.operators.rule_admin import rule_runs, rule_states
from reelwright.session import create_small_df
from reelwright.sources.kept_tables import current_table, kept_table, open_stored_table
from reelwright.sources.schemas import TEMPLATE_STRUCT
from reelwright.sources.store import Store, Write, append, replace

HISTORY_TABLE = "dispatch_history"
TASKS_TABLE = "rule_tasks"
RECIPIENTS_TABLE = "rule_task_recipients"
OPEN_RUNS = "open_rule_runs"
CLOSED_RUNS = "rule_runs"
STATES_TABLE = "rule_states"

RUN_KEY = ["rule_id", "run_id", "entry_no", "is_dry_run"]
RUN_RECORD_SCHEMA = """rule_id STRING, run_id STRING, entry_no INT, is_dry_run BOOLEAN, rule_code STRING,
    started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, duration_ms INT, matched_users BIGINT,
    unblocked_users BIGINT, after_cap_users BIGINT, dispatched_users BIGINT, task_id STRING, error_text STRING"""
SCHEMAS = {
    TASKS_TABLE: f"""task_id STRING, idempotency_key STRING, rule_id STRING, rule_code STRING, run_id STRING,
        channel STRING, params STRING, msg_template {TEMPLATE_STRUCT}, sent_at TIMESTAMP""",
    RECIPIENTS_TABLE: "task_id STRING, user_id STRING, context STRING, sends_today INT, sent_on DATE",
    OPEN_RUNS: RUN_RECORD_SCHEMA,
    CLOSED_RUNS: RUN_RECORD_SCHEMA,
    STATES_TABLE: "rule_id STRING, last_run_at TIMESTAMP, validation_errors ARRAY<STRING>",
}


@dataclass(frozen=True)
class RuleRun:
    """A single execution of a rule. ``entry_no`` disambiguates imported runs with missing or duplicate IDs."""

    rule: Rule
    run_id: str | None
    is_dry_run: bool = False
    entry_no: int = 0

    @property
    def key(self) -> tuple:
        return self.rule.rule_id, self.run_id, self.entry_no, self.is_dry_run

    @property
    def idempotency_key(self) -> str:
        return f"alerting:{self.rule.rule_id}:{self.run_id or ''}"

    @property
    def task_id(self) -> str:
        return str(uuid.uuid5(uuid.NAMESPACE_URL, self.idempotency_key))

    def record(self, **values) -> dict:
        """Build a run table row from this run's key, its rule code and the given column values."""
        return dict(
            zip(RUN_KEY, self.key, strict=True), rule_code=self.rule.rule_code, **values
        )


class RunLedger:
    """Tracks rule runs in a store, in addition to those listed in the rule table. Construction writes nothing.

    A run stays in the small open-runs table until its single final record is appended to the closed-runs table.
    """

    def __init__(self, store: Store, source_dir: str, rules: DataFrame | None = None):
        self.store, self.source_dir = store, source_dir
        self.rules = (
            current_table(store, source_dir, "alert_rules") if rules is None else rules
        )

    def history(self) -> DataFrame:
        """Return the stored dispatch history, which is seeded from the source table."""
        return kept_table(self.store, self.source_dir, HISTORY_TABLE).read()

    def stored(self, table: str, since: str | None = None) -> DataFrame:
        """Read a ledger table, optionally only date partitions from ``since`` on. Empty if it was never written."""
        if not self.store.has(table):
            return create_small_df(self.store.spark, [], SCHEMAS[table])
        return self.store.read(
            table,
            since and {day for day in self.store.partitions(table) if day >= since},
        )

    def own_runs(self) -> DataFrame:
        """Return the runs that were started or resumed in this store."""
        return self.stored(CLOSED_RUNS).unionByName(self.stored(OPEN_RUNS))

    def all_runs(self) -> DataFrame:
        """Return this store's runs plus the runs in the rule table that it has not resumed."""
        own_runs_df = self.own_runs()
        resumed_df = own_runs_df.filter("entry_no > 0").withColumn(
            "status", lit("running")
        )
        return union_all(
            [
                own_runs_df,
                anti_join(
                    rule_runs(self.rules),
                    resumed_df,
                    ["rule_id", "run_id", "is_dry_run", "status"],
                ),
            ]
        )

    def records(self, runs: Iterable[RuleRun]) -> DataFrame:
        """Return the final records of the given runs."""
        return semi_join(
            self.stored(CLOSED_RUNS),
            self._records(run.record() for run in runs),
            RUN_KEY,
        )

    def begin(self, runs: list[RuleRun], as_of: datetime) -> list[RuleRun]:
        """Mark the runs that are not already closed as running and return them."""
        closed_keys = set(
            self.records(runs).select(*RUN_KEY).collect()
            if self.store.has(CLOSED_RUNS)
            else []
        )
        open_runs = [run for run in runs if run.key not in closed_keys]
        if open_runs:
            started_df = self._records(
                run.record(started_at=as_of, status="running") for run in open_runs
            )
            self.store.commit(
                replace(
                    OPEN_RUNS,
                    anti_join(self.stored(OPEN_RUNS), started_df, RUN_KEY).union(
                        started_df
                    ),
                )
            )
        return open_runs

    def close(self, records: Iterable[dict], *dispatch_writes: Write) -> None:
        """Atomically commit the final run records, the updated rule states and the runs' dispatch writes."""
        final_records_df = self._records(records).coalesce(1)
        previous_runs_df = self.stored(STATES_TABLE).selectExpr(
            "rule_id", "last_run_at AS started_at", "'success' AS status"
        )
        self.store.commit(
            append(CLOSED_RUNS, final_records_df),
            replace(
                OPEN_RUNS, anti_join(self.stored(OPEN_RUNS), final_records_df, RUN_KEY)
            ),
            replace(
                STATES_TABLE,
                rule_states(
                    self.rules,
                    union_all(
                        [final_records_df, previous_runs_df, rule_runs(self.rules)]
                    ),
                ),
            ),
            *dispatch_writes,
        )

    def send(
        self, sends_df: DataFrame, runs_by_turn: Mapping[int, RuleRun], as_of: datetime
    ) -> list[Write]:
        """Build the writes for dispatch history and one task per run from (turn, user_id, context, sends_today) rows.

        Recipients are stored in a separate table because an audience is too large for a single task row.
        """
        runs_df = create_small_df(
            self.store.spark,
            (
                run.record(turn=turn, channel=run.rule.channel, key=run.idempotency_key)
                for turn, run in runs_by_turn.items()
            ),
            "turn INT, rule_id STRING, rule_code STRING, run_id STRING, entry_no INT, channel STRING, key STRING",
        ).withColumns({"task_id": derived_uuid("key"), "sent_at": lit(as_of)})
        dispatches_df = sends_df.join(broadcast(runs_df), "turn")
        history_df = dispatches_df.selectExpr(
            "shiftrightunsigned(xxhash64(key, entry_no, user_id), 1) AS dispatch_id",
            "rule_id",
            "user_id",
            "channel",
            "sent_at",
        )
        recipients_df = dispatches_df.selectExpr(
            "task_id",
            "user_id",
            r"if(context RLIKE r'\A\s*\{\s*\}', NULL, context) AS context",
            "sends_today",
        )
        tasks_df = (
            runs_df.drop("turn", "entry_no")
            .distinct()
            .join(self.rules.select("rule_id", "msg_template"), "rule_id")
            .selectExpr(
                "task_id",
                "key AS idempotency_key",
                "rule_id",
                "rule_code",
                "run_id",
                "channel",
                "to_json(struct(rule_code, run_id)) AS params",
                "msg_template",
                "sent_at",
            )
        )
        return [
            open_stored_table(self.store, HISTORY_TABLE).insert(history_df),
            append(
                TASKS_TABLE, anti_join(tasks_df, self.stored(TASKS_TABLE), ["task_id"])
            ),
            append(
                RECIPIENTS_TABLE,
                recipients_df.withColumn("sent_on", lit(utc_date(as_of))),
                "sent_on",
            ),
        ]

    def tasks(self, runs: Iterable[RuleRun]) -> DataFrame:
        """Return the stored tasks of the given runs."""
        return self.stored(TASKS_TABLE).filter(
            col("idempotency_key").isin([run.idempotency_key for run in runs])
        )

    def dispatches(self, runs: Iterable[RuleRun]) -> DataFrame:
        """Return the runs' stored recipients joined with their tasks, pruning partitions before the earliest task."""
        tasks_df = self.tasks(runs)
        min_sent_date = tasks_df.selectExpr("to_date(min(sent_at))").first()[0]
        recipients_df = self.stored(
            RECIPIENTS_TABLE, since=str(min_sent_date or date.max)
        )
        return recipients_df.drop("sent_on").join(tasks_df, "task_id")

    def _records(self, records: Iterable[dict]) -> DataFrame:
        return create_small_df(self.store.spark, records, RUN_RECORD_SCHEMA)
