"""Jobs that run audience rules."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from reelwright.clock import DEFAULT_AS_OF
from reelwright.functions.ids import link_click_id
from reelwright.operators import audiences, dispatch, mailing
from reelwright.operators.cap_audit import find_cap_violations
from reelwright.operators.dispatch import DAILY_CAP, collect_rules
from reelwright.operators.keyed import null_safe_join
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.rule_admin import get_due_rules, find_interrupted_runs
from reelwright.operators.rule_sql import RuleError
from reelwright.plans.firing import Audiences, fire, sql_audiences, union_audiences
from reelwright.plans.mailing import rules_with_templates_in_force
from reelwright.plans.rule_admin import audit_runs
from reelwright.plans.warehouse import TABLE_SPECS, Warehouse
from reelwright.session import create_small_df
from reelwright.sources.kept_tables import read_current_tables, open_stored_table
from reelwright.sources.outbox_tables import add_messages, read_messages_for_runs
from reelwright.sources.run_ledger import RUN_KEY, RuleRun, RunLedger
from reelwright.sources.store import Store

WINBACK_RULE = "lapsed_viewers"
MANUAL_RUN_ID = "manual-1"
# Maximum number of interrupted runs executed together; a larger backlog is processed in several batches.
RECOVERY_BATCH = 200


class RuleRunner:
    """Execute a store's rules at ``as_of``, reading from the warehouse and writing to the run ledger.

    If ``due_minutes`` is set, only rules scheduled within that many minutes before ``as_of`` are loaded.
    ``rules`` overrides the store's rule table.
    """

    def __init__(
        self,
        store: Store,
        source_dir: str,
        as_of: datetime,
        daily_cap: int = DAILY_CAP,
        due_minutes: int = 0,
        rules: DataFrame | None = None,
    ):
        self.as_of, self.daily_cap = as_of, daily_cap
        self.warehouse = Warehouse(store, source_dir, as_of)
        self.ledger = RunLedger(store, source_dir, rules)
        last_tick = as_of - timedelta(minutes=due_minutes)
        self.rules = collect_rules(
            get_due_rules(self.ledger.rules, last_tick, as_of)
            if due_minutes
            else self.ledger.rules
        )

    def fire(self, runs: list[RuleRun]) -> list[RuleRun]:
        """Execute the runs against the audiences selected by their rules' SQL."""
        fire(
            self.ledger,
            runs,
            partial(sql_audiences, self.warehouse),
            self.as_of,
            self.daily_cap,
        )
        return runs

    def tick(
        self,
        rule_code: str | None = None,
        run_id: str | None = None,
        dry_run: bool = False,
    ) -> list[RuleRun]:
        """Execute the given rule, or all enabled rules by default; a dry run also includes disabled rules.

        The default run id is derived deterministically from ``as_of`` and is URL-safe for use in message links.
        """
        if rule_code is None:
            selected_rules = [rule for rule in self.rules if rule.is_enabled or dry_run]
        else:
            selected_rules = [
                rule for rule in self.rules if rule.rule_code == rule_code
            ]
        run_id = run_id or f"tick-{self.as_of.astimezone(UTC):%Y%m%dT%H%M%SZ}"
        return self.fire([RuleRun(rule, run_id, dry_run) for rule in selected_rules])

    def win_back(
        self, rule_code: str, run_id: str, dry_run: bool = False
    ) -> list[RuleRun]:
        """Execute a rule, if it exists, with lapsed viewers as the audience instead of its SQL result."""

        def select_lapsed_viewers(rules: Sequence[dispatch.Rule]) -> Audiences:
            dim_films = TABLE_SPECS["dim_films"].apply(self.warehouse.read, self.as_of)
            viewers = audiences.lapsed_viewers(
                self.warehouse.read("user_events"), dim_films, self.as_of
            )
            return dict.fromkeys(rules, viewers)

        runs = [
            RuleRun(rule, run_id, dry_run)
            for rule in self.rules
            if rule.rule_code == rule_code
        ]
        fire(self.ledger, runs, select_lapsed_viewers, self.as_of, self.daily_cap)
        return runs

    def recover(self, grace_seconds: int) -> DataFrame:
        """Complete runs interrupted by a crash, oldest first; return their keys and ``run_no``."""
        rules_by_id = {rule.rule_id: rule for rule in self.rules}
        interrupted_runs = find_interrupted_runs(
            self.ledger.all_runs().filter(col("rule_id").isin(*rules_by_id)),
            self.as_of,
            grace_seconds,
        )
        order_by = ["started_at", asc_nulls_last("run_id"), "rule_code", "entry_no"]
        backlog = row_number_by_ranges(interrupted_runs, [], order_by).selectExpr(
            "int(place) AS run_no", *RUN_KEY
        )
        for batch_start in range(1, backlog.count() + 1, RECOVERY_BATCH):
            batch = sorted(
                backlog.filter(
                    col("run_no").between(batch_start, batch_start + RECOVERY_BATCH - 1)
                ).collect()
            )
            self.fire(
                [
                    RuleRun(rules_by_id[row.rule_id], row.run_id, entry_no=row.entry_no)
                    for row in batch
                ]
            )
        return backlog

    def write_letters(self, runs: list[RuleRun]) -> DataFrame:
        """Render the tasks of finished runs into the store's outbox, and return those runs' messages."""
        outbox = open_stored_table(self.ledger.store, "outbox_messages")
        tasks = self.ledger.tasks(runs)
        drafts = mailing.draft_rule_messages(
            self.ledger.dispatches(runs), tasks, self.warehouse.read("accounts")
        )
        task_runs = tasks.selectExpr(
            "task_id", "sent_at AS run_at", "rule_code", "run_id"
        )
        add_messages(outbox, task_runs, drafts, self.as_of)
        return read_messages_for_runs(outbox, task_runs).join(
            task_runs, ["task_id", "run_at"]
        )


def rule_audiences(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run every rule's SQL and return the matched users with their context; write failures to ``rule_failures``."""
    store = Store(spark, target_dir)
    warehouse = Warehouse(store, source_dir, as_of)
    audiences_by_rule = sql_audiences(
        warehouse, collect_rules(warehouse.read("alert_rules"))
    )
    audiences_by_code = {
        rule.rule_code: audience for rule, audience in audiences_by_rule.items()
    }
    errors = {
        code: str(result)
        for code, result in audiences_by_code.items()
        if isinstance(result, RuleError)
    }
    failures = [{"rule_code": code, "error": error} for code, error in errors.items()]
    store.save(
        "rule_failures",
        create_small_df(spark, failures, "rule_code STRING, error STRING"),
    )
    return union_audiences(spark, audiences_by_code, "rule_code", "STRING")


def frequency_cap_blocks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
) -> DataFrame:
    """List, per rule, the users currently blocked by the rule's minimum interval or by the daily cap."""
    rules, history = read_current_tables(
        Store(spark, target_dir), source_dir, "alert_rules", "dispatch_history"
    )
    return dispatch.find_capped_users(history, collect_rules(rules), as_of, daily_cap)


def dispatch_cap_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    daily_cap: int = DAILY_CAP,
) -> DataFrame:
    """Find every past dispatch that violated its rule's minimum interval or its user's daily cap."""
    rules, history = read_current_tables(
        Store(spark, target_dir), source_dir, "alert_rules", "dispatch_history"
    )
    return find_cap_violations(history, collect_rules(rules), daily_cap)


def rules_dry_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    rule_code: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate one or all rules without sending, and report audience sizes before and after the caps."""
    runner = RuleRunner(Store(spark, target_dir), source_dir, as_of, daily_cap)
    runs = runner.tick(rule_code, run_id, dry_run=True)
    return runner.ledger.records(runs).select(
        "rule_code",
        "status",
        "matched_users",
        "unblocked_users",
        "after_cap_users",
        "dispatched_users",
    )


def rules_live_tick(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    rule_code: str | None = None,
    run_id: str | None = None,
    due_minutes: int = 0,
) -> DataFrame:
    """Execute all enabled rules in ``rule_code`` order, or trigger one rule manually; return the dispatches.

    To follow each rule's schedule, run this job at a fixed interval and pass that interval as ``due_minutes``.
    """
    runner = RuleRunner(
        Store(spark, target_dir), source_dir, as_of, daily_cap, due_minutes
    )
    runs = runner.tick(rule_code, run_id)
    return runner.ledger.dispatches(runs).select(
        "rule_code", "user_id", "channel", "sent_at", "sends_today"
    )


def rule_run_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    ticks: int = 2,
) -> DataFrame:
    """Execute the enabled rules with run ids ``tick-1``, ``tick-2`` and so on, then audit all runs in the store.

    The second tick shows how much of each audience remains after the caps. With ``ticks=0``, no rules are executed.
    """
    runner = RuleRunner(Store(spark, target_dir), source_dir, as_of, daily_cap)
    for tick_no in range(1, ticks + 1):
        runner.tick(run_id=f"tick-{tick_no}")
    return audit_runs(runner.ledger.store, source_dir, as_of)


def rule_letters(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    rule_code: str | None = None,
    run_id: str | None = None,
    due_minutes: int = 0,
) -> DataFrame:
    """Execute the rules as in ``rules_live_tick`` and add one personalised message per dispatch to the outbox.

    If the store contains templates, each rule uses the current version: an updated template changes
    the rule's messages, and a deactivated template fails its run.
    """
    store = Store(spark, target_dir)
    rules = rules_with_templates_in_force(store, source_dir)
    runner = RuleRunner(store, source_dir, as_of, daily_cap, due_minutes, rules)
    messages = runner.write_letters(runner.tick(rule_code, run_id))
    return messages.select(
        "rule_code", "user_id", "channel", "recipient_address", "subject", "body"
    )


def rule_run_recovery(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    grace_seconds: int = 300,
) -> DataFrame:
    """Complete runs interrupted by a crash, oldest first, keeping their original run ids."""
    runner = RuleRunner(Store(spark, target_dir), source_dir, as_of, daily_cap)
    backlog = runner.recover(grace_seconds)
    return null_safe_join(runner.ledger.own_runs(), backlog, RUN_KEY).select(
        "run_no", "run_id", "rule_code", "status", "matched_users", "dispatched_users"
    )


def rule_run_winback(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    rule_code: str = WINBACK_RULE,
    run_id: str = MANUAL_RUN_ID,
    dry_run: bool = False,
) -> DataFrame:
    """Dispatch to lapsed viewers using a rule's caps and template, idempotently per run id; return the dispatches."""
    runner = RuleRunner(Store(spark, target_dir), source_dir, as_of, daily_cap)
    runs = runner.win_back(rule_code, run_id, dry_run)
    return runner.ledger.dispatches(runs).selectExpr(
        "user_id",
        "rule_code",
        "channel",
        "sent_at",
        "from_json(context, 'top_genres ARRAY<STRING>').top_genres AS top_genres",
        "idempotency_key",
    )


def winback_letters(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    daily_cap: int = DAILY_CAP,
    rule_code: str = WINBACK_RULE,
    run_id: str = MANUAL_RUN_ID,
) -> DataFrame:
    """Build win-back messages from viewing events, add them to the outbox, and return them with expected click ids."""
    runner = RuleRunner(Store(spark, target_dir), source_dir, as_of, daily_cap)
    return runner.write_letters(runner.win_back(rule_code, run_id)).select(
        "user_id",
        "recipient_address",
        "subject",
        "body",
        link_click_id("rule_code", "run_id", "user_id").alias("click_request_id"),
    )
