"""Tests for audience rule execution. The malicious and invalid SQL queries are synthetic test inputs."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest

from reelwright.clock import start_of_day
from reelwright.jobs import build_result_sql
from reelwright.operators import dispatch
from reelwright.operators.dispatch import Rule, collect_rules
from reelwright.operators.rule_sql import (
    RuleError,
    extract_audience,
    prepare_query,
    run_query,
)
from reelwright.plans import rule_runs
from reelwright.plans.rule_admin import rule_run_history
from reelwright.plans.warehouse import TABLE_SPECS
from reelwright.sources.run_ledger import (
    HISTORY_TABLE,
    RECIPIENTS_TABLE,
    TASKS_TABLE,
    RunLedger,
)
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table
from tests.builders import NOW, ago, genre, template
from tests.comparison import (
    assert_same_rows,
    connect,
    collect_dicts,
    source_rows,
    values,
)


def reference_audiences(
    source_dir: str, rules: list[Rule]
) -> dict[str, dict[str, list]]:
    """Return each user's contexts per rule that runs in DuckDB. Spark-only functions are emulated with macros."""
    audiences = {}
    with connect(source_dir) as connection:
        for table_name in TABLE_SPECS:
            connection.execute(
                f"CREATE TABLE {table_name} AS {build_result_sql(table_name)}"
            )
        connection.execute(
            "CREATE MACRO named_struct(name, value) AS json_object(name::VARCHAR, value)"
        )
        for rule in rules:
            sql = rule.sql_query.replace("now()", f"TIMESTAMPTZ '{NOW}'")
            try:
                (statement,) = connection.extract_statements(sql)
                result = connection.execute(statement)
            except (duckdb.Error, ValueError):
                continue
            column_names = [column[0] for column in result.description]
            if "user_id" in column_names:
                audiences[rule.rule_code] = contexts_by_user = defaultdict(list)
                for row in (
                    dict(zip(column_names, row, strict=True))
                    for row in result.fetchall()
                ):
                    if row["user_id"] is not None:
                        contexts_by_user[row["user_id"]].append(
                            parse_json_object(row.get("context"))
                        )
    return audiences


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def unblocked(rule: Rule, audience, history: list[dict]) -> list[str]:
    sends_today = Counter(
        row["user_id"] for row in history if row["sent_at"] >= start_of_day(NOW)
    )
    capped_user_ids = {
        row["user_id"]
        for row in history
        if row["rule_id"] == rule.rule_id
        and rule.cap_days
        and row["sent_at"] > NOW - timedelta(days=rule.cap_days)
    }
    return sorted(
        user_id
        for user_id in audience
        if sends_today[user_id] < 3 and user_id not in capped_user_ids
    )


def send(rule: Rule, audience, history: list[dict]) -> list[str]:
    """Simulate one rule run and return its recipients, appending them to `history` if the rule has a template."""
    recipients = unblocked(rule, audience, history)[: max(rule.max_users, 0)]
    if rule.has_template:
        history += [
            {"rule_id": rule.rule_id, "user_id": user_id, "sent_at": NOW}
            for user_id in recipients
        ]
    return recipients


def reference_tick(spark, source_dir: str) -> list[dict]:
    rules = collect_rules(read_table(spark, source_dir, "alert_rules"))
    audiences = reference_audiences(source_dir, rules)
    history = source_rows(source_dir, HISTORY_TABLE)
    dispatches = []
    for rule in rules:
        if rule.is_enabled and rule.has_template and rule.rule_code in audiences:
            recipients = send(rule, audiences[rule.rule_code], history)
            sends_today = Counter(
                row["user_id"] for row in history if row["sent_at"] >= start_of_day(NOW)
            )
            base_row = {
                "rule_code": rule.rule_code,
                "channel": rule.channel,
                "sent_at": NOW,
            }
            dispatches += [
                base_row | {"user_id": user, "sends_today": sends_today[user]}
                for user in recipients
            ]
    return dispatches


@pytest.fixture(scope="module")
def rules(spark, source_dir) -> list[Rule]:
    return collect_rules(read_table(spark, source_dir, "alert_rules"))


@pytest.fixture(scope="module")
def audiences(source_dir, rules):
    return reference_audiences(source_dir, rules)


def test_rule_audiences_match_reference(
    spark, source_dir, target_dir, rules, audiences
):
    actual = collect_dicts(rule_runs.rule_audiences(spark, source_dir, target_dir))
    expected_sizes = Counter(
        {rule_code: len(audience) for rule_code, audience in audiences.items()}
    )
    assert Counter(row["rule_code"] for row in actual) == expected_sizes
    for row in actual:
        contexts = audiences[row["rule_code"]].get(row["user_id"])
        assert row["source_rows"] == len(contexts)
        assert parse_json_object(row["context"]) in contexts
    failures = values(Store(spark, target_dir).read("rule_failures"), "rule_code")
    assert failures == [
        rule.rule_code for rule in rules if rule.rule_code not in audiences
    ]


def test_dry_run_evaluates_rules_independently_without_dispatching(
    spark, source_dir, target_dir, rules, audiences
):
    history = source_rows(source_dir, HISTORY_TABLE)
    expected = []
    for rule in rules:
        audience = audiences.get(rule.rule_code)
        if audience is None:
            expected.append((rule.rule_code, "failed", None, None, None, None))
        else:
            num_eligible = len(unblocked(rule, audience, history))
            expected.append(
                (
                    rule.rule_code,
                    "success",
                    len(audience),
                    num_eligible,
                    max(0, min(num_eligible, rule.max_users)),
                    0,
                )
            )
    report_df = rule_runs.rules_dry_run(spark, source_dir, target_dir)
    assert values(report_df, *report_df.columns) == expected
    store = Store(spark, target_dir)
    assert store.read(HISTORY_TABLE).count() == len(history)
    assert not store.has(TASKS_TABLE)


def test_tick_matches_sequential_reference(spark, source_dir):
    assert_same_rows(
        collect_dicts(rule_runs.rules_live_tick(spark, source_dir)),
        reference_tick(spark, source_dir),
    )


def test_max_users_and_daily_cap_match_sequential_reference(
    spark, make_source, target_dir, any_group_size
):
    rng = random.Random(6)
    rules = [
        {
            "sql_query": f"SELECT user_id FROM dim_users WHERE age % {modulus} != 1",
            "max_users": max_users,
        }
        for modulus, max_users in [
            (2, 9),
            (3, 100),
            (4, 20),
            (5, 0),
            (6, 12),
            (7, 5),
            (8, 100),
        ]
    ]
    rules[1]["frequency_cap"] = '{"per_rule_per_user_days": 1}'
    rules[2]["msg_template"] = template(is_active=False)
    history = [
        {
            "rule_id": rng.choice(["id1", "gone"]),
            "user_id": f"u{rng.randrange(40)}",
            "sent_at": ago(hours=hours),
        }
        for hours in rng.choices([-1, 18, 19, 24], k=70)
    ]
    source = make_source(
        alert_rules=rules,
        dispatch_history=history,
        accounts=[{"age": age} for age in range(40)],
    )
    expected = reference_tick(spark, source)
    for _ in range(2):
        assert_same_rows(
            collect_dicts(rule_runs.rules_live_tick(spark, source, target_dir)),
            expected,
        )
        history_df = Store(spark, target_dir).read(HISTORY_TABLE)
        assert (
            history_df.count()
            == history_df.select("dispatch_id").distinct().count()
            == len(history) + len(expected)
        )


def test_ranking_passes_do_not_grow_with_rule_count(spark, make_source, monkeypatch):
    rules = [
        {
            "sql_query": f"SELECT user_id FROM dim_users WHERE age % 8 = {n}",
            "max_users": 2,
        }
        for n in range(8)
    ]
    source = make_source(
        alert_rules=rules, accounts=[{"age": age} for age in range(800)]
    )
    row_counts, rank_fn = [], dispatch._ranked
    monkeypatch.setattr(
        dispatch,
        "_ranked",
        lambda df, *args: row_counts.append(df.count()) or rank_fn(df, *args),
    )
    assert_same_rows(
        collect_dicts(rule_runs.rules_live_tick(spark, source)),
        reference_tick(spark, source),
    )
    assert row_counts == [800, 72, 72]


def test_storage_failure_leaves_run_recoverable(spark, make_source, target_dir):
    source = make_source(alert_rules=[{"sql_query": "SELECT user_id FROM user_events"}])
    Path(source, "user_events.parquet").write_text(
        "A file that is corrupted for the test."
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rule_runs.rules_live_tick(spark, source, target_dir)
    make_source(user_events=[{}])
    recovered_df = rule_runs.rule_run_recovery(spark, source, target_dir, ago(hours=-1))
    assert values(recovered_df, "status", "dispatched_users") == [("success", 1)]


def test_scheduled_tick_runs_only_rules_due_since_last_tick(spark, make_source):
    schedules = ["0 18 * * 5", "56 17 * * *", "55 17 * * *", "1 18 * * *", "every day"]
    source = make_source(
        alert_rules=[{"cron_expression": cron} for cron in schedules], accounts=[{}]
    )
    assert values(
        rule_runs.rules_live_tick(spark, source, due_minutes=5), "rule_code"
    ) == ["rule0", "rule1"]


def test_daily_cap_of_zero_disables_cap(spark, make_source):
    source = make_source(alert_rules=[{}], dispatch_history=5 * [{}])
    assert [
        rule_runs.frequency_cap_blocks(spark, source, daily_cap=cap).count()
        for cap in (0, 5, 6)
    ] == [0, 1, 0]


@pytest.mark.parametrize("batch", [200, 3])
def test_recovery_completes_interrupted_runs_once(
    spark, source_dir, target_dir, rules, audiences, monkeypatch, batch
):
    monkeypatch.setattr(rule_runs, "RECOVERY_BATCH", batch)
    rules_by_id = {rule.rule_id: rule for rule in rules}
    interrupted_runs = sorted(
        (run["started_at"], run["run_id"], row["rule_id"])
        for row in source_rows(source_dir, "alert_rules")
        for run in row["runs"] or []
        if run
        and run["status"] == "running"
        and run["is_dry_run"] is False
        and run["started_at"] < ago(seconds=300)
    )
    history = source_rows(source_dir, HISTORY_TABLE)
    expected = []
    for run_no, (_, run_id, rule_id) in enumerate(interrupted_runs, 1):
        rule = rules_by_id[rule_id]
        audience = audiences.get(rule.rule_code)
        recipients = send(rule, audience or [], history)
        failed = audience is None or (recipients and not rule.has_template)
        outcome = (
            ("failed", None, None)
            if failed
            else ("success", len(audience), len(recipients))
        )
        expected.append((run_no, run_id, rule.rule_code, *outcome))
    report_df = rule_runs.rule_run_recovery(spark, source_dir, target_dir)
    assert values(report_df, *report_df.columns) == expected
    assert rule_runs.rule_run_recovery(spark, source_dir, target_dir).count() == 0


def test_crashed_run_commits_no_dispatches_and_is_recovered(
    spark, make_source, target_dir, monkeypatch
):
    source = make_source(alert_rules=[{}], accounts=[{}, {}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RunLedger, "close", lambda *_: 1 / 0)
        rule_runs.rules_live_tick(spark, source, target_dir, run_id="lost")
    assert Store(spark, target_dir).read(HISTORY_TABLE).count() == 0
    assert (
        rule_runs.rule_run_recovery(
            spark, source, target_dir, as_of=ago(seconds=-300)
        ).count()
        == 0
    )
    recovered_df = rule_runs.rule_run_recovery(
        spark, source, target_dir, as_of=ago(seconds=-301)
    )
    assert values(recovered_df, "run_id", "status", "dispatched_users") == [
        ("lost", "success", 2)
    ]
    assert values(Store(spark, target_dir).read(TASKS_TABLE), "idempotency_key") == [
        "alerting:id0:lost"
    ]


def test_winback_dry_run_rendering_and_frequency_cap_end_to_end(
    spark, make_source, target_dir
):
    body = (
        "{{ user.first_name }}: {{ params.top_genres | join('/') }} {{ params.run_id }}"
    )
    rule = {
        "rule_code": "lapsed_viewers",
        "channel": "email",
        "frequency_cap": '{"per_rule_per_user_days": 30}',
    }
    source = make_source(
        alert_rules=[rule | {"msg_template": template(body)}],
        accounts=[
            {"email": "a@test.example", "first_name": "Ann"},
            {"email": "b@test.example"},
            {"email": ""},
        ],
        user_events=[
            {"user_id": f"u{n % 4}", "film_id": "f0", "client_time": ago(days=9)}
            for n in range(48)
        ],
        films=[{}],
        film_links=[genre("f0", "noir"), genre("f0", "drama")],
    )
    assert (
        rule_runs.rule_run_winback(spark, source, target_dir, dry_run=True).count() == 0
    )
    for _ in range(2):
        messages_df = rule_runs.winback_letters(spark, source, target_dir)
        assert values(messages_df, "user_id", "body") == [
            ("u0", "Ann: drama/noir manual-1")
        ]
    assert (
        rule_runs.rule_run_winback(spark, source, target_dir, run_id="manual-2").count()
        == 0
    )
    store = Store(spark, target_dir)
    assert [
        store.read(name).count()
        for name in (HISTORY_TABLE, TASKS_TABLE, RECIPIENTS_TABLE)
    ] == [4, 1, 4]
    skipped = values(store.read("skipped_recipients"), "user_id", "skip_reason")
    assert skipped == [
        ("u1", "render_failed"),
        ("u2", "no_address"),
        ("u3", "no_account"),
    ]


def test_missing_winback_rule_sends_nothing(spark, make_source):
    assert rule_runs.winback_letters(spark, make_source()).count() == 0


def test_invalid_rules_fail_in_isolation_without_side_effects(
    spark, make_source, target_dir, tmp_path
):
    source = make_source(accounts=[{"age": 0}])
    spark.range(1).selectExpr("id AS user_id").createOrReplaceTempView("private_view")
    queries = [
        "SELECT user_id FROM dim_users;; -- fine",
        f"WITH u AS (SELECT 1 AS user_id) INSERT OVERWRITE DIRECTORY '{tmp_path / 'leak'}' USING csv SELECT * FROM u",
        "SELECT user_id FROM dim_users WHERE 1 / age > 0",
        "SELECT user_id FROM private_view",
        f"SELECT user_id FROM parquet.`{source}/accounts.parquet`",
        "SELECT 1 AS viewer",
    ]
    make_source(alert_rules=[{"sql_query": query} for query in queries])
    assert values(rule_runs.rule_audiences(spark, source, target_dir), "rule_code") == [
        "rule0"
    ]
    assert Store(spark, target_dir).read("rule_failures").count() == len(queries) - 1
    assert not (tmp_path / "leak").exists()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " -- select user_id",
        "selection of users",
        "DROP TABLE user_events",
        "SELECT 1; SELECT 2",
        "SELECT reflect /* x */ ('java.lang.System', 'gc') AS user_id",
        "SELECT `java_method`('java.lang.System', 'gc') AS user_id",
        r"SELECT r'\', IDENTIFIER('ref' || 'lect')('java.lang.System', 'gc') AS user_id",
        'SELECT TRANSFORM(1) USING "cat" AS user_id',
        "SELECT /* /* */ ' */ 1 AS user_id -- '",
    ],
)
def test_prepare_query_rejects_invalid_or_unsafe_sql(text):
    with pytest.raises(RuleError):
        prepare_query(text, NOW)


def test_current_time_functions_are_replaced_only_outside_string_literals(spark):
    sql = "/* now(); */ SELECT NOW ( ) AS a, current_date AS b, current_timestamp() AS c, 'now(); --' AS d"
    assert values(run_query(spark, sql, NOW), "a", "b", "c", "d") == [
        (NOW, NOW.date(), NOW, "now(); --")
    ]


def test_extract_audience_deduplicates_users_and_keeps_only_json_object_contexts(spark):
    rows_sql = """(1, '{"x": 1}'), (1, '{"x": 1}'), (2, '[1, 2]'), (3, 'not-json'), (4, NULL), (NULL, '{}')"""
    audience_df = extract_audience(
        spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(user_id, context)")
    )
    expected = [("1", 2, '{"x": 1}'), ("2", 1, None), ("3", 1, None), ("4", 1, None)]
    assert values(audience_df, "user_id", "source_rows", "context") == expected
    assert values(
        extract_audience(spark.sql("SELECT 1 AS USER_ID, map('x', 1) AS context")),
        "context",
    ) == ['{"x":1}']
    with pytest.raises(RuleError, match="user_id"):
        extract_audience(spark.range(1))
