import os
from datetime import date

from reelwright.operators.rule_admin import rule_errors
from reelwright.plans.rule_admin import (
    dispatch_retention,
    patch_rules,
    rule_delete_cascade,
    rule_run_history,
)
from reelwright.session import create_small_df
from reelwright.sources.store import Store
from tests.builders import NOW, ago, template
from tests.comparison import values


def test_rule_validation_reports_error_codes(table):
    cases = [
        (
            {
                "sql_query": "/* a;\nb */ WITH x AS (SELECT 1) SELECT USER_ID -- ; more\n ; ;\n"
            },
            [],
        ),
        ({"sql_query": "selected user_id"}, ["sql_start"]),
        ({"sql_query": "select ';' -- user_id"}, ["sql_multiple", "sql_user_id"]),
        (
            {"channel": "Email", "cron_expression": "0 9 * * * ", "max_users": 0},
            ["channel", "cron", "max_users"],
        ),
        ({"frequency_cap": '{"per_rule_per_user_days": 7}'}, []),
        *[
            ({"frequency_cap": f'{{"per_rule_per_user_days": {days}}}'}, ["cap"])
            for days in ('"7"', 0, 2.5, "null")
        ],
        *[
            ({"frequency_cap": cap_json}, ["cap"])
            for cap_json in ("", "[]", '{"per_user_per_day": 1}')
        ],
        ({"msg_template": None}, ["template"]),
        ({"msg_template": template(is_active=None)}, ["template"]),
    ]
    result_df = table("alert_rules", [rule for rule, _ in cases]).withColumn(
        "errors", rule_errors()
    )
    assert dict(values(result_df, "rule_id", "errors")) == {
        f"id{n}": errors for n, (_, errors) in enumerate(cases)
    }


def test_patch_rules_applies_valid_calls_and_rejects_invalid_ones(
    spark, table, make_source, target_dir
):
    registrations = [
        {"rule_id": "id0", "rule_code": "rule0", "max_users": 1},
        {"rule_id": "new", "rule_code": "fresh", "max_users": 2},
        {"rule_id": "new", "rule_code": "again", "max_users": 3},
        {"rule_id": "other", "rule_code": "rule0", "max_users": 4},
        {"rule_id": "bad", "rule_code": "bad", "max_users": 5, "channel": "post"},
    ]
    edits = [
        {"call_no": 1, "rule_code": "rule0", "max_users": 7, "is_enabled": False},
        {"call_no": 2, "rule_code": "rule0", "max_users": 8},
        {"call_no": 3, "rule_code": "fresh", "max_users": 0, "is_enabled": False},
        {"call_no": 4, "rule_code": "unknown"},
    ]
    store = Store(spark, target_dir)
    patched_df = patch_rules(
        store,
        make_source(alert_rules=[{}]),
        table("alert_rules", registrations).selectExpr("*", "max_users AS call_no"),
        create_small_df(
            spark,
            edits,
            "call_no INT, rule_code STRING, max_users INT, is_enabled BOOLEAN",
        ),
    )
    assert values(patched_df, "rule_code", "max_users", "is_enabled", "outcome") == [
        ("fresh", 2, True, "refused"),
        ("rule0", 8, False, "applied"),
    ]
    assert values(store.read("refused_rule_calls"), "kind", "call_no", "errors") == [
        ("edit", 3, ["max_users"]),
        ("edit", 4, ["not_found"]),
        ("register", 4, ["rule_code_taken"]),
        ("register", 5, ["channel"]),
    ]


def test_run_history_sorts_nulls_last(spark, make_source):
    runs = [
        {"duration_ms": 4},
        None,
        {"started_at": NOW, "duration_ms": 2},
        {"run_id": "a", "duration_ms": 3},
    ]
    runs += [{"started_at": NOW, "run_id": "z", "duration_ms": 1}, {"duration_ms": 5}]
    history_df = rule_run_history(
        spark, make_source(alert_rules=[{"runs": runs}, {"runs": []}, {}])
    )
    assert values(history_df, "recency", "duration_ms") == [(n, n) for n in range(1, 6)]


def test_rule_delete_cascades_to_runs_and_dispatch_history(
    spark, make_source, target_dir
):
    source = make_source(
        alert_rules=[
            {"is_enabled": False, "runs": [{"run_id": "a"}, None]},
            {"runs": [{"run_id": "b"}]},
        ],
        dispatch_history=[
            {"rule_id": rule_id} for rule_id in ("id0", "id0", "id1", "gone")
        ],
    )
    report_df = rule_delete_cascade(spark, source, target_dir)
    assert values(report_df, *report_df.columns) == [
        ("gone", None, False, 0, 0, 1),
        ("id0", "rule0", True, 2, 2, 0),
        ("id1", "rule1", False, 0, 0, 1),
    ]
    store = Store(spark, target_dir)
    assert values(store.read("alert_rules"), "rule_id") == ["id1"]
    assert values(rule_run_history(spark, source, target_dir), "run_id") == ["b"]


def test_retention_drops_expired_weekly_partitions_idempotently(
    spark, make_source, target_dir
):
    source = make_source(
        dispatch_history=[{"sent_at": ago(days=days)} for days in (96, 95, 95, 1)]
    )
    report_df = dispatch_retention(spark, source, target_dir)
    assert values(report_df, *report_df.columns) == [
        (date(2024, 12, 2), 1, True, 0),
        (date(2024, 12, 9), 2, False, 2),
        (date(2025, 3, 10), 1, False, 1),
        (date(2025, 3, 17), 0, False, 0),
    ]
    assert not [
        dirpath
        for dirpath, _, _ in os.walk(target_dir)
        if dirpath.endswith("2024-12-02")
    ]
    version = Store(spark, target_dir).version
    assert dispatch_retention(spark, source, target_dir).filter("dropped").count() == 0
    assert Store(spark, target_dir).version == version
