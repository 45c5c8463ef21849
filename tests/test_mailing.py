"""Tests for template rendering, recipient fan-out and schedules. All names, addresses and markup are synthetic."""

import json
import re
import uuid
from datetime import datetime, timedelta

import pytest
from reelwright.jobs import build_result_sql
from reelwright.plans.rule_runs import rule_letters, winback_letters
from tests.builders import NOW, template
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    source_rows,
    query_rows,
    values,
)

HTML_ESCAPES = str.maketrans(
    {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}
)


def reference_render(message_template: dict, account: dict, parameters: dict) -> dict:
    """Render the subject and body by plain substitution, which is enough for the templates in the generated tables."""
    context = {f"user.{key}": value for key, value in account.items()} | {
        "user.id": account["user_id"]
    }
    context |= {f"params.{key}": value for key, value in parameters.items()}

    def render(text: str, escape: bool) -> str:
        def resolve_placeholder(tag: re.Match) -> str:
            name, *filters = (part.strip() for part in tag[1].split("|"))
            value = context.get(name)
            for filter_name, argument in (part[:-1].split("(") for part in filters):
                if filter_name == "join":
                    value = argument[1:-1].join(
                        value if isinstance(value, list) else None
                    )
                elif value is None:
                    value = (
                        argument[1:-1]
                        if argument.startswith("'")
                        else context.get(argument)
                    )
            if type(value) not in (str, int):
                raise TypeError(name)
            return str(value).translate(HTML_ESCAPES) if escape else str(value)

        if_else_pattern = r"\{% if (\S+) .*?%\}(.*?)\{% else %\}(.*?)\{% endif %\}"
        return re.sub(
            r"\{\{(.*?)\}\}",
            resolve_placeholder,
            re.sub(
                if_else_pattern, lambda tag: tag[2 if context.get(tag[1]) else 3], text
            ),
        )

    try:
        is_html = message_template["body_format"] == "html"
        return {
            "subject": render(message_template["subject"], False),
            "body": render(message_template["body"], is_html),
        }
    except TypeError:
        return {"subject": None, "body": None}


@pytest.fixture(scope="module")
def accounts(source_dir) -> dict[str, dict]:
    return {
        account["user_id"]: account for account in source_rows(source_dir, "accounts")
    }


@pytest.fixture(scope="module")
def letters(source_dir, accounts) -> list[tuple[dict, dict]]:
    """Return a (task, rendered message) pair for each recipient of each task."""
    task_messages = []
    for task in source_rows(source_dir, "notify_tasks"):
        audience = json.loads(task["audience"])
        listed_user_ids = {
            value.lower() for value in audience.get("values", [])
        } & accounts.keys()
        for user_id in {"user_ids": listed_user_ids, "all_users": accounts}.get(
            audience.get("type"), []
        ):
            parameters = json.loads(task["params"]) | audience.get(
                "params_by_user", {}
            ).get(user_id, {})
            rendered = reference_render(
                task["msg_template"], accounts[user_id], parameters
            )
            task_messages.append(
                (task, {"task_id": task["task_id"], "user_id": user_id} | rendered)
            )
    return task_messages


def test_winback_messages_match_reference_rendering(spark, source_dir, accounts):
    (rule,) = [
        row
        for row in source_rows(source_dir, "alert_rules")
        if row["rule_code"] == "lapsed_viewers"
    ]
    expected = []
    for row in query_rows(source_dir, build_result_sql("rule_run_winback")):
        user_id = row["user_id"]
        if user_id in accounts and accounts[user_id]["email"]:
            parameters = {
                "rule_code": "lapsed_viewers",
                "run_id": "manual-1",
                "top_genres": row["top_genres"],
            }
            click_id = str(
                uuid.uuid5(uuid.NAMESPACE_URL, f"lapsed_viewers:manual-1:{user_id}")
            )
            message = {
                "user_id": user_id,
                "recipient_address": accounts[user_id]["email"],
                "click_request_id": click_id,
            }
            expected.append(
                message
                | reference_render(rule["msg_template"], accounts[user_id], parameters)
            )
    assert_same_rows(collect_dicts(winback_letters(spark, source_dir)), expected)


def test_tick_renders_messages_per_rule_idempotently(spark, make_source, target_dir):
    context_sql = "SELECT user_id, to_json(struct(age)) AS context FROM dim_users"
    source = make_source(
        accounts=[{"age": 30, "email": "a@test.example"}, {}],
        alert_rules=[
            {
                "sql_query": context_sql,
                "msg_template": template("{{ params.age | default('?') }}"),
            },
            {
                "channel": "email",
                "msg_template": template(
                    "{{ params.rule_code }}&run={{ params.run_id }}"
                ),
            },
        ],
    )
    for _ in range(2):
        assert values(
            rule_letters(spark, source, target_dir),
            "rule_code",
            "user_id",
            "recipient_address",
            "body",
        ) == [
            ("rule0", "u0", None, "30"),
            ("rule0", "u1", None, "?"),
            ("rule1", "u0", "a@test.example", "rule1&run=tick-20250314T180000Z"),
        ]


def when(name: str, then: str, otherwise: str) -> str:
    return f"{{% if params.{name} is defined and params.{name} %}}{then}{{%else%}}{otherwise}{{% endif %}}"


def reference_next_cron_time(expression: str) -> datetime:
    def matches(field: str, value: int, min_value: int) -> bool:
        for element in field.split(","):
            span, _, step = element.partition("/")
            first, _, last = (f"{min_value}-59" if span == "*" else span).partition("-")
            if value in range(int(first), int(last or first) + 1, int(step or 1)):
                return True
        return False

    minute, hour, day, month, weekday = expression.split()
    time = NOW
    while True:
        time += timedelta(minutes=1)
        day_checks = matches(day, time.day, 1), matches(
            weekday, time.isoweekday() % 7, 0
        )
        day_matches = all(day_checks) if "*" in (day, weekday) else any(day_checks)
        if (
            day_matches
            and matches(month, time.month, 1)
            and matches(hour, time.hour, 0)
            and matches(minute, time.minute, 0)
        ):
            return time
