"""Test data builders. All people, addresses and texts are synthetic."""

import json
import uuid
from datetime import datetime, timedelta

from reelwright.clock import DEFAULT_AS_OF

NOW = DEFAULT_AS_OF


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_uuid(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 100 | number))


def template(body: str = "Hello", subject: str = "News", **fields) -> dict:
    return {
        "code": "news",
        "subject": subject,
        "body": body,
        "body_format": "text",
        "is_active": True,
    } | fields


def fill_defaults(table: str, rows: list[dict], start_index: int = 0) -> list[dict]:
    """Fill in default values for missing key columns and non-nullable columns."""
    return [
        _default_values(index)[table] | row
        for index, row in enumerate(rows, start_index)
    ]


def record(topic: str = "views", offset_no: int | None = None, **fields) -> dict:
    """Build a topic record containing a valid event. Pass ``...`` for a field to omit it."""
    event = {
        "request_id": make_uuid(1),
        "user_id": make_uuid(2),
        "timestamp": NOW.isoformat(),
        "server_timestamp": NOW.isoformat(),
    } | fields
    payload = json.dumps(
        {name: value for name, value in event.items() if value is not ...},
        ensure_ascii=False,
    )
    return {"topic": topic, "record_value": payload} | (
        {} if offset_no is None else {"offset_no": offset_no}
    )


def make_access_log_line(
    uri: str = "/",
    time: datetime = NOW,
    address: str = "192.0.2.1",
    status: int = 200,
    **columns,
) -> dict:
    timestamp = time.strftime("%d/%b/%Y:%H:%M:%S %z")
    message = f'{address} - - [{timestamp}] "GET {uri} HTTP/1.1" {status} 5 "-" "Test Agent/1.0" "-" abc PASSED'
    return {"container_name": "edge-proxy", "message": message} | columns


def genre(film_id: str, genre_id: str, **columns) -> dict:
    return {
        "film_id": film_id,
        "link_role": "genre",
        "target_id": genre_id,
        "target_name": genre_id,
    } | columns


def _default_values(index: int) -> dict[str, dict]:
    past_time = ago(days=400)
    return {
        "user_events": {
            "request_id": f"r{index}",
            "event_type": "view",
            "user_id": "u0",
            "client_time": NOW,
            "server_time": NOW,
        },
        "topic_records": {
            "topic": "views",
            "partition_no": 0,
            "offset_no": index,
            "appended_at": NOW,
        },
        "accounts": {
            "user_id": f"u{index}",
            "login": f"login{index}",
            "is_demo": False,
        },
        "films": {
            "film_id": f"f{index}",
            "title": f"Film {index}",
            "film_type": "movie",
            "created": past_time,
            "modified": past_time,
        },
        "film_links": {
            "link_role": "actor",
            "target_id": f"p{index}",
            "target_name": "Name",
            "created": past_time,
        },
        "alert_rules": {
            "rule_id": f"id{index}",
            "rule_code": f"rule{index}",
            "sql_query": "SELECT user_id FROM dim_users",
            "cron_expression": "0 9 * * *",
            "channel": "ws",
            "frequency_cap": "{}",
            "max_users": 1000,
            "is_enabled": True,
            "status": "active",
            "msg_template": template(),
        },
        "dispatch_history": {
            "dispatch_id": index,
            "rule_id": "id0",
            "user_id": "u0",
            "channel": "ws",
            "sent_at": NOW,
        },
        "notify_tasks": {
            "task_id": f"t{index}",
            "task_name": "task",
            "channel": "ws",
            "audience": '{"type": "all_users"}',
            "params": "{}",
            "msg_template": template(),
            "start_at": past_time,
            "is_enabled": True,
            "next_run_at": NOW,
            "created_at": past_time,
        },
        "outbox_messages": {
            "message_id": f"m{index}",
            "task_id": "t0",
            "run_at": NOW,
            "user_id": f"u{index}",
            "channel": "ws",
            "subject": "News",
            "body": "Hello",
            "body_format": "text",
            "status": "pending",
            "attempts": 0,
            "created_at": NOW,
        },
        "worker_log": {
            "log_id": index,
            "worker_id": "w",
            "operation": "claim",
            "created_at": NOW,
        },
        "community_calls": {
            "call_id": index,
            "called_at": past_time + timedelta(minutes=index),
            "user_id": "u0",
        },
        "container_logs": {"line_id": index, "read_at": NOW, "log_stream": "stdout"},
    }
