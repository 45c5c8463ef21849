"""Tests for access log parsing, link clicks, rate limits and latencies. All log lines and addresses are synthetic."""

import math
import random
import uuid
from datetime import timedelta

import numpy as np
import pytest
from reelwright.operators import logs, rate_limits
from reelwright.plans.events import email_click_capture
from reelwright.plans.logs import approx_latency_percentiles
from reelwright.session import create_small_df
from reelwright.sources.store import Store
from tests.builders import NOW, make_access_log_line, ago, make_uuid
from tests.comparison import values


def test_parse_access_logs_handles_malformed_lines(table):
    valid_line = make_access_log_line(time=ago(hours=1))["message"]
    messages = [
        '::1 - a "b" - c [someday] "get /x"] HTTP/2" 404 0 "" "" "" id] OK',
        '::1 - a "b" - c [someday] "get /x] HTTP/2" 404 0 "" "] \n" "" "] OK',
        valid_line,
        valid_line + " extra",
        valid_line.replace(" 200 ", " 20 "),
        '"] '.join("abcdefghijklm"),
        "",
        None,
    ]
    df = logs.parse_access_logs(
        table(
            "container_logs",
            [make_access_log_line(message=message) for message in messages],
        )
    )
    assert [parsed for _, parsed in values(df, "line_id", "parsed")] == [
        False,
        True,
        True,
    ] + 5 * [False]
    assert values(
        df.filter("parsed"),
        "line_id",
        "remote_user",
        "uri",
        "user_agent",
        "request_id",
        "event_time",
    ) == [
        (1, 'a "b" - c', "/x]", "] \n", '"]', NOW),
        (2, "-", "/", "Test Agent/1.0", "abc", ago(hours=1)),
    ]


def test_click_capture_deduplicates_repeated_hits(spark, make_source, target_dir):
    user_id = make_uuid(1)
    link = f"/email/click?rule=come%20back&user={user_id}"
    lines = [
        make_access_log_line(link, ago(hours=2), line_id=0),
        make_access_log_line(link, ago(hours=2), line_id=0),
        make_access_log_line(f"{link}&run=", ago(hours=1)),
        make_access_log_line(f"{link}&run=2"),
        make_access_log_line(f"/email/click?rule=&user={user_id}"),
        make_access_log_line("/email/click?rule=x&user=nobody"),
        make_access_log_line(link.replace("click", "clicks")),
    ]
    clicks_df = email_click_capture(
        spark, make_source(container_logs=lines), target_dir
    )
    assert values(clicks_df, "run_id", "request_id", "hits", "client_time") == [
        (
            run_id,
            str(uuid.uuid5(uuid.NAMESPACE_URL, f"come back:{run_id}:{user_id}")),
            hits,
            client_time,
        )
        for run_id, hits, client_time in [("", 2, ago(hours=1)), ("2", 1, NOW)]
    ]
    store = Store(spark, target_dir)
    assert values(store.read("link_click_records"), "record_key") == [user_id, user_id]
    assert values(store.read("rejected_link_hits"), "line_id", "rejection") == [
        (4, "missing_rule"),
        (5, "bad_user"),
    ]


def test_rate_limit_windows_match_sequential_reference(
    spark, any_group_size, monkeypatch
):
    monkeypatch.setattr(rate_limits, "BLOCKS_PER_RUN", 2)
    rng = random.Random(4)
    offsets_by_address = {
        "steady": range(0, 15_000, 7),
        "exact": range(0, 9_000, 60),
        "random": [rng.randrange(12_000_000) / 1000 for _ in range(700)],
        "across the hour": [3599, 3601, 3658, 3659, 3659, 7199, 7201, 14_400],
    }
    hits, expected = [], []
    for address, offsets in offsets_by_address.items():
        start, count = None, 0
        for time in sorted(NOW + timedelta(seconds=offset) for offset in offsets):
            start, count = (
                (time, 1)
                if start is None or time >= start + timedelta(seconds=60)
                else (start, count + 1)
            )
            expected.append((len(hits), start, count, count > 5))
            hits.append(
                {
                    "line_id": len(hits),
                    "path": "/auth/login",
                    "remote_addr": address,
                    "event_time": time,
                }
            )
    hits_df = create_small_df(
        spark,
        hits,
        "line_id BIGINT, path STRING, remote_addr STRING, event_time TIMESTAMP",
    )
    assert (
        values(
            rate_limits.violations(hits_df),
            "line_id",
            "window_start",
            "hit_no",
            "violation",
        )
        == expected
    )


def test_response_times_require_string_route_and_numeric_duration(table):
    cases = [('"/a"', "1e1"), ('"/a"', '"5"'), ("7", "5"), ('"/a"', "true")]
    bodies = [f'{route}, "duration_ms": {duration}' for route, duration in cases]
    logs_df = table(
        "container_logs", [{"message": f'{{"route": {body}}}'} for body in bodies]
    )
    assert values(
        logs.extract_response_times(logs_df), "service", "route", "duration_ms"
    ) == [(None, "/a", 10.0)]
