"""Test watermarked streaming queries, restarting the query after each batch of input."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelwright.plans.events import event_topic_load
from reelwright.plans.outbox import message_status_replay, outbox_claim
from reelwright.plans.rule_runs import rules_live_tick
from reelwright.sources.kept_tables import open_stored_table
from reelwright.sources.store import Store
from reelwright.sources.tables import stream_table
from reelwright.streaming import closed_hours, outcomes, rate_limiter, timeouts
from reelwright.streaming.closed_hours import stream_closed_hours
from reelwright.streaming.outcomes import stream_dispatch_outcomes
from reelwright.streaming.rate_limiter import stream_rate_limit_verdicts
from reelwright.streaming.timeouts import stream_requeue_timeouts
from tests.builders import NOW, make_access_log_line, ago, record, make_uuid
from tests.comparison import values

CLICK_EVENT = {
    "event_type": "recommendation",
    "action": "clicked",
    "rule_code": "rule0",
}
ONE_MICROSECOND = timedelta(microseconds=1)

pytestmark = pytest.mark.usefixtures("few_tasks")


def at(seconds: float) -> datetime:
    return NOW + timedelta(seconds=seconds)


@pytest.fixture
def state_of(spark, target_dir):
    """Return a helper that reads a streaming query's state store from its checkpoint."""
    return lambda name, **options: spark.read.load(
        f"{target_dir}/checkpoints/{name}-1", "statestore", **options
    )


def hit(line_id: int, event_second: int, read_second: float, client: int = 1) -> dict:
    return make_access_log_line(
        "/auth/login",
        at(event_second),
        f"192.0.2.{client}",
        line_id=line_id,
        read_at=at(read_second),
    )


def reference_verdicts(hits: list[tuple]) -> list[tuple]:
    windows, verdicts = {}, []
    for line_id, event_second, read_second, client in sorted(
        set(hits), key=lambda hit: (hit[1], hit[0])
    ):
        if abs(event_second - read_second) > 60:
            verdicts.append((line_id, None, None, "untimely"))
            continue
        start, count = windows.get(client, (event_second, 0))
        windows[client] = start, count = (
            (start, count + 1) if event_second < start + 60 else (event_second, 1)
        )
        verdicts.append(
            (line_id, at(start), count, "allowed" if count <= 5 else "refused")
        )
    return sorted(verdicts)


def test_verdicts_match_reference_limiter_after_crash_recovery(
    spark, deliver, target_dir, monkeypatch
):
    rng = random.Random(0)
    read_seconds = sorted(rng.choices(range(900), k=500))
    delays = [0, 0, 1, 7, 59, 60, 61, 5000, -60, -61]
    hits = [
        (n, second - rng.choice(delays), second, rng.choice([1, 1, 2, 3]))
        for n, second in enumerate(read_seconds)
    ]
    duplicates = [fields for fields in hits[:250] if fields[2] > read_seconds[250] - 30]

    source = deliver(container_logs=[hit(*fields) for fields in hits[:250]])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "merge_appends", lambda *_: 1 / 0)
        stream_rate_limit_verdicts(spark, source, target_dir, log_has_ended=False)
    partial_df = stream_rate_limit_verdicts(
        spark, source, target_dir, log_has_ended=False
    )
    assert 100 < partial_df.count() < 250

    deliver(container_logs=[hit(*fields) for fields in hits[250:] + duplicates])
    final_df = stream_rate_limit_verdicts(spark, source, target_dir)
    expected = reference_verdicts(hits)
    assert values(final_df, "line_id", "window_start", "hit_no", "verdict") == expected
    untimely_ids = values(
        Store(spark, target_dir).read(rate_limiter.UNTIMELY), "line_id"
    )
    assert untimely_ids == [
        line_id for line_id, *_, verdict in expected if verdict == "untimely"
    ]


def test_idle_client_state_is_evicted_and_late_lines_go_to_late_table(
    spark, deliver, target_dir, state_of
):
    deliver(
        container_logs=[
            hit(0, 0, 0, client=1),
            hit(1, 0, 0, client=2),
            hit(2, 300, 300, client=3),
        ]
    )
    stream_rate_limit_verdicts(spark, deliver(), target_dir, log_has_ended=False)
    assert values(state_of(rate_limiter.VERDICTS).select("key.*"), "remote_addr") == [
        "192.0.2.3"
    ]
    deliver(container_logs=[hit(3, 240, 240), hit(4, 240, 240.001)])
    assert values(
        stream_rate_limit_verdicts(spark, deliver(), target_dir), "line_id"
    ) == [0, 1, 2, 4]
    assert values(Store(spark, target_dir).read(rate_limiter.LATE), "line_id") == [3]


def test_timeouts_fire_without_new_input_and_survive_restart(
    spark, deliver, target_dir, state_of
):
    statuses = {
        "queued": "queued",
        "sending": "sending",
        "slow": "sending",
        "in time": "queued",
        "done": "sent",
    }
    messages = [
        {"message_id": name, "status": status, "queued_at": NOW}
        for name, status in statuses.items()
    ]
    claims = [{"message_id": name} for name in (*statuses, "unknown", "twice")]
    source = deliver(
        outbox_messages=messages, worker_log=[*claims, {"message_id": None}]
    )

    def process_timeouts(as_of: datetime) -> list[tuple]:
        timeouts_df = stream_requeue_timeouts(spark, source, target_dir, as_of)
        return values(timeouts_df, "due_at", "message_id", "stuck_from", "requeued")

    assert process_timeouts(at(100)) == []
    entries = [
        ("in time", "sent", 300),
        ("done", "sent", 300.000001),
        ("slow", "sent", 599),
        ("twice", "claim", 200),
    ]
    entries += [("queued", "heartbeat", 200), ("queued", "sent", 100)]
    deliver(
        worker_log=[
            {"message_id": name, "operation": op, "created_at": at(seconds)}
            for name, op, seconds in entries
        ]
    )
    expected = [
        (at(300), name, "queued", name == "queued")
        for name in ("done", "queued", "unknown")
    ]
    expected.append((at(500), "twice", "queued", False))
    assert process_timeouts(at(600)) == expected
    assert not {"in time", "done", "slow"} & set(
        values(state_of(timeouts.TIMEOUTS).select("key.*"), "message_id")
    )
    assert process_timeouts(at(900)) == [
        *expected,
        (at(600), "sending", "sending", True),
    ]
    assert state_of(timeouts.TIMEOUTS).isEmpty()

    store = Store(spark, target_dir)
    requeued = values(
        store.read("outbox_messages").where("status = 'pending'"),
        "message_id",
        "last_error",
    )
    assert requeued == [
        (status, f" [recovery: stuck from {status}]")
        for status in ("queued", "sending")
    ]
    assert values(store.read("worker_log"), "operation", "note") == [
        ("recovery_requeue", s) for s, _ in requeued
    ]
    assert values(store.read(timeouts.LATE), "message_id", "state") == [
        ("queued", "sent")
    ]


def test_outbox_claim_read_from_store_times_out(spark, deliver, target_dir):
    job_args = spark, deliver(outbox_messages=[{}]), target_dir
    outbox_claim(*job_args)
    for seconds in (301, 302):
        assert values(
            stream_requeue_timeouts(*job_args, at(seconds), from_store=True), "requeued"
        ) == [True]
    assert values(message_status_replay(*job_args), "state", "claims", "requeues") == [
        ("pending", 1, 1)
    ]
    assert Store(spark, target_dir).read(timeouts.LATE).isEmpty()


def test_hourly_window_is_finalized_once_by_server_time_watermark(
    spark, deliver, target_dir, state_of
):
    def process_views(*views: dict) -> list[tuple]:
        closed_df = stream_closed_hours(
            spark, deliver(user_events=list(views)), target_dir
        )
        return values(
            closed_df, "bucket_hour", "film_id", "views", "unique_viewers", "late_views"
        )

    deadline, next_year = at(7200), ago(days=-365)
    future_view = {"client_time": next_year, "server_time": deadline - ONE_MICROSECOND}
    assert (
        process_views(
            {},
            {"film_id": "f"},
            future_view,
            {"event_type": "click", "server_time": next_year},
        )
        == []
    )
    on_time_views = [
        {"server_time": deadline - ONE_MICROSECOND},
        {"user_id": "out of order", "server_time": ago(days=1)},
    ]
    assert process_views(*on_time_views, {"server_time": deadline}) == [
        (NOW, None, 3, 2, 1),
        (NOW, "f", 1, 1, 0),
    ]
    assert values(state_of(closed_hours.CLOSED).select("key.*"), "bucket_hour") == [
        next_year
    ]

    published_folders = Store(spark, target_dir).folders(closed_hours.CLOSED)
    expected = [(ago(days=9), None, 0, 0, 1), (NOW, None, 3, 2, 1), (NOW, "f", 1, 1, 1)]
    assert process_views({"film_id": "f"}, {"client_time": ago(days=9)}) == expected
    assert Store(spark, target_dir).folders(closed_hours.CLOSED) == published_folders


def test_restart_finalizes_window_after_missed_no_data_batch(
    spark, deliver, target_dir, settings
):
    source = deliver(
        user_events=[{}, {"client_time": at(7200), "server_time": at(7200)}]
    )
    settings({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    assert stream_closed_hours(spark, source, target_dir).isEmpty()
    assert values(
        stream_closed_hours(spark, source, target_dir), "bucket_hour", "views"
    ) == [(NOW, 1)]


def test_overwritten_source_file_raises_instead_of_recomputing_final_results(
    spark, make_source, target_dir
):
    assert stream_closed_hours(spark, make_source(), target_dir).isEmpty()
    with pytest.raises(ValueError, match="was replaced"):
        stream_closed_hours(spark, make_source(user_events=[{}]), target_dir)


def test_dispatches_join_clicks_when_click_stream_is_ahead(
    spark, deliver, target_dir, state_of
):
    week, sent_at = timedelta(days=7), ago(days=30)
    times = {
        "before": sent_at - ONE_MICROSECOND,
        "at once": sent_at,
        "last": sent_at + week,
        "after": sent_at + week + ONE_MICROSECOND,
    }
    clicks = [
        CLICK_EVENT | {"request_id": name, "server_time": time}
        for name, time in times.items()
    ]
    clicks.append(
        CLICK_EVENT
        | {"user_id": "waiting", "rule_code": None, "server_time": ago(days=1)}
    )
    source = deliver(alert_rules=[{}], user_events=clicks)
    assert stream_dispatch_outcomes(spark, source, target_dir, as_of=None).isEmpty()

    unclicked = [
        {"user_id": "silent", "sent_at": NOW - week - ONE_MICROSECOND},
        {"user_id": "waiting", "sent_at": NOW - week},
    ]
    deliver(
        dispatch_history=[
            {"sent_at": sent_at},
            {"sent_at": sent_at},
            *unclicked,
            {"sent_at": sent_at, "rule_id": "gone"},
        ]
    )
    expected = [
        (n, name, "clicked") for n in (0, 1) for name in ("at once", "last")
    ] + [(2, None, "unanswered")]
    outcomes_df = stream_dispatch_outcomes(spark, source, target_dir)
    assert values(outcomes_df, "dispatch_id", "request_id", "outcome") == expected
    assert values(
        state_of(outcomes.OUTCOMES, joinSide="left").select("value.*"), "dispatch_id"
    ) == [3]
    assert state_of(outcomes.OUTCOMES, joinSide="right").isEmpty()

    deliver(
        dispatch_history=[{"sent_at": sent_at}],
        user_events=[CLICK_EVENT | {"request_id": "late", "server_time": sent_at}],
    )
    assert stream_dispatch_outcomes(spark, source, target_dir).count() == len(expected)
    late_df = Store(spark, target_dir).read(outcomes.LATE)
    assert values(late_df, "dispatch_id", "request_id") == [(None, "late"), (5, None)]


def test_dispatch_read_from_store_joins_loaded_click(spark, deliver, target_dir):
    click = record("recommendations", rule_code="rule0", action="clicked")
    job_args = (
        spark,
        deliver(
            alert_rules=[{}],
            accounts=[{"user_id": make_uuid(2)}],
            topic_records=[click],
        ),
        target_dir,
    )
    rules_live_tick(*job_args)
    event_topic_load(*job_args)
    assert values(
        stream_dispatch_outcomes(*job_args, as_of=None, from_store=True), "outcome"
    ) == ["clicked"]


def test_timeouts_match_reference_implementation_without_pandas_udfs(
    spark, deliver, target_dir, state_of, capsys
):
    rng = random.Random(4)
    store = Store(spark, target_dir)
    times = [
        at(300 * rng.randrange(8)) + rng.choice([0, 1]) * ONE_MICROSECOND
        for _ in range(200)
    ]
    log = sorted(
        (time, n, f"m{n % 30}", rng.choice(["claim", "sent"]))
        for n, time in enumerate(times)
    )
    columns = "created_at", "log_id", "message_id", "operation"
    source = deliver(
        worker_log=[dict(zip(columns, row, strict=True)) for row in log + log[:20]]
    )
    sink = timeouts.build_claim_timeout_sink(
        stream_table(spark, source, "worker_log"),
        open_stored_table(store, "outbox_messages"),
    )
    sink.stream.explain()
    assert "Pandas" not in capsys.readouterr().out

    claim_timeout = timedelta(seconds=300)
    expected = [
        (time + claim_timeout, log_id)
        for next_index, (time, log_id, message_id, operation) in enumerate(log, 1)
        if operation == "claim"
        and not any(
            row[2] == message_id and row[0] <= time + claim_timeout
            for row in log[next_index:]
        )
    ]
    stream_requeue_timeouts(spark, source, target_dir, at(2400))
    timeouts_df = Store(spark, target_dir).read(timeouts.TIMEOUTS)
    assert values(timeouts_df, "due_at", "log_id") == [
        timeout for timeout in expected if timeout[0] < at(2400)
    ]
    deliver(worker_log=[{"message_id": "late claim", "created_at": at(2399)}])
    assert (
        values(
            stream_requeue_timeouts(spark, source, target_dir, at(4000)),
            "due_at",
            "log_id",
        )
        == expected
    )
    assert values(Store(spark, target_dir).read(timeouts.LATE), "message_id") == [
        "late claim"
    ]
    assert all(
        state_of(timeouts.TIMEOUTS, operatorId=operator_id).isEmpty()
        for operator_id in range(3)
    )
