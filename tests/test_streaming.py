"""Test streaming queries with handcrafted micro-batches, restarting the query after each batch."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from reelwright.operators import dimensions
from reelwright.plans.warehouse import mart_film_watch_hourly
from reelwright.sources.event_tables import quarantine, read_topic_events
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.store import Store
from reelwright.streaming import events, logs, marts
from tests.builders import NOW, make_access_log_line, ago, record
from tests.comparison import collect_dicts, query_rows, values

STREAMED_TABLES = {
    "stream_event_load": ["topic_records"],
    "stream_event_enrichment": ["user_events"],
    "stream_film_watch_hourly": ["topic_records"],
    "stream_rule_conversion": ["dispatch_history", "user_events"],
    "stream_hourly_viewers_approx": ["user_events"],
    "stream_rate_limit": ["container_logs"],
    "stream_message_state": ["worker_log"],
    "log_ingest": ["container_logs"],
}
# The smallest tables have so few viewers per hour that the sketch estimate is exact.
HOURLY_VIEWERS_SQL = """
    SELECT date_trunc('hour', client_time) AS bucket_hour, count(*) AS views, count(DISTINCT user_id) AS approx_viewers
    FROM user_events WHERE event_type = 'view' GROUP BY ALL"""


@pytest.fixture
def feed(spark, table, tmp_path, target_dir):
    """Return a helper that appends rows to source tables, runs ``build_sink(*streams, store)`` and returns the store."""

    def run(build_sink, **tables: list[dict]) -> Store:
        for name, rows in tables.items():
            table(name, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
        store = Store(spark, target_dir)
        streams = [
            spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in tables
        ]
        build_sink(*streams, store).drain()
        return store

    return run


def test_out_of_order_record_does_not_overwrite_newer_version(feed):
    malformed_record = {"offset_no": 7, "record_value": "ping"}
    feed(
        events.load_events,
        topic_records=[record(offset_no=5, film_id="new"), malformed_record],
    )
    store = feed(
        events.load_events,
        topic_records=[record(offset_no=4, film_id="old"), malformed_record],
    )
    assert values(read_topic_events(store), "film_id") == ["new"]
    assert values(quarantine(store).read(), "offset_no") == [7]


def test_batch_replay_after_crash_is_idempotent(feed, monkeypatch):
    claim = {"message_id": "m", "operation": "claim"}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "merge_appends", lambda *_: 1 / 0)
        feed(
            logs.track_messages,
            worker_log=[
                claim | {"log_id": 1},
                claim | {"log_id": 2, "operation": "sent"},
            ],
        )
    late_claim = claim | {"log_id": 3, "created_at": ago(hours=1)}
    feed(logs.track_messages, worker_log=[late_claim])
    store = feed(logs.track_messages, worker_log=[])
    assert values(logs.message_states(store).read(), "state", "claims") == [("sent", 2)]


def test_job_resumes_after_failure(spark, make_source, target_dir, monkeypatch):
    source = make_source(user_events=[{"user_id": f"u{n % 5}"} for n in range(30)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "merge_appends", lambda *_: 1 / 0)
        marts.stream_hourly_viewers_approx(spark, source, target_dir)
    for _ in range(2):
        hourly_df = marts.stream_hourly_viewers_approx(spark, source, target_dir)
        assert values(hourly_df, "views", "approx_viewers") == [(30, 5)]


def test_single_file_source_is_reprocessed_after_overwrite(
    spark, make_source, target_dir
):
    for count in (1, 3):
        records = [record(request_id=f"r{i}") for i in range(count)]
        source = make_source(
            topic_records=records,
            worker_log=count * [{"message_id": "m"}],
            user_events=count * [{"user_id": ""}],
        )
        assert events.stream_event_load(spark, source, target_dir).count() == count
        assert (
            events.stream_event_enrichment(spark, source, target_dir).count() == count
        )
        assert values(
            logs.stream_message_state(spark, source, target_dir), "claims"
        ) == [count]
        hourly_df = marts.stream_hourly_viewers_approx(spark, source, target_dir)
        assert values(hourly_df, "views", "approx_viewers") == [(count, 1)]


def test_running_stream_shares_store_with_mart_refresh(
    spark, table, make_source, target_dir, monkeypatch
):
    source = make_source(user_events=[{"request_id": "history"}])
    # Simulate the Kafka broker with a local directory.
    broker_dir = Path(source, "broker")
    broker_dir.mkdir()
    records_df = spark.readStream.schema(SCHEMAS["topic_records"]).parquet(
        str(broker_dir)
    )
    monkeypatch.setattr(events, "kafka_stream", lambda *_: records_df)
    query = events.follow_topics(spark, "unused", target_dir, every_seconds=0)
    try:
        for i in (1, 2):
            table("topic_records", [record(request_id=f"r{i}")]).write.mode(
                "append"
            ).parquet(str(broker_dir))
            query.processAllAvailable()
            assert values(
                mart_film_watch_hourly(spark, source, target_dir), "views"
            ) == [1 + i]
    finally:
        query.stop()


def test_empty_input_produces_empty_tables(spark, make_source, tmp_path):
    assert events.stream_event_load(spark, make_source()).count() == 0
    (tmp_path / "topic_records.parquet").mkdir()
    assert events.stream_event_load(spark, str(tmp_path)).count() == 0


def test_later_batches_use_refreshed_dimensions(feed, table):
    def make_sink_factory(title: str):
        films_df = dimensions.film_dimension(
            table("films", [{"title": title}]), table("film_links", []), NOW
        )
        users_df = dimensions.user_dimension(table("accounts", []))
        return lambda stream, store: events.enrich_events(
            stream, store, lambda: (films_df, users_df)
        )

    feed(make_sink_factory("Draft"), user_events=[{"request_id": "a", "film_id": "f0"}])
    store = feed(
        make_sink_factory("Final"),
        user_events=[{"request_id": "b", "film_id": "f0"}, {"request_id": "c"}],
    )
    assert values(store.read(events.ENRICHED_EVENTS_TABLE), "request_id", "title") == [
        ("a", "Draft"),
        ("b", "Final"),
        ("c", None),
    ]


def test_updated_view_event_is_retracted_from_previous_group(feed):
    previous_hour = ago(hours=1)
    film_by_request = {"a": "x", "b": "y", "c": "y", "d": "z"}
    first_batch = [
        record(offset_no=n, request_id=key, film_id=film_by_request[key])
        for n, key in enumerate(film_by_request, 10)
    ]
    feed(marts.track_film_hours, topic_records=first_batch)
    second_batch = [
        record(offset_no=20, request_id="a", timestamp=previous_hour.isoformat()),
        record(
            offset_no=21,
            request_id="b",
            timestamp=previous_hour.isoformat(),
            user_id="other",
        ),
        record(offset_no=1, request_id="d", film_id="stale"),
    ]
    store = feed(marts.track_film_hours, topic_records=second_batch)
    mart = marts.film_hours(store)
    expected = [(previous_hour, None, 2, 2), (NOW, "y", 1, 1), (NOW, "z", 1, 1)]
    assert (
        values(mart.read(), "bucket_hour", "film_id", "views", "unique_viewers")
        == expected
    )
    replayed_store = feed(
        marts.track_film_hours, topic_records=[record("clicks"), *second_batch]
    )
    assert replayed_store.folders(mart.name) == store.folders(mart.name)


def test_conversion_counts_clicks_arriving_before_or_after_dispatch(feed, table):
    def update_funnel(sent: str, clicked: str) -> list[tuple]:
        click = {
            "event_type": "recommendation",
            "action": "clicked",
            "rule_code": "rule0",
        }
        store = feed(
            lambda dispatches, clicks, store: marts.track_conversion(
                dispatches, clicks, store, table("alert_rules", [{}])
            ),
            dispatch_history=[{"user_id": user} for user in sent],
            user_events=[click | {"user_id": user} for user in clicked],
        )
        return values(store.read(marts.FUNNEL_TABLE), "sent_users", "clicked_users")

    assert update_funnel(sent="", clicked="ax") == []
    assert update_funnel(sent="aabc", clicked="") == [(3, 1)]
    assert update_funnel(sent="ad", clicked="abd") == [(4, 3)]
    assert update_funnel(sent="a", clicked="a") == [(4, 3)]


def test_late_log_lines_are_deduplicated_and_partitioned_by_event_date(feed):
    late_line = make_access_log_line(time=ago(days=3), line_id=1)
    feed(
        logs.ingest_logs,
        container_logs=[
            late_line,
            {"line_id": 2, "message": '{"level": "INFO", "try": 2}'},
        ],
    )
    store = feed(
        logs.ingest_logs,
        container_logs=[
            late_line,
            late_line | {"line_id": 3},
            late_line | {"line_id": 3},
        ],
    )
    assert values(store.read(logs.LOG_LINES_TABLE, {"2025-03-11"}), "line_id") == [1, 3]
    assert store.read(logs.LOG_LINES_TABLE, {"2025-03-14"}).first().json_fields == {
        "level": "INFO",
        "try": "2",
    }


def test_late_hit_shifts_subsequent_rate_limit_windows(feed):
    start = ago(hours=18, seconds=100)

    def update_windows(*seconds: int) -> list[tuple]:
        lines = [
            make_access_log_line(
                "/auth/login", start + timedelta(seconds=second), line_id=second
            )
            for second in seconds
        ]
        windows_df = logs.rate_windows(
            feed(logs.track_rate_limits, container_logs=lines)
        ).read()
        return [
            ((window_start - start).seconds, hits)
            for window_start, hits in values(windows_df, "window_start", "hits")
        ]

    assert update_windows(30, 70, 95, 500) == [(30, 2), (95, 1), (500, 1)]
    assert update_windows(140, 70) == [(30, 2), (95, 2), (500, 1)]
    assert update_windows(0) == [(0, 2), (70, 2), (140, 1), (500, 1)]


def test_approx_viewers_are_within_tolerance_of_exact_counts(spark, source_dir):
    exact_rows = query_rows(
        source_dir,
        """SELECT date_trunc('hour', client_time) AS hour, count(*) AS views, count(DISTINCT user_id) AS viewers
           FROM user_events WHERE event_type = 'view' GROUP BY ALL""",
    )
    estimates = {
        row["bucket_hour"]: row
        for row in collect_dicts(marts.stream_hourly_viewers_approx(spark, source_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row["hour"]]["views"] == row["views"]
        assert estimates[row["hour"]]["approx_viewers"] == pytest.approx(
            row["viewers"], rel=0.04, abs=1
        )
