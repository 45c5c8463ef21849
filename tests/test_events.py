"""Test event loading, validation and publishing. The malformed records are synthetic."""

import json
from pathlib import Path

from reelwright.operators import dimensions, events
from reelwright.operators.attribution import attribute_clicks
from reelwright.plans.events import (
    event_table_upsert,
    event_topic_load,
    event_topic_publish,
    event_validation,
)
from reelwright.sources.event_tables import quarantine
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table
from reelwright.sources.topics import from_kafka_rows, iter_send_batches
from tests.builders import NOW, ago, record, make_uuid
from tests.comparison import assert_same_rows, collect_dicts, values


def test_load_keeps_latest_valid_record_and_is_idempotent(
    spark, make_source, target_dir
):
    source = make_source(
        topic_records=[
            record(film_id="first", progress_seconds=1),
            record(progress_seconds="2"),
            record(film_id="rejected", timestamp="soon"),
            record(film_id="earlier") | {"appended_at": ago(seconds=1)},
            record("clicks", page=404, film_id="not of this topic"),
            record("heartbeats"),
            *2 * [{"offset_no": 9, "record_value": '{"request_id": "cut'}],
        ]
    )
    for _ in range(2):
        loaded = event_topic_load(spark, source, target_dir)
        actual = values(loaded, "event_type", "film_id", "progress_seconds", "page")
        assert actual == [("click", None, None, "404"), ("view", None, 2, None)]
        rejected = quarantine(Store(spark, target_dir)).read()
        assert values(rejected, "offset_no", "rejection") == [
            (2, "bad_time"),
            (9, "not_object"),
        ]


def test_progress_must_be_a_32_bit_integer(table):
    inputs = [-5, "450", 2**31 - 1, 2**31, 12.5, 1.0, True, " 7", "n/a", None]
    parsed = events.parse_records(
        table("topic_records", [record(progress_seconds=value) for value in inputs])
    )
    expected = [-5, 450, 2**31 - 1] + 7 * [None]
    assert values(parsed, "offset_no", "progress_seconds") == list(enumerate(expected))


def test_upsert_replaces_entire_row_even_with_older_timestamp(
    spark, make_source, target_dir
):
    source = make_source(
        user_events=[
            {"request_id": request_id, "film_id": "old"}
            for request_id in ("kept", "replaced")
        ],
        topic_records=[
            record(request_id="replaced", server_timestamp=ago(days=9).isoformat()),
            record(request_id="inserted", film_id="new"),
            record(request_id="kept", user_id=None),
        ],
    )
    first_result = event_table_upsert(spark, source, target_dir)
    assert values(
        first_result, "request_id", "outcome", "film_id", "ingestion_time"
    ) == [
        ("inserted", "inserted", "new", NOW),
        ("kept", "kept", "old", None),
        ("replaced", "replaced", None, NOW),
    ]
    rerun_result = event_table_upsert(spark, source, target_dir)
    assert_same_rows(
        collect_dicts(rerun_result.drop("outcome")),
        collect_dicts(first_result.drop("outcome")),
    )


def test_event_validation_rules(spark, make_source, target_dir):
    view = {"film_id": make_uuid(3).upper(), "progress_seconds": 2**40}
    cases = [
        (record(**view, timestamp=...), []),
        (record(**view, timestamp=None), []),
        (record(**view, server_timestamp=...), ["bad_time"]),
        (record(user_id="nobody", progress_seconds=1.5), ["bad_id", "bad_progress"]),
        (record("clicks", element_id="", page="/"), []),
        (record("clicks", element_id="x", page=404), ["bad_text"]),
        (record("custom_events", event_type="x", payload={"a": "é" * 1354}), []),
        (
            record("custom_events", event_type="x", payload={"ab": "é" * 1354}),
            ["bad_payload"],
        ),
        (record("custom_events", payload="{}"), ["bad_payload", "bad_text"]),
        (record("recommendations", rule_code="r", action="opened", film_id=None), []),
        (
            record("recommendations", rule_code="r", action="Opened", film_id="7"),
            ["bad_action", "bad_id"],
        ),
        ({"record_value": "[]"}, ["not_object"]),
    ]
    invalid = event_validation(
        spark, make_source(topic_records=[row for row, _ in cases]), target_dir
    )
    assert values(invalid, "offset_no", "reasons") == [
        (n, reasons) for n, (_, reasons) in enumerate(cases) if reasons
    ]
    valid = values(Store(spark, target_dir).read("valid_records"), "record_value")
    assert [json.loads(text)["timestamp"] for text in valid] == 5 * [NOW.isoformat()]


def test_load_stays_paused_after_batch_exceeds_error_budget(table):
    records = table(
        "topic_records",
        [record() if is_valid else {} for is_valid in (1, 1, 0, 0, 0, 1, 1)],
    )
    report = events.compute_error_budget(
        records.union(records), batch_size=3, max_errors=1
    )
    assert values(
        report, "batch_no", "records", "rejected", "over_budget", "paused"
    ) == [
        (1, 3, 1, False, False),
        (2, 3, 2, True, True),
        (3, 1, 0, False, True),
    ]


def test_published_records_round_trip_and_preserve_order(
    spark, make_source, tmp_path, settings, any_group_size
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    views = [
        {"user_id": f"u{n % 2}", "server_time": ago(microseconds=n), "film_id": 'a"b'}
        for n in range(20)
    ]
    payloads = ['{"n": [1, null]}', '{"cut', "plain é", None]
    source = make_source(
        user_events=views
        + [{"event_type": "custom", "payload": text} for text in payloads]
    )
    published = event_topic_publish(spark, source, topics_dir=str(tmp_path / "topics"))
    parsed = events.parse_records(published.select("topic", "record_value")).select(
        *events.EVENT_COLUMNS
    )
    assert_same_rows(
        collect_dicts(parsed),
        collect_dicts(read_table(spark, source, "user_events").drop("ingestion_time")),
    )
    files = sorted(Path(tmp_path, "topics", "topic=views").glob("*.json"))
    written_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    expected_order = [
        (user, sequence_no) for user in ("u0", "u1") for sequence_no in range(1, 11)
    ]
    assert [
        (row["record_key"], row["sequence_no"]) for row in written_rows
    ] == expected_order
    sent_sequence_nos = []
    for batch in iter_send_batches(
        published.filter("topic = 'views' AND record_key = 'u0'")
    ):
        rows = batch.selectExpr("sequence_no", "spark_partition_id() AS task").collect()
        assert len({row.task for row in rows}) == 1
        sent_sequence_nos += [row.sequence_no for row in rows]
    assert sent_sequence_nos == list(range(1, 11))


def test_payload_round_trip_preserves_numeric_precision(spark, make_source):
    payload = r'{"sum":12345678901234567.89,"at":1741975200.123456789,"far":[1e400,-0.10],"text":"\"1.50, \\"}'
    source = make_source(user_events=[{"event_type": "custom", "payload": payload}])
    make_source(
        topic_records=collect_dicts(
            event_topic_publish(spark, source).select("topic", "record_value")
        )
    )
    assert values(event_topic_load(spark, source), "payload") == [payload]


def test_kafka_rows_convert_to_topic_record_schema(spark, table):
    kafka_df = spark.sql(
        """SELECT binary('u') AS key, binary('{}') AS value, 'views' AS topic,
                  1 AS partition, 2L AS offset, now() AS timestamp"""
    )
    assert from_kafka_rows(kafka_df).dtypes == table("topic_records", []).dtypes


def test_click_is_attributed_to_latest_dispatch_as_of_click_time(table, any_group_size):
    dispatches = [{"sent_at": ago(seconds=seconds)} for seconds in (100, 50, 50, -10)]
    click = {"event_type": "recommendation", "action": "clicked", "rule_code": "rule0"}
    clicks = [
        click | {"server_time": ago(seconds=seconds)} for seconds in (101, 50.5, 50, 0)
    ]
    dispatch_log = dimensions.dispatch_log(
        table("dispatch_history", dispatches), table("alert_rules", [{}])
    )
    attributed = attribute_clicks(
        table("user_events", [*clicks, click | {"rule_code": None}]), dispatch_log
    )
    assert values(attributed, "request_id", "dispatch_id", "delay_seconds") == [
        ("r0", None, None),
        ("r1", 0, 49),
        ("r2", 2, 0),
        ("r3", 2, 50),
        ("r4", None, None),
    ]
