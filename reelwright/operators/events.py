"""Parse, validate and serialize events, converting between Kafka records and the wide event table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    nvl2,
    overlay,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    when,
)

from reelwright.functions.common import (
    failed_checks,
    evaluate_once,
    page_number,
    translate,
)
from reelwright.functions.ids import is_uuid
from reelwright.functions.json_text import (
    as_string,
    escaped_length,
    json_fields,
    parse_json_variant,
    get_json_field,
)
from reelwright.functions.times import format_iso_time, parse_iso_time
from reelwright.operators.keyed import get_latest_rows
from reelwright.operators.ordering import row_number_by_ranges, row_number_in_groups


@dataclass(frozen=True)
class Topic:
    """A topic's event type and the mapping from its topic-specific JSON fields to event columns."""

    event_type: str
    columns: dict[str, str]


TOPICS = {
    "views": Topic(
        "view", {"film_id": "film_id", "progress_seconds": "progress_seconds"}
    ),
    "clicks": Topic("click", {"element_id": "element_id", "page": "page"}),
    "custom_events": Topic(
        "custom", {"event_type": "custom_event_type", "payload": "payload"}
    ),
    "recommendations": Topic(
        "recommendation",
        {
            "rule_code": "rule_code",
            "notification_message_id": "notification_message_id",
            "action": "action",
            "film_id": "film_id",
        },
    ),
}
COMMON_FIELDS = ["request_id", "user_id", "timestamp", "server_timestamp"]
TOPIC_COLUMNS = {
    field: column
    for topic in TOPICS.values()
    for field, column in topic.columns.items()
}

EVENT_KEY = ["request_id", "event_type"]
EVENT_COLUMNS = [
    *EVENT_KEY,
    "user_id",
    "client_time",
    "server_time",
    "film_id",
    "progress_seconds",
    "element_id",
    "page",
    "custom_event_type",
    "rule_code",
    "notification_message_id",
    "action",
    "payload",
]
KAFKA_RECORD_KEY = ["topic", "partition_no", "offset_no"]
ARRIVAL_ORDER = ["appended_at", "partition_no", "offset_no"]

ACTIONS = ["opened", "clicked", "dismissed"]
MAX_PAYLOAD_LENGTH = 8132
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records from the event topics into event columns and a ``rejection`` reason, null if accepted.

    Parsing is lenient: a record is rejected only if it lacks a request id, a user id or parseable timestamps.
    """
    columns = {
        "request_id": col("fields.request_id"),
        "event_type": translate(
            col("topic"), {name: topic.event_type for name, topic in TOPICS.items()}
        ),
        "user_id": col("fields.user_id"),
        "client_time": parse_iso_time(col("fields.timestamp")),
        "server_time": parse_iso_time(col("fields.server_timestamp")),
    }
    for field, column in TOPIC_COLUMNS.items():
        topics_with_field = [
            name for name, topic in TOPICS.items() if field in topic.columns
        ]
        columns[column] = when(
            col("topic").isin(topics_with_field), col(f"fields.{field}")
        )
    progress = columns["progress_seconds"]
    columns["progress_seconds"] = when(
        progress.rlike(INTEGER_PATTERN), progress.try_cast("int")
    )
    rejection = expr("""
        CASE WHEN fields IS NULL THEN 'not_object'
             WHEN request_id IS NULL OR user_id IS NULL THEN 'missing_id'
             WHEN client_time IS NULL OR server_time IS NULL THEN 'bad_time' END""")
    return (
        _parse_json_fields(records)
        .withColumns(columns)
        .withColumn("rejection", rejection)
        .drop("fields")
    )


def get_latest_events(parsed: DataFrame) -> DataFrame:
    """Return the last accepted record to arrive for each event key, including its ``ARRIVAL_ORDER`` columns."""
    return get_latest_rows(
        parsed.filter("rejection IS NULL").select(*EVENT_COLUMNS, *ARRIVAL_ORDER),
        EVENT_KEY,
        ARRIVAL_ORDER,
    )


def get_last_ingested_events(user_events: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given columns from the most recently ingested version of each event."""
    versions = user_events.select(*EVENT_KEY, *columns, "ingestion_time")
    return get_latest_rows(versions, EVENT_KEY, ["ingestion_time"]).drop(
        "ingestion_time"
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected records with their raw values."""
    return (
        parsed.filter("rejection IS NOT NULL")
        .select(*KAFKA_RECORD_KEY, "record_value", "rejection")
        .distinct()
    )


def compute_error_budget(
    records: DataFrame, batch_size: int = 200_000, max_errors: int = 1000
) -> DataFrame:
    """Split each topic into load batches, marking them ``paused`` from the first one that exceeds ``max_errors``."""
    outcomes = (
        parse_records(records)
        .selectExpr("topic", *ARRIVAL_ORDER, "rejection IS NOT NULL AS failed")
        .distinct()
    )
    return (
        row_number_by_ranges(outcomes, ["topic"], ARRIVAL_ORDER)
        .groupBy("topic", page_number("place", batch_size).alias("batch_no"))
        .agg(count("*").alias("records"), count_if("failed").alias("rejected"))
        .withColumn("over_budget", col("rejected") > max_errors)
        .withColumn(
            "paused",
            F.max("over_budget").over(Window.partitionBy("topic").orderBy("batch_no")),
        )
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records from the event topics and list their strict validation failures in ``reasons``."""
    fields, topic = col("fields"), col("topic")

    def is_string(name: str) -> Column:
        return as_string(get_json_field(col("typed"), name)).isNotNull()

    def is_null_or_uuid(name: str) -> Column:
        return fields[name].isNull() | is_uuid(fields[name])

    def check_for_topic(topic_name: str, condition: Column) -> Column:
        return (topic != topic_name) | condition

    reasons = failed_checks(
        {
            "bad_id": is_uuid(fields["request_id"])
            & is_uuid(fields["user_id"])
            & check_for_topic("views", is_uuid(fields["film_id"]))
            & check_for_topic(
                "recommendations",
                is_null_or_uuid("film_id") & is_null_or_uuid("notification_message_id"),
            ),
            "bad_time": parse_iso_time(fields["server_timestamp"]).isNotNull()
            & (
                fields["timestamp"].isNull()
                | parse_iso_time(fields["timestamp"]).isNotNull()
            ),
            "bad_progress": check_for_topic(
                "views", fields["progress_seconds"].rlike(INTEGER_PATTERN)
            ),
            "bad_text": check_for_topic(
                "clicks", is_string("element_id") & is_string("page")
            )
            & check_for_topic("custom_events", is_string("event_type"))
            & check_for_topic("recommendations", is_string("rule_code")),
            "bad_payload": check_for_topic(
                "custom_events",
                fields["payload"].startswith("{")
                & (escaped_length(fields["payload"]) <= MAX_PAYLOAD_LENGTH)
                & ~is_string("payload"),
            ),
            "bad_action": check_for_topic(
                "recommendations", fields["action"].isin(ACTIONS)
            ),
        }
    )
    return (
        _parse_json_fields(records.distinct())
        .withColumn(
            "typed",
            evaluate_once(when(topic != "views", try_parse_json("record_value"))),
        )
        .withColumn(
            "reasons",
            evaluate_once(
                when(fields.isNull(), array(lit("not_object"))).otherwise(reasons)
            ),
        )
        .withColumn(
            "missing_time",
            when(fields["timestamp"].isNull(), fields["server_timestamp"]),
        )
        .drop("fields", "typed")
    )


def valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation.

    A missing client timestamp is filled with the server timestamp; the rest of the raw value is unchanged.
    """
    value_with_timestamp = regexp_replace(
        "record_value",
        lit(r"\}\s*\z"),
        format_string(',"timestamp":"%s"}', "missing_time"),
    )
    return (
        validated.filter("size(reasons) = 0")
        .withColumn(
            "record_value", nvl2("missing_time", value_with_timestamp, "record_value")
        )
        .drop("reasons", "missing_time")
    )


def invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw values and failure reasons."""
    return validated.filter("size(reasons) > 0").select(
        *KAFKA_RECORD_KEY, "record_value", "reasons"
    )


def sequence_events(events: DataFrame) -> DataFrame:
    """Add each event's ``topic`` and its ``sequence_no`` per user and topic, dropping unknown event types."""
    topic = translate(
        col("event_type"), {topic.event_type: name for name, topic in TOPICS.items()}
    )
    known_events = events.filter(
        col("event_type").isin([topic.event_type for topic in TOPICS.values()])
    )
    numbered = row_number_in_groups(
        known_events,
        ["event_type", "user_id"],
        {"sequence_no": ["server_time", "request_id"]},
    )
    return numbered.withColumn("topic", topic)


def serialize_event(events: DataFrame) -> Column:
    """Serialize an event to a JSON record value that ``parse_records`` can read back. Missing columns are omitted."""

    def select_topic_field(field: str) -> Column:
        event_types = [
            topic.event_type for topic in TOPICS.values() if field in topic.columns
        ]
        return when(
            col("event_type").isin(event_types), col(TOPIC_COLUMNS[field])
        ).alias(field)

    present_fields = [
        field for field, column in TOPIC_COLUMNS.items() if column in events.columns
    ]
    record = to_json(
        struct(
            "request_id",
            "user_id",
            format_iso_time("client_time").alias("timestamp"),
            format_iso_time("server_time").alias("server_timestamp"),
            *[
                select_topic_field(field)
                for field in present_fields
                if field != "payload"
            ],
        )
    )
    if "payload" not in present_fields:
        return record
    # Embed a valid JSON payload verbatim to preserve the precision and formatting of its numbers.
    payload = select_topic_field("payload")
    quoted_payload = to_json(payload.cast("variant"))
    payload_json = when(parse_json_variant(payload).isNotNull(), payload).otherwise(
        quoted_payload
    )
    prefix = coalesce(concat(lit('{"payload":'), payload_json, lit(",")), lit("{"))
    return overlay(record, prefix, 1, 1)


def _parse_json_fields(records: DataFrame) -> DataFrame:
    fields = json_fields(col("record_value"), [*COMMON_FIELDS, *TOPIC_COLUMNS])
    return records.filter(col("topic").isin(*TOPICS)).withColumn(
        "fields", evaluate_once(fields)
    )
