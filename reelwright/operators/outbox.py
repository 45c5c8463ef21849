"""Outbox message state machine: pending, queued, sending, then sent or dead.

Each transition returns only the affected messages, in their updated state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    instr,
    lit,
    shiftleft,
    shiftrightunsigned,
    substr,
    substring,
    substring_index,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from reelwright.functions.common import page_number, translate
from reelwright.functions.ids import derived_uuid
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.ordering import row_number_by_ranges

MESSAGE_KEY = ["task_id", "user_id", "run_at"]
MAX_ATTEMPTS = 5
BACKOFF_SECONDS = 30
MAX_NOTE_LENGTH = 255
# Timeout for each status, measured from when the message was queued.
STATUS_TIMEOUTS = {"queued": timedelta(seconds=300), "sending": timedelta(seconds=600)}
# Maps each worker log operation to its resulting state, listed in delivery cycle order.
STATE_BY_OPERATION = {
    "recovery_requeue": "pending",
    "claim": "queued",
    "failed:pending": "pending",
    "failed:dead": "dead",
    "sent": "sent",
}
MISSING_ADDRESS_ERROR = "missing recipient_address"


def build_pending_messages(drafts: DataFrame, as_of: datetime) -> DataFrame:
    """Convert drafts to pending outbox rows. Ids are derived from task, user and run, so they are stable across retries."""
    return drafts.drop("skip_reason").withColumns(
        {
            "message_id": derived_uuid(
                "task_id", "user_id", unix_micros("run_at").cast("string")
            ),
            "status": lit("pending"),
            "attempts": lit(0),
            "last_error": lit(None).cast("string"),
            "created_at": lit(as_of),
            **dict.fromkeys(
                ["next_attempt_at", "queued_at", "sent_at"], _null_timestamp()
            ),
        }
    )


def claim(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Queue all due messages, recording in ``waiting`` when each became due."""
    due = messages.filter(
        (col("status") == "pending")
        & coalesce(col("next_attempt_at") <= as_of, lit(True))
    )
    updates = {
        "status": lit("queued"),
        "queued_at": lit(as_of),
        "next_attempt_at": _null_timestamp(),
    }
    return due.withColumns(
        {"waiting": coalesce("next_attempt_at", "created_at")} | updates
    )


def assign_claim_batches(claimed: DataFrame, batch_size: int) -> DataFrame:
    """Assign claimed messages a ``batch_no``, longest waiting first. Large text columns are dropped before the sort."""
    numbered = row_number_by_ranges(
        claimed.drop("subject", "body", "last_error"), [], ["waiting", "message_id"]
    )
    return numbered.withColumn("batch_no", page_number("place", batch_size))


def get_handed_off_messages(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the messages handed off to a sender, deduplicated by id. Unknown ids have nulls in all other columns."""
    return (
        deliveries.select("message_id")
        .dropna()
        .distinct()
        .join(messages, "message_id", "left")
    )


def add_send_decisions(messages: DataFrame) -> DataFrame:
    """Add the sender's ``decision`` for each message and update its status, attempts and last error to match."""
    decision = expr("""
        CASE WHEN status IS NULL THEN 'not_found'
             WHEN status IN ('sent', 'dead') THEN 'skip_' || status
             WHEN channel = 'email' AND coalesce(recipient_address, '') = '' THEN 'no_address'
             ELSE 'send' END""")
    updates = {
        "status": expr(
            "CASE decision WHEN 'send' THEN 'sending' WHEN 'no_address' THEN 'dead' ELSE status END"
        ),
        "attempts": expr("attempts + int(decision IN ('send', 'no_address'))"),
        "last_error": expr(
            f"if(decision = 'no_address', '{MISSING_ADDRESS_ERROR}', last_error)"
        ),
    }
    return messages.withColumn("decision", decision).withColumns(updates)


def mark_sent(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Mark messages as sent, clearing any previous error and scheduled retry."""
    return messages.withColumns(
        {
            "status": lit("sent"),
            "sent_at": lit(as_of),
            "last_error": lit(None).cast("string"),
            "next_attempt_at": _null_timestamp(),
        }
    )


def fail(
    messages: DataFrame,
    error: Column,
    as_of: datetime,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Schedule failed messages for retry with exponential backoff, or mark them dead after ``max_attempts``."""
    can_retry = col("attempts") < max_attempts
    backoff = expr(
        f"make_dt_interval(0, 0, 0, shiftleft({BACKOFF_SECONDS}L, greatest(attempts, 0)))"
    )
    return messages.withColumns(
        {
            "status": when(can_retry, "pending").otherwise("dead"),
            "next_attempt_at": when(can_retry, lit(as_of) + backoff),
            "last_error": error,
        }
    )


def requeue_stuck(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Reset messages that have exceeded their status timeout to pending."""
    is_stuck = lit(False)
    for status, timeout in STATUS_TIMEOUTS.items():
        is_stuck |= (col("status") == status) & (col("queued_at") < as_of - timeout)
    return requeue(messages.filter(is_stuck))


def requeue(messages: DataFrame) -> DataFrame:
    """Reset messages to pending, recording the previous status in ``stuck_from``."""
    return messages.withColumns(
        {
            "stuck_from": col("status"),
            "status": lit("pending"),
            "next_attempt_at": _null_timestamp(),
            "last_error": expr(
                "coalesce(last_error, '') || ' [recovery: stuck from ' || status || ']'"
            ),
        }
    )


def build_log_entries(
    messages: DataFrame,
    worker_id: str,
    operation: Column,
    note: Column,
    timestamp: Column,
) -> DataFrame:
    """Build one worker log entry per message. Ids are deterministic and break timestamp ties by delivery stage."""
    entries = messages.select(
        lit(worker_id).alias("worker_id"),
        operation.alias("operation"),
        "message_id",
        substring(note.cast("string"), 1, MAX_NOTE_LENGTH).alias("note"),
        timestamp.alias("created_at"),
    )
    stage = array_position(lit(list(STATE_BY_OPERATION)), col("operation"))
    log_id = shiftleft(stage, 60) + shiftrightunsigned(
        xxhash64("message_id", "created_at"), 4
    )
    return entries.select(log_id.alias("log_id"), "*")


def replay_log(log: DataFrame) -> DataFrame:
    """Compute each message's latest state and its claim, failure and requeue counts."""
    failure_filter = "FILTER (WHERE startswith(operation, 'failed:'))"
    return (
        _with_state(log)
        .groupBy("message_id")
        .agg(
            expr("max_by(state, struct(created_at, log_id)) AS state"),
            expr("max(created_at) AS state_since"),
            expr("count_if(operation = 'claim') AS claims"),
            expr(f"count(*) {failure_filter} AS failures"),
            expr("count_if(operation = 'recovery_requeue') AS requeues"),
            expr(
                f"max_by(note, struct(created_at, log_id)) {failure_filter} AS last_note"
            ),
        )
    )


def extract_message_states(log: DataFrame) -> DataFrame:
    """Convert log entries to message state rows for ``combine_states``."""
    return _with_state(log).selectExpr(
        "message_id",
        "state",
        "created_at AS state_since",
        "log_id",
        "bigint(operation = 'claim') AS claims",
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Aggregate to one row per message with its latest state and total claims. The output can be re-aggregated."""
    return (
        states.groupBy("message_id")
        .agg(
            expr("max(struct(state_since, log_id, state)) AS last"),
            F.sum("claims").alias("claims"),
        )
        .select("message_id", "last.*", "claims")
    )


def is_overdue(as_of: datetime) -> Column:
    """Return whether a replayed message is still queued past its timeout."""
    return (col("state") == "queued") & (
        col("state_since") < as_of - STATUS_TIMEOUTS["queued"]
    )


def build_inboxes(messages: DataFrame, size: int = 50) -> DataFrame:
    """Return the latest ``size`` messages for each user."""
    inbox_cols = [
        "message_id",
        "channel",
        "subject",
        "body",
        "body_format",
        "status",
        "sent_at",
        "created_at",
    ]
    latest = get_top_n_rows(
        messages, ["user_id"], [desc("created_at"), "message_id"], size
    )
    return latest.select("user_id", "place", *inbox_cols)


def journal(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return all messages with their task name, omitting the body."""
    return messages.join(
        tasks.select("task_id", "task_name"), "task_id", "left"
    ).select(
        "message_id",
        "task_id",
        "task_name",
        "user_id",
        "channel",
        "recipient_address",
        "status",
        "attempts",
        "subject",
        "created_at",
        "sent_at",
        "next_attempt_at",
        "last_error",
    )


def extract_labelled_lists(messages: DataFrame, label: str) -> DataFrame:
    """Extract the rest of the line after ``label`` from each body containing it, as text and split on commas."""
    after_label = substr(col("body"), instr("body", label) + len(label))
    rest_of_line = trim(substring_index(after_label, "\n", 1))
    return (
        messages.filter(col("body").contains(label))
        .select(
            "message_id",
            "task_id",
            "recipient_address",
            rest_of_line.alias("genres_text"),
        )
        .selectExpr(
            "*",
            "array_remove(transform(split(genres_text, ','), piece -> trim(piece)), '') AS genres",
        )
    )


def _with_state(log: DataFrame) -> DataFrame:
    transitions = log.filter(
        col("message_id").isNotNull() & col("operation").isin(*STATE_BY_OPERATION)
    )
    return transitions.withColumn(
        "state", translate(col("operation"), STATE_BY_OPERATION)
    )


def _null_timestamp() -> Column:
    return lit(None).cast("timestamp")
