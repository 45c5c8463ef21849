"""Requeue a claimed message as soon as its claim times out, even if no further log rows arrive for it.

The timeout depends on whether the message has moved from queued to sending, a transition that workers
do not log. Each claim therefore starts one timer per status. When a timer fires with nothing logged
since the claim, the message's current outbox status determines whether that timeout applies.

Timers are session windows: a claim opens a session with its timeout as the gap, and any row within the gap
joins it. A claim has therefore timed out if and only if it is the last row of a closed session.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, session_window, window, window_time

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators.outbox import STATUS_TIMEOUTS, extract_message_states, requeue
from reelwright.operators.skew import materialize_with_size
from reelwright.session import materialize
from reelwright.sources.kept_tables import kept_table
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.outbox_tables import read_open_messages, build_transition_writes
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.timeline import (
    DEFAULT_LATENESS,
    STREAM_TIME_COLUMN,
    TimedSink,
    StreamWatermark,
    append_by_week,
    open_ordered_streams,
)

TIMEOUTS, LATE = "claim_timeouts", "late_log_rows"
WORKER_ID = "timeout-watch"


def build_claim_timeout_sink(
    worker_log: DataFrame, outbox: KeyedTable, lateness: timedelta = DEFAULT_LATENESS
) -> TimedSink:
    """Build a sink that appends each timed-out claim and requeues its message if the claim is still current.

    The timeout record, the message's reset to pending and its log entry are committed atomically. Rows that
    arrive more than ``lateness`` out of order do not cancel a timeout and go to ``late_log_rows``.
    """
    watermark = StreamWatermark(outbox.store, TIMEOUTS, lateness)
    message_states = extract_message_states(worker_log)
    expired_claims = _find_expired_claims(
        watermark.timed(message_states, "state_since")
    )

    def build_writes(candidates: DataFrame, late_rows: DataFrame) -> list[Write]:
        in_flight = read_open_messages(outbox).filter(
            col("status").isin(*STATUS_TIMEOUTS)
        )
        expired = candidates.join(
            in_flight, ["message_id", "queued_at"], "left"
        ).filter("stuck_from = nvl(status, 'queued')")
        expired = materialize(expired.withColumn("requeued", col("status").isNotNull()))
        timeouts = expired.select(
            "log_id", "message_id", "stuck_from", "due_at", "requeued"
        )
        requeued = materialize_with_size(
            requeue(expired.filter("requeued")), outbox.keys
        )
        log_fields = lit("recovery_requeue"), col("stuck_from"), col("due_at")
        return [
            append_by_week(TIMEOUTS, timeouts, "due_at"),
            append_by_week(LATE, late_rows.drop("claims"), "state_since"),
            *build_transition_writes(outbox, requeued, WORKER_ID, *log_fields),
        ]

    return watermark.sink(expired_claims, message_states, "state_since", build_writes)


def stream_requeue_timeouts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
    from_store: bool = False,
    batch_bytes: int = BATCH_BYTES,
    static_dir: str | None = None,
) -> DataFrame:
    """Stream the worker log, requeue messages whose claims time out, and return the timeouts before ``as_of``.

    If ``as_of`` is given, the log is assumed complete up to it. ``from_store`` also monitors claims made
    by the store's own jobs. The outbox is read from ``static_dir``, which defaults to ``source_dir``.
    """
    store = Store(spark, target_dir)
    outbox = kept_table(store, static_dir or source_dir, "outbox_messages")
    (worker_log,), source_version = open_ordered_streams(
        store, source_dir, ["worker_log"], batch_bytes, from_store
    )
    build_claim_timeout_sink(
        worker_log.filter(col("worker_id") != WORKER_ID) if from_store else worker_log,
        outbox,
    ).drain(source_version, as_of)
    timeouts = store.read(TIMEOUTS).drop("week")
    return timeouts.filter(col("due_at") < as_of) if as_of else timeouts


def _find_expired_claims(watermarked_df: DataFrame) -> DataFrame:
    """Return a row per claim and status whose timeout elapsed with no later log row for the message."""
    # dropDuplicates discards late claims. A session window would accept one even if the row that cancels it was evicted.
    on_time = watermarked_df.select(
        "message_id", "state_since", "log_id", "claims", STREAM_TIME_COLUMN
    ).dropDuplicates()
    # Transfer the watermark to the full-precision timestamp by copying the column metadata that carries it.
    event_time = col("state_since").alias(
        "instant", metadata=watermarked_df.schema[STREAM_TIME_COLUMN].metadata
    )
    timeout_entries = ", ".join(
        f"'{status}', {timeout // timedelta(seconds=1)}"
        for status, timeout in STATUS_TIMEOUTS.items()
    )
    session_gap = expr(
        "make_interval(0, 0, 0, 0, 0, 0, if(claims = 1, seconds, 0.000001))"
    )
    expired = (
        on_time.select("message_id", "state_since", "log_id", "claims", event_time)
        .selectExpr("*", f"explode(map({timeout_entries})) AS (stuck_from, seconds)")
        .groupBy(
            "message_id",
            "stuck_from",
            "seconds",
            session_window("instant", session_gap),
        )
        .agg(expr("max(struct(state_since AS queued_at, log_id, claims)) AS last"))
        .filter("last.claims = 1")
        .selectExpr(
            "*", "last.*", "timestampadd(SECOND, seconds, last.queued_at) AS due_at"
        )
    )
    # A session closes when the watermark reaches its end, but a timeout must be strictly exceeded, so delay by 1 ms.
    delay_window = window(
        window_time("session_window"), "1 millisecond", startTime="999 microseconds"
    )
    columns = ["message_id", "log_id", "stuck_from", "queued_at", "due_at"]
    return expired.groupBy(*columns, delay_window).count().select(*columns)
