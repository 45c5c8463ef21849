"""Attribute clicks to dispatches within an attribution window, using a stream-stream left outer join."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import dimensions, marts
from reelwright.operators.attribution import RECIPIENT_KEY
from reelwright.operators.keyed import union_all
from reelwright.sources.kept_tables import current_table
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.timeline import (
    STREAM_TIME_COLUMN,
    TimedSink,
    StreamWatermark,
    append_by_week,
    open_ordered_streams,
)

OUTCOMES = "dispatch_outcomes"
LATE = "late_dispatches_and_clicks"
ATTRIBUTION_WINDOW_DAYS = 7
EVENT_TIME_EXPR = "coalesce(sent_at, clicked_at)"


def build_dispatch_outcomes_sink(
    dispatch_log: DataFrame,
    user_events: DataFrame,
    store: Store,
    attribution_days: int = ATTRIBUTION_WINDOW_DAYS,
    lateness: timedelta = timedelta(hours=1),
) -> TimedSink:
    """Build a sink that appends a row per click within ``attribution_days`` of a dispatch, or one unanswered row if none.

    The watermark follows the slower stream, so either may run ahead. Spark evicts a row from state once it can
    no longer match. Rows that arrive more than ``lateness`` behind both streams go to ``late_dispatches_and_clicks``.
    """
    watermark = StreamWatermark(store, OUTCOMES, lateness)
    attribution_window = timedelta(days=attribution_days)
    sends = dispatch_log.select("dispatch_id", *RECIPIENT_KEY, "sent_at")
    clicks = marts.filter_recommendation_clicks(user_events).selectExpr(
        "request_id", *RECIPIENT_KEY, "server_time AS clicked_at"
    )
    # The millisecond bounds let Spark evict join state; the last predicate enforces the exact window.
    join_condition = expr(
        f"""
        send.rule_code = click.rule_code AND send.user_id = click.user_id
        AND click.{STREAM_TIME_COLUMN} >= send.{STREAM_TIME_COLUMN}
        AND click.{STREAM_TIME_COLUMN} <= send.{STREAM_TIME_COLUMN} + INTERVAL {attribution_days:d} DAYS
        AND unix_micros(clicked_at) - unix_micros(sent_at) BETWEEN 0 AND {attribution_window // timedelta(microseconds=1)}"""
    )
    outcomes = (
        watermark.timed(sends, "sent_at")
        .alias("send")
        .join(
            watermark.timed(clicks, "clicked_at").alias("click"), join_condition, "left"
        )
        .withColumn("outcome", expr("nvl2(clicked_at, 'clicked', 'unanswered')"))
        .select(
            "dispatch_id",
            "request_id",
            "send.rule_code",
            "send.user_id",
            "sent_at",
            "outcome",
            "clicked_at",
        )
    )

    def build_writes(results: DataFrame, late_rows: DataFrame) -> list[Write]:
        return [
            append_by_week(OUTCOMES, results, "sent_at"),
            append_by_week(
                LATE,
                late_rows.withColumn("time", expr(EVENT_TIME_EXPR)).drop(
                    "sent_at", "clicked_at"
                ),
                "time",
            ),
        ]

    return watermark.sink(
        outcomes, union_all([sends, clicks]), EVENT_TIME_EXPR, build_writes
    )


def stream_dispatch_outcomes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
    attribution_days: int = ATTRIBUTION_WINDOW_DAYS,
    from_store: bool = False,
    batch_bytes: int = BATCH_BYTES,
    static_dir: str | None = None,
) -> DataFrame:
    """Stream dispatches and clicks, and return attributed clicks plus dispatches that expired unanswered before ``as_of``.

    If ``as_of`` is given, both streams are assumed complete up to it. ``from_store`` also includes dispatches and
    clicks written by the store's own jobs. Alert rules are read from ``static_dir``, which defaults to ``source_dir``.
    """
    store = Store(spark, target_dir)
    tables = ["dispatch_history", "user_events"]
    (history, user_events), source_version = open_ordered_streams(
        store, source_dir, tables, batch_bytes, from_store
    )
    sends = dimensions.dispatch_log(
        history, current_table(store, static_dir or source_dir, "alert_rules")
    )
    build_dispatch_outcomes_sink(sends, user_events, store, attribution_days).drain(
        source_version, as_of
    )
    outcomes = store.read(OUTCOMES).drop("week")
    if not as_of:
        return outcomes
    return outcomes.filter(
        col("clicked_at").isNotNull()
        | (col("sent_at") < as_of - timedelta(days=attribution_days))
    )
