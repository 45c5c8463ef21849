"""Publish each hour's final view metrics once, when the hour closes.

Views are bucketed by client time, but only server time may close an hour. Each view therefore opens
a session window from its arrival to its hour's deadline. Sessions with the same hour, film and viewer
merge, and Spark emits them and evicts their state when the watermark reaches that deadline.
Keying state by viewer avoids skew on popular films and makes the unique viewer count exact.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_interval, session_window

from reelwright.operators import marts
from reelwright.operators.keyed import union_all
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.marts import FILM_HOUR_KEY
from reelwright.streaming.timeline import (
    STREAM_TIME_COLUMN,
    TimedSink,
    StreamWatermark,
    append_by_week,
    open_ordered_streams,
)

CLOSED, LATE = "closed_hours", "late_views"
GRACE_MINUTES = 60


def build_closed_hours_sink(
    user_events: DataFrame, store: Store, grace_minutes: int = GRACE_MINUTES
) -> TimedSink:
    """Append an hour's views and viewers per film once any view's server time is ``grace_minutes`` past its end.

    A view that arrives at or after its own deadline, or is read after its hour has closed, goes to ``late_views``.
    """
    watermark = StreamWatermark(store, CLOSED, lateness=timedelta(0))
    views = marts.views(user_events).select(
        "request_id", "user_id", marts.bucket_hour(), "film_id", "server_time"
    )
    views = views.withColumn(
        "deadline", col("bucket_hour") + timedelta(hours=1, minutes=grace_minutes)
    )
    seconds_left = expr(
        f"(unix_millis(deadline) - unix_millis({STREAM_TIME_COLUMN})) * 0.001"
    )
    views_per_user = (
        watermark.timed(views, "server_time")
        .groupBy(
            *FILM_HOUR_KEY,
            "user_id",
            session_window(STREAM_TIME_COLUMN, make_interval(secs=seconds_left)),
        )
        .count()
        .select(*FILM_HOUR_KEY, "count")
    )

    def build_writes(closed_df: DataFrame, late_df: DataFrame) -> list[Write]:
        metrics = closed_df.groupBy(*FILM_HOUR_KEY).agg(
            F.sum("count").alias("views"), count("*").alias("unique_viewers")
        )
        return [
            append_by_week(CLOSED, metrics, "bucket_hour"),
            append_by_week(LATE, late_df, "server_time"),
        ]

    return watermark.sink(
        views_per_user,
        views,
        "if(server_time < deadline, deadline, timestamp_millis(0))",
        build_writes,
    )


def stream_closed_hours(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    grace_minutes: int = GRACE_MINUTES,
    from_store: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream events into final metrics per closed hour and film, and return them with their late view counts.

    ``from_store`` also counts the views ingested by the store's own loads, using the first version of each.
    """
    store = Store(spark, target_dir)
    (user_events,), source_version = open_ordered_streams(
        store, source_dir, ["user_events"], batch_bytes, from_store
    )
    build_closed_hours_sink(user_events, store, grace_minutes).drain(source_version)
    combined = union_all(
        [
            store.read(CLOSED),
            store.read(LATE).selectExpr(*FILM_HOUR_KEY, "1L AS late_views"),
        ]
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("views", "unique_viewers", "late_views")
    ]
    return combined.groupBy(*FILM_HOUR_KEY).agg(*totals)
