"""Streaming rate limiter that emits one final verdict per sign-in or registration attempt.

A log line is expected to ship within ``CLOCK_SKEW_TOLERANCE`` of its request. Once the watermark is that far
past a hit, no earlier hit can arrive, so its sequence number within its window is final. Per-client state
holds the open window and the pending hits. An event-time timeout processes those hits and later evicts the state.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelwright.operators.rate_limits import (
    CLIENT_KEY,
    MAX_HITS,
    PERIOD_SECONDS,
    extract_rate_limited_requests,
)
from reelwright.session import ship_library
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import BATCH_BYTES, read_table
from reelwright.streaming.sink import open_source_streams
from reelwright.streaming.timeline import (
    DEFAULT_LATENESS,
    STREAM_TIME_COLUMN,
    TimedSink,
    StreamWatermark,
    append_by_week,
    merge_state_rows,
)

VERDICTS = "hit_verdicts"
UNTIMELY = "untimely_hits"
LATE = "late_hits"
CLOCK_SKEW_TOLERANCE = timedelta(seconds=60)
# Columns of a pending hit, which also form the sort key for processing. Times are in microseconds.
HIT_COLUMNS = ["due", "line_id", "time", "is_timely"]
NUMBERED_HIT_SCHEMA = "path STRING, remote_addr STRING, due BIGINT, line_id BIGINT, time BIGINT, start BIGINT, hit_no BIGINT"
STATE_SCHEMA = "start BIGINT, hits BIGINT, waiting BINARY"


def build_rate_limit_sink(
    log_lines: DataFrame,
    store: Store,
    max_hits: int = MAX_HITS,
    period_seconds: int = PERIOD_SECONDS,
    lateness: timedelta = DEFAULT_LATENESS,
) -> TimedSink:
    """Build a sink that appends one verdict per hit: allowed, refused, or untimely if its clock skew is out of tolerance.

    Untimely hits do not count toward the limit and are also written to ``untimely_hits``. Lines that arrive
    more than ``lateness`` out of ``read_at`` order get no verdict and go to ``late_hits``.
    """
    ship_library(store.spark)
    watermark = StreamWatermark(store, VERDICTS, lateness)
    hits = extract_rate_limited_requests(log_lines)
    tolerance = CLOCK_SKEW_TOLERANCE // timedelta(microseconds=1)
    pending_hits = watermark.timed(hits, "read_at").selectExpr(
        *CLIENT_KEY,
        STREAM_TIME_COLUMN,
        "line_id",
        "unix_micros(event_time) AS time",
        f"abs(time - unix_micros(read_at)) <= {tolerance} AS is_timely",
        # An untimely hit is buffered only until no duplicate of it can arrive.
        f"if(is_timely, time + {tolerance}, unix_micros(read_at)) AS due",
    )
    number_hits = partial(
        _number_client_hits, period=period_seconds * 10**6, tolerance=tolerance
    )
    numbered_hits = pending_hits.groupBy(*CLIENT_KEY).applyInPandasWithState(
        number_hits,
        NUMBERED_HIT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    verdicts = numbered_hits.selectExpr(
        "line_id",
        *CLIENT_KEY,
        "timestamp_micros(time) AS event_time",
        "if(hit_no > 0, timestamp_micros(start), NULL) AS window_start",
        "nullif(hit_no, 0) AS hit_no",
        f"CASE WHEN hit_no = 0 THEN 'untimely' WHEN hit_no > {max_hits:d} THEN 'refused' ELSE 'allowed' END AS verdict",
        "timestamp_micros(due) AS decided_at",
    )

    def build_writes(results: DataFrame, late_rows: DataFrame) -> list[Write]:
        untimely_hits = results.where("verdict = 'untimely'").drop(
            "window_start", "hit_no", "verdict"
        )
        return [
            append_by_week(VERDICTS, results, "decided_at"),
            append_by_week(UNTIMELY, untimely_hits, "decided_at"),
            append_by_week(LATE, late_rows, "read_at"),
        ]

    return watermark.sink(verdicts, hits, "read_at", build_writes)


def stream_rate_limit_verdicts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_hits: int = MAX_HITS,
    log_has_ended: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the container logs through the rate limiter, and return the final verdict for each hit.

    Unless ``log_has_ended`` is set, the most recent hits stay pending until the next run, which may deliver earlier ones.
    """
    store, end_time = Store(spark, target_dir), None
    if log_has_ended:
        (max_read_at,) = (
            read_table(spark, source_dir, "container_logs")
            .agg(unix_seconds(F.max("read_at")))
            .first()
        )
        end_time = (
            max_read_at
            and datetime.fromtimestamp(max_read_at + 1, UTC) + 2 * CLOCK_SKEW_TOLERANCE
        )
    (log_lines,), source_version = open_source_streams(
        store, source_dir, ["container_logs"], batch_bytes
    )
    build_rate_limit_sink(log_lines, store, max_hits).drain(source_version, end_time)
    return store.read(VERDICTS).drop("decided_at", "week")


def _number_client_hits(
    client: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    period: int,
    tolerance: int,
) -> Iterator[pd.DataFrame]:
    """Assign per-window sequence numbers to a client's hits that are due before the watermark. Untimely hits get 0."""
    window_start, hit_count, state_bytes = state.getOption or (0, 0, b"")
    hits = merge_state_rows(state_bytes, batches, HIT_COLUMNS)
    watermark_us = 1000 * state.getCurrentWatermarkMs()
    ready, pending = np.split(hits, [np.searchsorted(hits[:, 0], watermark_us)])
    due_times, line_ids, event_times, is_timely = ready.T
    window_starts, hit_numbers = np.zeros((2, len(ready)), np.int64)
    indices = np.flatnonzero(is_timely)
    remaining_times = event_times[is_timely > 0]
    while len(indices):
        if not hit_count or remaining_times[0] >= window_start + period:
            window_start = int(remaining_times[0])
            hit_count = 0
        num_hits = int(np.searchsorted(remaining_times, window_start + period))
        window_starts[indices[:num_hits]], hit_numbers[indices[:num_hits]] = (
            window_start,
            hit_count + 1 + np.arange(num_hits),
        )
        indices = indices[num_hits:]
        remaining_times = remaining_times[num_hits:]
        hit_count = hit_count + num_hits

    timeout_us = (
        int(pending[0, 0]) if len(pending) else window_start + period + tolerance
    )
    if timeout_us < watermark_us:
        state.remove()
    else:
        state.update((window_start, hit_count, pending.tobytes()))
        state.setTimeoutTimestamp(max(timeout_us // 1000, 1))
    if len(ready):
        columns = {
            "due": due_times,
            "line_id": line_ids,
            "time": event_times,
            "start": window_starts,
            "hit_no": hit_numbers,
        }
        yield pd.DataFrame(dict(zip(CLIENT_KEY, client, strict=True)) | columns)
