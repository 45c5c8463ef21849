"""Fixed rate-limit windows anchored at a client's first hit rather than aligned to the clock.

Each window starts at the first hit after the previous window ends, so a client's windows depend on each other.
To avoid processing a high-volume client in a single task, its timeline is split into blocks. Each block
precomputes a transition table (``crossings``) mapping every hit that could open its first window to the end
of its last window. Only these small tables are scanned sequentially, in a two-level prefix scan: the tables
of each run of blocks are composed into one table of the same form, and each client's runs are scanned in
order. This yields the actual entry point of every run, and then of every block.
"""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelwright.operators.logs import requests
from reelwright.operators.ordering import row_number_in_groups
from reelwright.operators.skew import skew_join
from reelwright.session import materialize

RATE_LIMITED_PATHS = ("/auth/login", "/auth/register")
MAX_HITS = 5
PERIOD_SECONDS = 60
PERIODS_PER_BLOCK = 60
BLOCKS_PER_RUN = 256
CLIENT_KEY = ["path", "remote_addr"]
WINDOW_KEY = [*CLIENT_KEY, "window_start"]
SORTED_TABLES_SQL = "sort_array(collect_list(struct(block, crossings))) AS tables"


def extract_rate_limited_requests(
    logs: DataFrame, paths: Sequence[str] = RATE_LIMITED_PATHS
) -> DataFrame:
    """Return the requests to rate-limited paths, including duplicates."""
    hits = requests(logs, commonprefix(paths)).filter(col("path").isin(*paths))
    return hits.select("line_id", *CLIENT_KEY, "event_time", "read_at")


def limited_hits(
    logs: DataFrame, paths: Sequence[str] = RATE_LIMITED_PATHS
) -> DataFrame:
    """Return the deduplicated requests to rate-limited paths."""
    return extract_rate_limited_requests(logs, paths).drop("read_at").distinct()


def assign_windows(hits: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Add each hit's ``window_start``. The input is scanned twice."""
    period = period_seconds * 1_000_000
    timed_hits = hits.selectExpr("*", "unix_micros(event_time) AS time")
    # Bin the range join by clock-aligned slot: a window overlaps at most two slots, and a slot at most two windows.
    windows = _find_window_starts(timed_hits, period).selectExpr(
        "*",
        f"explode(array(start - pmod(start, {period}), start - pmod(start, {period}) + {period})) AS slot",
    )
    return (
        skew_join(
            timed_hits.selectExpr("*", f"time - pmod(time, {period}) AS slot"),
            windows,
            [*CLIENT_KEY, "slot"],
        )
        .filter(f"time >= start AND time < start + {period}")
        .selectExpr(*hits.columns, "timestamp_micros(start) AS window_start")
    )


def violations(
    hits: DataFrame, max_hits: int = MAX_HITS, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Number the hits within each window and flag those that exceed ``max_hits``."""
    windowed_hits = materialize(assign_windows(materialize(hits), period_seconds))
    return row_number_in_groups(
        windowed_hits, WINDOW_KEY, {"hit_no": ["event_time", "line_id"]}
    ).selectExpr(
        "line_id", *WINDOW_KEY, "hit_no", f"hit_no > {max_hits:d} AS violation"
    )


def count_hits_per_window(
    hits: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Count the ``hits`` in each window."""
    return (
        assign_windows(hits, period_seconds)
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("hits"))
    )


def _find_window_starts(timed_hits: DataFrame, period: int) -> DataFrame:
    """Return the ``start`` of every window. ``start``, ``time`` and ``period`` are all in microseconds."""
    # ``next`` is the index, within the block, of the first timestamp at least one period later.
    block_window = Window.partitionBy(*CLIENT_KEY, "block").orderBy("time")
    lookahead_window = block_window.rangeBetween(Window.unboundedPreceding, period - 1)
    blocks = (
        timed_hits.selectExpr(
            *CLIENT_KEY,
            "time",
            f"time - pmod(time, {period * PERIODS_PER_BLOCK}) AS block",
        )
        .distinct()
        .withColumn("next", count("*").over(lookahead_window).cast("int"))
        .groupBy(*CLIENT_KEY, "block")
        .agg(expr("sort_array(collect_list(struct(time, next))) AS instants"))
    )
    steps_sql = f"sequence(1, least(size(instants), {PERIODS_PER_BLOCK}))"
    transitions_sql = f"""
        transform(
            sequence(0, least(size(filter(instants, hit -> hit.time < block + {period})), size(instants) - 1)),
            entry -> named_struct(
                'enters', instants[entry].time,
                'ends', {period} + instants[
                    aggregate({steps_sql}, entry, (at, _) -> if(instants[at].next < size(instants), instants[at].next, at))
                ].time))"""
    # Sentinel for an incoming window that covers all of a block's hits; it always ends before the next block starts.
    sentinel_sql = f"named_struct('enters', {2**63 - 1}L, 'ends', block)"
    run_sql = (
        f"block - pmod(block, {period * PERIODS_PER_BLOCK * BLOCKS_PER_RUN}) AS run"
    )
    block_tables = blocks.selectExpr(
        *CLIENT_KEY,
        run_sql,
        "block",
        f"array_append({transitions_sql}, {sentinel_sql}) AS crossings",
    )
    runs = block_tables.groupBy(*CLIENT_KEY, "run").agg(expr(SORTED_TABLES_SQL))
    run_transitions_sql = f"""
        transform(tables[0].crossings, way -> named_struct(
            'enters', way.enters, 'ends', aggregate(tables, way.enters, (free, table) -> {_last_window_end_sql("free")})))"""
    run_tables = runs.selectExpr(
        *CLIENT_KEY, "run AS block", f"{run_transitions_sql} AS crossings"
    )
    clients = run_tables.groupBy(*CLIENT_KEY).agg(
        expr(SORTED_TABLES_SQL), F.min("block").alias("free_from")
    )
    entry_points = _propagate_window_ends(
        runs.join(
            _propagate_window_ends(clients).withColumnRenamed("block", "run"),
            [*CLIENT_KEY, "run"],
        )
    )
    start_indices_sql = f"""
        aggregate({steps_sql}, array(size(filter(instants, hit -> hit.time < free_from))),
                  (chain, _) -> array_append(chain, get(instants, element_at(chain, -1)).next))"""
    return blocks.join(entry_points, [*CLIENT_KEY, "block"]).selectExpr(
        *CLIENT_KEY,
        f"explode(array_compact(transform({start_indices_sql}, at -> get(instants, at).time))) AS start",
    )


def _propagate_window_ends(df: DataFrame) -> DataFrame:
    """Scan each row's ``tables`` starting from ``free_from``, returning the previous window's end time for each block."""
    step_sql = f"(ends, table) -> array_append(ends, {_last_window_end_sql('element_at(ends, -1)')})"
    scanned = df.selectExpr(
        *CLIENT_KEY,
        "tables.block AS block",
        f"aggregate(tables, array(free_from), {step_sql}) AS free_from",
    )
    return scanned.selectExpr(*CLIENT_KEY, "inline(arrays_zip(block, free_from))")


def _last_window_end_sql(previous_end: str) -> str:
    """Return SQL for the end time of the last window in ``table``, given the incoming window's end, ``previous_end``."""
    return f"filter(table.crossings, crossing -> crossing.enters >= {previous_end})[0].ends"
