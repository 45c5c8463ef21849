"""Jobs that rebuild a single dimension or mart, or refresh all stale ones."""

import hashlib
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelwright.clock import DEFAULT_AS_OF, utc_date
from reelwright.functions.times import week_start
from reelwright.operators import dimensions, marts
from reelwright.operators.keyed import union_all
from reelwright.operators.statistics import row_counts
from reelwright.operators.view_changes import diff_rows
from reelwright.plans.campaign_marts import refresh_conversion, refresh_dispatch_log
from reelwright.plans.viewing_marts import MART_KEYS, refresh_viewing_marts
from reelwright.session import map_in_parallel, run_concurrently
from reelwright.sources.changes import TableChanges
from reelwright.sources.event_tables import (
    build_event_writes,
    parse_and_deduplicate_records,
)
from reelwright.sources.jdbc import Database
from reelwright.sources.kept_tables import (
    get_current_fingerprint,
    current_table,
    kept_table,
    settled_table,
)
from reelwright.sources.store import NULL_PARTITION, Store, replace, replace_partitions
from reelwright.sources.tables import read_table_for_parsing


@dataclass(frozen=True)
class TableSpec:
    """Defines how a warehouse table is built from source tables and other warehouse tables."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    needs_time: bool = False

    def apply(
        self, read_input: Callable[[str], DataFrame], as_of: datetime
    ) -> DataFrame:
        input_dfs = [read_input(name) for name in self.inputs]
        return (
            self.build(*input_dfs, as_of) if self.needs_time else self.build(*input_dfs)
        )

    def digest(self, input_digests: Mapping[str, str], as_of: datetime) -> str:
        """Return a hash of the inputs that changes whenever the output could change."""
        parts = [input_digests[name] for name in self.inputs]
        if self.needs_time:
            parts.append(str(as_of.timestamp()))
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()


TABLE_SPECS = {
    "dim_films": TableSpec(
        dimensions.film_dimension, ("films", "film_links"), needs_time=True
    ),
    "dim_users": TableSpec(dimensions.user_dimension, ("accounts",)),
    "dim_genres": TableSpec(dimensions.genre_dimension, ("film_links",)),
    "dim_date": TableSpec(dimensions.date_dimension, ("user_events",)),
    "dispatch_log": TableSpec(
        dimensions.dispatch_log, ("dispatch_history", "alert_rules")
    ),
    "mart_user_activity": TableSpec(
        marts.user_activity, ("user_events",), needs_time=True
    ),
    "mart_user_top_genres": TableSpec(
        marts.user_top_genres, ("user_events", "dim_films"), needs_time=True
    ),
    "mart_segment_film_activity": TableSpec(
        marts.segment_film_activity, ("user_events", "dim_users"), needs_time=True
    ),
    "mart_film_watch_hourly": TableSpec(marts.film_watch_hourly, ("user_events",)),
    "mart_weekend_film_activity": TableSpec(
        marts.weekend_film_activity, ("user_events",), needs_time=True
    ),
    "mart_rule_conversion": TableSpec(
        marts.rule_conversion, ("dispatch_log", "user_events")
    ),
}
# Tables whose inputs all come from the relational database.
DATABASE_TABLES = ("dim_films", "dim_users", "dim_genres", "dispatch_log")


@dataclass(frozen=True)
class Warehouse:
    """A store's dimensions and marts, derived from a source directory as of a given time."""

    store: Store
    source_dir: str
    as_of: datetime

    def read(self, name: str) -> DataFrame:
        """Read a source table's current state or a stored warehouse table, computing the latter if it is missing."""
        if name not in TABLE_SPECS:
            return current_table(self.store, self.source_dir, name)
        if not self.store.has(name):
            return TABLE_SPECS[name].apply(self.read, self.as_of)
        df = self.store.read(name)
        partition_column = self.store.partition_column(name)
        return df.drop(partition_column) if partition_column else df

    def refresh(self, tables: Collection[str] = tuple(TABLE_SPECS)) -> set[str]:
        """Rebuild the stale tables among ``tables`` and their upstream dependencies, and return their names.

        Each table is committed separately with a digest of its inputs, so a failure leaves the old
        table in place and the next refresh resumes with the remaining tables. Once the store has its
        own event table, the marts are updated incrementally instead, with the viewing marts in one
        commit. The dispatch log is also incremental once the store has its own dispatch history.
        """
        incremental_marts = (
            MART_KEYS.keys()
            if self.store.has("user_events") and MART_KEYS.keys() & tables
            else set()
        )
        graph = _resolve_dependencies({*tables, *incremental_marts})
        sources = set(tables).union(*graph.values()) - TABLE_SPECS.keys()
        digests = {
            name: get_current_fingerprint(self.store, self.source_dir, name)
            for name in sources
        }
        sorter = TopologicalSorter(
            {name: set(inputs) - sources for name, inputs in graph.items()}
        )
        sorter.prepare()
        rebuilt: set[str] = set()
        while sorter.is_active():
            ready = sorter.get_ready()
            digests |= {
                name: TABLE_SPECS[name].digest(digests, self.as_of) for name in ready
            }
            stale = {
                name
                for name in ready
                if self.store.mark(f"inputs:{name}") != digests[name]
            }
            map_in_parallel(
                self.store.spark,
                lambda name: self._rebuild(name, digests[name]),
                stale - incremental_marts,
            )
            rebuilt.update(stale)
            sorter.done(*ready)
        if rebuilt & incremental_marts:
            refresh_viewing_marts(
                self.store,
                self.as_of,
                {f"inputs:{name}": digests[name] for name in incremental_marts},
            )
        return rebuilt

    def register(self, tables: Collection[str] = tuple(TABLE_SPECS)) -> None:
        """Register ``user_events`` and the given tables as temporary views in the store's session."""
        for name in ("user_events", *tables):
            self.read(name).createOrReplaceTempView(name)

    def _rebuild(self, name: str, digest: str) -> None:
        store = self.store
        marks = {f"inputs:{name}": digest}
        if name == "dispatch_log" and store.has("dispatch_history"):
            refresh_dispatch_log(store, self.read("alert_rules"), marks)
        elif name == "mart_rule_conversion" and store.has("user_events"):
            refresh_conversion(store, marks)
        else:
            read_input = (
                self._outer_days
                if name == "dim_date" and store.has("user_events")
                else self.read
            )
            store.commit(
                replace(name, TABLE_SPECS[name].apply(read_input, self.as_of)),
                marks=marks,
            )

    def _outer_days(self, name: str) -> DataFrame:
        """Read the first and last partitions of a date-partitioned table. Years may have any number of digits."""
        days = sorted(
            self.store.partitions(name) - {NULL_PARTITION},
            key=lambda day: (int(day[:-6]), day),
        )
        return self.store.read(name, days[:1] + days[-1:])


def rebuild(
    store: Store,
    tables: Collection[str],
    read_source: Callable[[str], DataFrame],
    as_of: datetime,
) -> None:
    """Rebuild the given tables directly from the sources in a single commit, whether or not they are stale."""

    def build_table(name: str) -> DataFrame:
        return (
            TABLE_SPECS[name].apply(build_table, as_of)
            if name in TABLE_SPECS
            else read_source(name)
        )

    store.commit(
        *[replace(name, build_table(name)) for name in tables],
        marks={f"inputs:{name}": None for name in tables},
    )


def sync_from_database(store: Store, database: Database, as_of: datetime) -> DataFrame:
    """Rebuild the dimensions and the dispatch log from the live database, and return their row counts."""
    rebuild(store, DATABASE_TABLES, partial(database.read, store.spark), as_of)
    return row_counts({name: store.read(name) for name in DATABASE_TABLES})


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    refreshes: int = 2,
) -> DataFrame:
    """Refresh all dimensions and marts, register them as temp views, and report each table's outcome and row count.

    The second refresh picks up any source that changed during the first, and skips the rest.
    """
    warehouse = Warehouse(Store(spark, target_dir), source_dir, as_of)
    reports = []
    for refresh_no in range(1, refreshes + 1):
        was_rebuilt = col("table_name").isin(sorted(warehouse.refresh()))
        reports.append(
            row_counts({name: warehouse.read(name) for name in TABLE_SPECS}).select(
                lit(refresh_no).alias("refresh_no"),
                "table_name",
                when(was_rebuilt, "rebuilt").otherwise("skipped").alias("outcome"),
                "row_count",
            )
        )
    warehouse.register()
    return union_all(reports)


def marts_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    later_minutes: int = 60,
) -> DataFrame:
    """Refresh the viewing marts, load pending records, refresh again at a later time, and return the changed rows.

    Only the days and users affected by the load or by the sliding windows are recomputed.
    """
    store = Store(spark, target_dir)

    def refresh_marts(refresh_time: datetime) -> None:
        kept_table(store, source_dir, "user_events")
        Warehouse(store, source_dir, refresh_time).refresh(MART_KEYS)

    records = read_table_for_parsing(spark, source_dir, "topic_records")
    _, (events_df, rejected_df) = run_concurrently(
        spark,
        lambda: refresh_marts(as_of),
        lambda: parse_and_deduplicate_records(records),
    )
    previous_folders = {name: store.folders(name) for name in MART_KEYS}
    store.commit(*build_event_writes(store, events_df, rejected_df, lit(as_of)))
    refresh_marts(as_of + timedelta(minutes=later_minutes))

    def diff_mart(name: str) -> DataFrame:
        changes = TableChanges(store, name, previous_folders[name])
        return diff_rows(changes.lost(), changes.gained(), MART_KEYS[name]).withColumn(
            "mart", lit(name)
        )

    diff_df = union_all(map(diff_mart, MART_KEYS))
    leading_columns = [
        "mart",
        "user_id",
        "bucket_date",
        "bucket_hour",
        "segment",
        "film_id",
        "change",
    ]
    return diff_df.select(*leading_columns, *diff_df.drop(*leading_columns).columns)


def dim_films(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the film dimension, with genre names and a new-release flag."""
    return _rebuild_and_read("dim_films", spark, source_dir, target_dir, as_of)


def dim_users(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the user dimension, with each user's segment."""
    return _rebuild_and_read("dim_users", spark, source_dir, target_dir)


def dim_genres(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the genre dimension."""
    return _rebuild_and_read("dim_genres", spark, source_dir, target_dir)


def dim_date(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension for the years that have events."""
    return _rebuild_and_read("dim_date", spark, source_dir, target_dir)


def dispatch_log(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the dispatch history into the warehouse, with each rule's code."""
    return _rebuild_and_read("dispatch_log", spark, source_dir, target_dir)


def mart_user_activity(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh each user's viewing activity over the last 30 days."""
    return _rebuild_and_read("mart_user_activity", spark, source_dir, target_dir, as_of)


def mart_user_top_genres(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh each user's three most watched genres over the last 30 days."""
    return _rebuild_and_read(
        "mart_user_top_genres", spark, source_dir, target_dir, as_of
    )


def mart_segment_film_activity(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh view and viewer counts per segment and film over the last 24 hours."""
    return _rebuild_and_read(
        "mart_segment_film_activity", spark, source_dir, target_dir, as_of
    )


def mart_film_watch_hourly(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh view and viewer counts per film and hour."""
    return _rebuild_and_read("mart_film_watch_hourly", spark, source_dir, target_dir)


def mart_weekend_film_activity(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh view and viewer counts per film for weekend days in the last 60 days."""
    return _rebuild_and_read(
        "mart_weekend_film_activity", spark, source_dir, target_dir, as_of
    )


def mart_rule_conversion(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh per-rule counts of users who were sent a message and users who clicked."""
    return _rebuild_and_read("mart_rule_conversion", spark, source_dir, target_dir)


def approx_film_reach(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store a cardinality sketch per film and day, and estimate each film's distinct viewers over 1, 7 and 30 days.

    The first run builds sketches for all days. Later runs overwrite only the weekly partitions that overlap the windows.
    """
    store = Store(spark, target_dir)
    table = "film_day_sketches"
    days = [
        utc_date(as_of) - timedelta(days=days_ago)
        for days_ago in range(max(marts.REACH_WINDOW_DAYS))
    ]
    week_starts = {day - timedelta(days=day.weekday()) for day in days}
    events = current_table(store, source_dir, "user_events")
    week_partitions = set(map(str, week_starts))
    if store.has(table):
        client_time = col("client_time")
        events = events.filter(
            (client_time >= min(week_starts))
            & (client_time < max(week_starts) + timedelta(days=7))
        )
    sketches = marts.build_daily_film_sketches(events).withColumn(
        "week_start", week_start("bucket_date")
    )
    store.commit(replace_partitions(table, week_partitions, sketches, "week_start"))
    return marts.estimate_film_reach(store.read(table, week_partitions), as_of)


def _rebuild_and_read(
    name: str,
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    store = Store(spark, target_dir)
    rebuild(store, [name], partial(settled_table, store, source_dir), as_of)
    return store.read(name)


def _resolve_dependencies(tables: Collection[str]) -> dict[str, tuple[str, ...]]:
    """Return the dependency graph that maps each table, and every upstream warehouse table, to its inputs."""
    graph = {}
    for name in tables:
        if name in TABLE_SPECS:
            graph |= {name: TABLE_SPECS[name].inputs} | _resolve_dependencies(
                TABLE_SPECS[name].inputs
            )
    return graph
