"""Incremental refresh of the five viewing marts, recomputing only what new loads or sliding windows have changed.

Events are partitioned by server date, but the marts use client date. Each load's changes to the views
are therefore appended, as signed rows, to a narrow journal partitioned by client date. From that journal:

- date-partitioned marts recompute the days with new journal rows and the days their window start has crossed;
- user-keyed marts adjust the totals of users whose views entered or left the window.

The journal, the marts and the event table checkpoint are updated in a single commit.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelwright.clock import parse_time, utc_date
from reelwright.operators import marts, view_changes
from reelwright.operators.keyed import semi_join, union_all, anti_join
from reelwright.operators.skew import (
    ROW_OVERHEAD_BYTES,
    max_broadcast_bytes,
    materialize_with_size,
)
from reelwright.operators.view_changes import VIEW_COLUMNS, negate_signs, net
from reelwright.session import collect_small, materialize, run_concurrently
from reelwright.sources.changes import (
    get_checkpoint_marks,
    read_changes_since_checkpoint,
)
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import (
    MAX_PARTITIONS,
    Store,
    Write,
    append,
    replace,
    replace_partitions,
)

ACTIVITY = "mart_user_activity"
TOP_GENRES = "mart_user_top_genres"
SEGMENTS = "mart_segment_film_activity"
HOURS = "mart_film_watch_hourly"
WEEKENDS = "mart_weekend_film_activity"
# Key columns of each mart. For date-partitioned marts, the date or hour column comes first.
MART_KEYS = {
    ACTIVITY: ["user_id"],
    TOP_GENRES: ["user_id"],
    SEGMENTS: ["bucket_date", "segment", "film_id"],
    HOURS: ["bucket_hour", "film_id"],
    WEEKENDS: ["bucket_date", "film_id"],
}
DATE_PARTITIONED_MARTS = (SEGMENTS, HOURS, WEEKENDS)
JOURNAL = "view_journal"
GENRE_VIEWS = "user_genre_views"
COUNTED_GENRES = "counted_film_genres"
CONSUMER_NAME = "viewing_marts"
# Broadcast size of one (hour, film UUID) row.
FILM_HOUR_BYTES = ROW_OVERHEAD_BYTES + 8 + 36
# If this mark is missing, the next refresh is a full rebuild.
REFRESHED_AT_KEY = "viewing_marts_as_of"


def refresh_viewing_marts(store: Store, as_of: datetime, marks: dict[str, Any]) -> None:
    """Refresh the marts from the store's events, ``dim_films`` and ``dim_users``. ``as_of`` may move backwards."""
    last_refresh = store.mark(REFRESHED_AT_KEY)
    event_changes = read_changes_since_checkpoint(store, CONSUMER_NAME, "user_events")
    # A mart that another job has fully overwritten is no longer partitioned.
    is_incremental = (
        last_refresh
        and all(map(store.partition_column, MART_KEYS))
        and event_changes.is_readable()
    )
    if is_incremental:
        writes = _IncrementalUpdate(
            store, event_changes.signed(), parse_time(last_refresh), as_of
        ).writes()
    else:
        writes = _build_initial_writes(store, as_of)
    checkpoint_marks = get_checkpoint_marks(
        store, CONSUMER_NAME, "user_events", "dim_users"
    ) | {REFRESHED_AT_KEY: as_of.isoformat()}
    store.commit(*writes, marks=marks | checkpoint_marks)


class _IncrementalUpdate:
    """Builds the writes that move the marts from their state at ``last_time`` to their state at ``as_of``."""

    def __init__(
        self,
        store: Store,
        signed_events: DataFrame,
        last_time: datetime,
        as_of: datetime,
    ):
        self.store = store
        self.last_time = last_time
        self.as_of = as_of
        self.changes = materialize(net(marts.views(signed_events)))
        daily_counts = self.changes.groupBy(
            expr(_day_partition_sql("client_time")).cast("string")
        ).count()
        self.changes_per_day = dict(collect_small(daily_counts, MAX_PARTITIONS, "days"))
        self.changed_days = set(self.changes_per_day)
        self.days = store.partitions(JOURNAL) | self.changed_days

    def writes(self) -> list[Write]:
        store = self.store
        window_size = timedelta(days=marts.ACTIVITY_DAYS)
        boundary_views = store.read(
            JOURNAL, self._passed_days(marts.ACTIVITY_DAYS)
        ).drop("period")
        window_changes = materialize(
            view_changes.compute_window_changes(
                self.changes,
                boundary_views,
                self.last_time - window_size,
                self.as_of - window_size,
            )
        )
        write_groups = run_concurrently(
            store.spark,
            partial(self._activity, window_changes),
            partial(self._top_genres, window_changes),
        )
        writes = [write for group in write_groups for write in group]
        for name, days in self._stale_days().items():
            if days:
                mart_df = _build_partitioned_mart(
                    store, name, self._journal(days), self.as_of
                )
                writes.append(replace_partitions(name, days, mart_df, "period"))
        if self.changed_days:
            writes.append(self._hours())
            writes.append(
                append(
                    JOURNAL, _with_day_partition(self.changes, "client_time"), "period"
                )
            )
        return writes

    def _stale_days(self) -> dict[str, set[str]]:
        def get_days_to_recompute(window_days: int, changed_days: set[str]) -> set[str]:
            return (changed_days & self._window(window_days)) | self._passed_days(
                window_days
            )

        user_changes = read_changes_since_checkpoint(
            self.store, CONSUMER_NAME, "dim_users"
        )
        weekend_candidates = get_days_to_recompute(
            marts.WEEKEND_DAYS, self.changed_days
        )
        return {
            SEGMENTS: get_days_to_recompute(
                marts.SEGMENT_DAYS, self.days if user_changes else self.changed_days
            ),
            WEEKENDS: {
                day
                for day in weekend_candidates
                if date.fromisoformat(day).weekday() >= 5
            },
        }

    def _hours(self) -> Write:
        """Recompute only the changed keys for days whose changes fit in a broadcast, and other changed days in full."""
        store = self.store
        keys = MART_KEYS[HOURS]
        change_counts = self.changes_per_day
        days = sorted(change_counts, key=change_counts.get)
        max_broadcast_rows = max_broadcast_bytes(self.changes) // FILM_HOUR_BYTES
        broadcast_days = {
            day
            for day, total in zip(
                days, accumulate(map(change_counts.get, days)), strict=True
            )
            if total <= max_broadcast_rows
        }
        changed_keys = materialize_with_size(
            self._new_views(broadcast_days)
            .select(marts.bucket_hour(), "film_id")
            .distinct()
        ).join_side
        views = semi_join(
            self._journal(broadcast_days).select("*", marts.bucket_hour()),
            changed_keys,
            keys,
        ).drop("bucket_hour")
        recomputed_df = _build_partitioned_mart(
            store,
            HOURS,
            views.unionByName(self._journal(self.changed_days - broadcast_days)),
            self.as_of,
        )
        mart_df = recomputed_df.hint("rebalance", "period").unionByName(
            anti_join(store.read(HOURS, broadcast_days), changed_keys, keys)
        )
        return replace_partitions(
            HOURS, self.changed_days, mart_df, "period"
        ).unshuffled()

    def _activity(self, window_changes: DataFrame) -> list[Write]:
        mart = _user_keyed_table(self.store, ACTIVITY)
        changed_users = materialize_with_size(
            window_changes.select("user_id").distinct()
        )
        if changed_users.is_empty:
            return []
        adjusted_df = materialize(
            view_changes.apply_activity_changes(
                mart.lookup(changed_users), window_changes
            )
        )
        updates_df = adjusted_df.filter("NOT is_unsure")
        users_to_recompute = materialize_with_size(
            adjusted_df.filter("is_unsure").select("user_id")
        )
        if not users_to_recompute.is_empty:
            views = self._recent_views().join(users_to_recompute.join_side, "user_id")
            updates_df = union_all(
                [updates_df, marts.user_activity(net(views), self.as_of)]
            )
        return [mart.upsert(updates_df.drop("is_unsure"), changed_users)]

    def _top_genres(self, window_changes: DataFrame) -> list[Write]:
        """Apply window changes under the previous genres, then reattribute the views of films whose genres changed."""
        previous_genres = self.store.read(COUNTED_GENRES)
        current_genres = view_changes.explode_film_genres(self.store.read("dim_films"))
        deltas = view_changes.compute_genre_deltas(window_changes, previous_genres)
        writes = []
        genre_changes = materialize_with_size(
            net(
                current_genres.union(negate_signs(previous_genres)),
                ["film_id", "genre"],
            )
        )
        if not genre_changes.is_empty:
            views = self._recent_views().join(
                genre_changes.join_side, "film_id", "left_semi"
            )
            deltas = deltas.union(
                view_changes.compute_genre_deltas(views, genre_changes.rows)
            )
            writes.append(replace(COUNTED_GENRES, current_genres))
        totals_table = _user_keyed_table(self.store, GENRE_VIEWS)
        user_deltas = materialize_with_size(deltas, ["user_id"])
        if user_deltas.is_empty:
            return writes
        totals_df = (
            totals_table.lookup(user_deltas)
            .union(user_deltas.rows)
            .groupBy("user_id", "genre")
            .agg(F.sum("views").alias("views"))
        )
        totals_df = materialize(totals_df.filter("views > 0"))
        return writes + run_concurrently(
            self.store.spark,
            lambda: totals_table.upsert(totals_df, user_deltas),
            lambda: _user_keyed_table(self.store, TOP_GENRES).upsert(
                marts.top_genres(totals_df), user_deltas
            ),
        )

    def _journal(self, days: Collection[str]) -> DataFrame:
        """Return the signed views for the given days, including those not yet written to the journal."""
        return (
            self.store.read(JOURNAL, days)
            .drop("period")
            .unionByName(self._new_views(days))
        )

    def _new_views(self, days: Collection[str]) -> DataFrame:
        return self.changes.filter(
            expr(_day_partition_sql("client_time")).cast("string").isin(*days)
        )

    def _recent_views(self) -> DataFrame:
        """Return all views in the user marts' window, for the rare change that cannot be applied as a delta."""
        return marts.filter_recent_views(
            self._journal(self._window(marts.ACTIVITY_DAYS)),
            self.as_of,
            marts.ACTIVITY_DAYS,
        )

    def _window(self, window_days: int) -> set[str]:
        start_day = str(utc_date(self.as_of) - timedelta(days=window_days))
        return {day for day in self.days if day >= start_day}

    def _passed_days(self, window_days: int) -> set[str]:
        start_day, end_day = sorted(
            str(utc_date(time) - timedelta(days=window_days))
            for time in (self.last_time, self.as_of)
        )
        return {
            day
            for day in self.days
            if start_day <= day <= end_day and self.last_time != self.as_of
        }


def _build_initial_writes(store: Store, as_of: datetime) -> list[Write]:
    views = marts.views(store.read("user_events")).selectExpr(
        *VIEW_COLUMNS, "1L AS sign"
    )
    dim_films = store.read("dim_films")
    genre_views = materialize(
        marts.genre_views(
            marts.filter_recent_views(views, as_of, marts.ACTIVITY_DAYS), dim_films
        )
    )
    return [
        replace(
            JOURNAL, _with_day_partition(views, "client_time"), "period"
        ).unshuffled(),
        *[
            replace(name, _build_partitioned_mart(store, name, views, as_of), "period")
            for name in DATE_PARTITIONED_MARTS
        ],
        _user_keyed_table(store, ACTIVITY).overwrite(marts.user_activity(views, as_of)),
        _user_keyed_table(store, GENRE_VIEWS).overwrite(genre_views),
        _user_keyed_table(store, TOP_GENRES).overwrite(marts.top_genres(genre_views)),
        replace(COUNTED_GENRES, view_changes.explode_film_genres(dim_films)),
    ]


def _build_partitioned_mart(
    store: Store, name: str, views: DataFrame, as_of: datetime
) -> DataFrame:
    if name == SEGMENTS:
        mart_df = marts.segment_film_activity(
            views, store.read("dim_users"), as_of, "sign"
        )
    elif name == HOURS:
        mart_df = marts.film_watch_hourly(views, "sign")
    else:
        mart_df = marts.weekend_film_activity(views, as_of, "sign")
    return _with_day_partition(mart_df, MART_KEYS[name][0])


def _user_keyed_table(store: Store, name: str) -> KeyedTable:
    return KeyedTable(store, name, ["user_id"])


def _with_day_partition(df: DataFrame, time_column: str) -> DataFrame:
    return df.selectExpr("*", f"{_day_partition_sql(time_column)} AS period")


def _day_partition_sql(time_column: str) -> str:
    """Return SQL for a time column's date partition. Out-of-range client times are clamped to the min or max date."""
    return (
        f"least(greatest(to_date({time_column}), DATE '1970-01-01'), DATE '9999-12-31')"
    )
