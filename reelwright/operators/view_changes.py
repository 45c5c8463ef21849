"""Operators on signed change rows, where a ``sign`` of 1 is an insertion and -1 is a retraction.

Sliding-window counts can be maintained from these rows alone: an updated view retracts its old version
and inserts the new one, and a view is retracted when the window start moves past it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelwright.operators.keyed import union_all
from reelwright.operators.marts import ACTIVE_VIEWS_THRESHOLD
from reelwright.operators.skew import skew_join

# The only event columns that the viewing marts read.
VIEW_COLUMNS = ["request_id", "event_type", "user_id", "film_id", "client_time"]


def net(signed_df: DataFrame, columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
    """Sum the signs per distinct value of ``columns`` and drop the rows that net to zero."""
    return (
        signed_df.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign != 0")
    )


def negate_signs(signed_df: DataFrame) -> DataFrame:
    return signed_df.withColumn("sign", -col("sign"))


def compute_window_changes(
    changes: DataFrame,
    previous_views: DataFrame,
    old_start: datetime,
    new_start: datetime,
) -> DataFrame:
    """Return the views that enter or leave a window, due to ``changes`` or its start moving over ``previous_views``."""
    event_time = col("client_time")
    crossed_views = previous_views.filter(
        (event_time > min(old_start, new_start))
        & (event_time <= max(old_start, new_start))
    )
    return net(
        changes.filter(event_time > new_start).unionByName(
            negate_signs(crossed_views) if new_start > old_start else crossed_views
        )
    )


def apply_activity_changes(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply window changes to activity mart rows, dropping users with no remaining views.

    A maximum cannot be retracted, so ``is_unsure`` flags rows whose latest view was removed with none as recent added.
    """
    stored_activity = activity.selectExpr(
        "user_id", "watches_last_30d AS sign", "last_watch_at"
    )
    latest_retracted, latest_inserted = (
        f"max(client_time) FILTER (WHERE sign {comparison} 0)" for comparison in "<>"
    )
    is_replaced = f"coalesce({latest_inserted} >= {latest_retracted}, false)"
    return (
        union_all([stored_activity, changes])
        .groupBy("user_id")
        .agg(
            expr("sum(sign) AS watches_last_30d"),
            expr(f"sum(sign) >= {ACTIVE_VIEWS_THRESHOLD} AS was_active_last_month"),
            expr(f"greatest(max(last_watch_at), {latest_inserted}) AS last_watch_at"),
            expr(
                f"({latest_retracted} = max(last_watch_at) AND NOT {is_replaced}) IS TRUE AS is_unsure"
            ),
        )
        .filter("watches_last_30d > 0")
    )


def explode_film_genres(dim_films: DataFrame) -> DataFrame:
    """Return one signed row per film and genre."""
    return dim_films.selectExpr("film_id", "explode(genres) AS genre", "1L AS sign")


def compute_genre_deltas(views: DataFrame, genres: DataFrame) -> DataFrame:
    """Join signed views to signed film genres and return unaggregated ``views`` deltas per user and ``genre``."""
    watch_deltas = net(views, ["user_id", "film_id"]).withColumnRenamed(
        "sign", "watches"
    )
    return skew_join(watch_deltas, genres, "film_id").selectExpr(
        "user_id", "genre", "watches * sign AS views"
    )


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots by key (null-safe), returning the ``change`` type and new values, or old values for deletes."""
    value_struct = struct(*after.drop(*keys).columns)
    change_type_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change"
    return (
        union_all(
            [
                before.select(*keys, value_struct.alias("old")),
                after.select(*keys, value_struct.alias("new")),
            ]
        )
        .groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .selectExpr(*keys, change_type_sql, "coalesce(new, old) AS shown")
        .select(*keys, "change", "shown.*")
    )
