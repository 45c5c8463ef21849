"""The standard audiences: lapsed viewers, segment trends, weekend regulars and failed releases."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json

from reelwright.clock import utc_date
from reelwright.operators.dimensions import is_new_release
from reelwright.operators.marts import (
    filter_recent_views,
    user_activity,
    user_top_genres,
    views,
)
from reelwright.operators.skew import skew_join, materialize_with_size
from reelwright.session import materialize


def lapsed_viewers(
    events: DataFrame, dim_films: DataFrame, as_of: datetime, inactive_days: int = 7
) -> DataFrame:
    """Return users who were active last month but have no views in the last ``inactive_days``, with their top genres."""
    is_lapsed = col("was_active_last_month") & (
        col("last_watch_at") < as_of - timedelta(days=inactive_days)
    )
    lapsed_users = user_activity(events, as_of).filter(is_lapsed).select("user_id")
    # Few users lapse, so filter to them before aggregating genres.
    top_genres = user_top_genres(
        skew_join(events, lapsed_users, "user_id", "left_semi"), dim_films, as_of
    )
    return top_genres.withColumn("context", to_json(struct("top_genres")))


def segment_trend_audience(
    segment_film_activity: DataFrame,
    dim_users: DataFrame,
    events: DataFrame,
    as_of: datetime,
    threshold: int = 100,
) -> DataFrame:
    """Pair users with films that have over ``threshold`` viewers in their segment today, excluding films they watched recently."""
    is_trending = (col("bucket_date") == utc_date(as_of)) & (
        col("viewer_count_24h") > threshold
    )
    trending_activity = segment_film_activity.filter(
        is_trending & col("film_id").isNotNull()
    )
    trending_films = materialize_with_size(
        trending_activity.selectExpr(
            "segment", "film_id", "viewer_count_24h AS segment_viewers"
        )
    ).join_side
    recently_watched = (
        filter_recent_views(events, as_of, 30)
        .join(trending_films, "film_id", "left_semi")
        .select("user_id", "film_id")
    )
    return (
        dim_users.selectExpr("user_id", "segment_code AS segment")
        .join(trending_films, "segment")
        .join(recently_watched.distinct(), ["user_id", "film_id"], "left_anti")
        .selectExpr(
            "user_id", "film_id AS trending_film_id", "segment", "segment_viewers"
        )
    )


def weekend_regulars(
    weekend_film_activity: DataFrame,
    events: DataFrame,
    as_of: datetime,
    days: int = 14,
    min_weight: int = 3,
) -> DataFrame:
    """Return user-film pairs whose view count, weighted by the film's active weekend days, is at least ``min_weight``."""
    weekend_days = (
        weekend_film_activity.filter(
            col("bucket_date") > utc_date(as_of) - timedelta(days=days)
        )
        .groupBy("film_id")
        .agg(count("*").alias("weekend_days"))
    )
    view_counts = (
        filter_recent_views(events, as_of, days)
        .groupBy("user_id", "film_id")
        .agg(count("*").alias("views"))
    )
    return (
        skew_join(view_counts, weekend_days, "film_id")
        .filter(f"views * weekend_days >= {min_weight:d}")
        .select("user_id", "film_id", "views", "weekend_days")
    )


def failed_release_viewers(
    events: DataFrame,
    films: DataFrame,
    as_of: datetime,
    dropoff_seconds: int = 900,
    max_dropoff_share: float = 0.7,
) -> DataFrame:
    """Return viewers who dropped off early from a new release whose drop-off rate exceeds ``max_dropoff_share``."""
    new_releases = films.filter(is_new_release(as_of)).select("film_id")
    progress = materialize(
        skew_join(
            views(events).filter("progress_seconds IS NOT NULL"),
            new_releases,
            "film_id",
            "left_semi",
        )
        .groupBy("film_id", "user_id")
        .agg(F.max("progress_seconds").alias("max_progress"))
    )
    is_dropoff = col("max_progress") < dropoff_seconds
    dropoff_shares = progress.groupBy("film_id").agg(
        (count_if(is_dropoff) / count("*")).alias("dropoff_share")
    )
    failed_releases = dropoff_shares.filter(col("dropoff_share") > max_dropoff_share)
    dropoff_viewers = skew_join(progress.filter(is_dropoff), failed_releases, "film_id")
    return dropoff_viewers.select("user_id", "film_id", "max_progress", "dropoff_share")
