"""Data marts used by audience rules and charts.

Lookback windows use client time, with an exclusive lower bound and no upper bound. A mart's ``weight``
argument is a SQL expression for each row's contribution, so a row with weight -1 retracts an identical row.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    xxhash64,
)

from reelwright.clock import utc_date
from reelwright.functions.common import half_up_ratio
from reelwright.functions.times import is_weekend
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.skew import materialize_with_size

# 2^14 registers per sketch: at most 8 KB stored, and a standard error of 0.8%.
SKETCH_PRECISION = 14
REACH_WINDOW_DAYS = (1, 7, 30)
# Lookback windows, in days, of the user, segment and weekend marts.
ACTIVITY_DAYS = 30
SEGMENT_DAYS = 1
WEEKEND_DAYS = 60
ACTIVE_VIEWS_THRESHOLD = 12


def views(events: DataFrame) -> DataFrame:
    """Return all view events."""
    return events.filter("event_type = 'view'")


def filter_recent_views(events: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the view events from the last ``days`` days."""
    return views(events).filter(col("client_time") > as_of - timedelta(days=days))


def filter_recommendation_clicks(events: DataFrame) -> DataFrame:
    """Return the events in which a user clicked a rule's message."""
    return events.filter("event_type = 'recommendation' AND action = 'clicked'")


def bucket_hour() -> Column:
    """Return the event's client time truncated to the hour."""
    return date_trunc("hour", "client_time").alias("bucket_hour")


def bucket_date() -> Column:
    """Return the date of the event's client time."""
    return to_date("client_time").alias("bucket_date")


def user_activity(
    events: DataFrame, as_of: datetime, active_views: int = ACTIVE_VIEWS_THRESHOLD
) -> DataFrame:
    """Compute each user's view count, active flag and last view time over the last 30 days."""
    return (
        filter_recent_views(events, as_of, ACTIVITY_DAYS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("watches_last_30d"),
            (F.count("*") >= active_views).alias("was_active_last_month"),
            F.max("client_time").alias("last_watch_at"),
        )
    )


def genre_views(view_events: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Count ``views`` per user and ``genre``, given each film's ``genres`` array."""
    catalogue = materialize_with_size(film_genres.select("film_id", "genres"))
    if catalogue.is_small:
        view_counts = view_events.withColumn("count", lit(1))
    else:
        # The join will shuffle, so pre-aggregate to one row per user and film to reduce skew from popular films.
        view_counts = view_events.groupBy("user_id", "film_id").count()
    return (
        view_counts.join(catalogue.join_side, "film_id")
        .selectExpr("user_id", "explode(genres) AS genre", "count")
        .groupBy("user_id", "genre")
        .agg(F.sum("count").alias("views"))
    )


def user_top_genres(
    events: DataFrame, dim_films: DataFrame, as_of: datetime, count: int = 3
) -> DataFrame:
    """Return each user's most watched genres over the last 30 days."""
    return top_genres(
        genre_views(filter_recent_views(events, as_of, ACTIVITY_DAYS), dim_films), count
    )


def top_genres(genre_counts: DataFrame, count: int = 3) -> DataFrame:
    """Return each user's top genres by ``views``, breaking ties by ascending genre name."""
    return (
        get_top_n_rows(genre_counts, ["user_id"], [desc("views"), "genre"], count)
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(place, genre))).genre AS top_genres"))
    )


def segment_film_activity(
    events: DataFrame, dim_users: DataFrame, as_of: datetime, weight: str = "1"
) -> DataFrame:
    """Count views and viewers per date, segment and film over the last 24 hours."""
    return (
        _count_views_per_viewer(
            filter_recent_views(events, as_of, SEGMENT_DAYS), bucket_date(), weight
        )
        .join(dim_users.selectExpr("user_id", "segment_code AS segment"), "user_id")
        .groupBy("bucket_date", "segment", "film_id")
        .agg(F.sum("count").alias("views_24h"), F.count("*").alias("viewer_count_24h"))
    )


def film_watch_hourly(events: DataFrame, weight: str = "1") -> DataFrame:
    """Count views and viewers per hour and film over the full history."""
    return count_views_and_viewers(views(events), bucket_hour(), weight)


def weekend_film_activity(
    events: DataFrame, as_of: datetime, weight: str = "1"
) -> DataFrame:
    """Count views and viewers per film for each Saturday and Sunday in the last 60 days."""
    weekend_views = filter_recent_views(events, as_of, WEEKEND_DAYS).filter(
        is_weekend("client_time")
    )
    return count_views_and_viewers(weekend_views, bucket_date(), weight)


def rule_conversion(dispatch_log: DataFrame, events: DataFrame) -> DataFrame:
    """Count each rule's recipients and how many of them clicked, whether before or after the dispatch."""
    clicks = (
        filter_recommendation_clicks(events)
        .selectExpr("rule_code", "user_id", "true AS clicked")
        .distinct()
    )
    return (
        dispatch_log.select("rule_code", "user_id")
        .distinct()
        .join(clicks, ["rule_code", "user_id"], "left")
        .groupBy("rule_code")
        .agg(
            F.count("*").alias("sent_users"), F.count("clicked").alias("clicked_users")
        )
        .select("*", click_percent())
    )


def click_percent() -> Column:
    """Return the percentage of a rule's recipients who clicked."""
    return half_up_ratio("100 * clicked_users", "sent_users", 1).alias("click_pct")


def viewer_sketch() -> Column:
    """Aggregate user ids into a HyperLogLog sketch. Ids are hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)


def build_daily_film_sketches(events: DataFrame) -> DataFrame:
    """Compute views and a HyperLogLog viewer sketch per film and date. Unlike distinct counts, sketches are mergeable."""
    return (
        views(events)
        .filter("film_id IS NOT NULL")
        .groupBy("film_id", bucket_date())
        .agg(F.count("*").alias("views"), viewer_sketch().alias("viewers"))
    )


def estimate_film_reach(
    sketches: DataFrame, as_of: datetime, windows: Sequence[int] = REACH_WINDOW_DAYS
) -> DataFrame:
    """Compute each film's views and approximate viewers over calendar-day windows ending on the ``as_of`` date."""
    end_date = utc_date(as_of)
    return (
        sketches.filter(
            col("bucket_date").between(
                end_date - timedelta(days=max(windows) - 1), end_date
            )
        )
        .withColumn("window_days", explode(lit(list(windows))))
        .filter(datediff(lit(end_date), "bucket_date") < col("window_days"))
        .groupBy("film_id", "window_days")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
        )
    )


def count_views_and_viewers(
    view_events: DataFrame, bucket: Column | str, weight: str = "1"
) -> DataFrame:
    """Count views and distinct viewers per time bucket and film."""
    viewers = _count_views_per_viewer(view_events, bucket, weight)
    aggregates = F.sum("count").alias("views"), F.count("user_id").alias(
        "unique_viewers"
    )
    return viewers.groupBy(*viewers.drop("user_id", "count").columns).agg(*aggregates)


def _count_views_per_viewer(
    view_events: DataFrame, bucket: Column | str, weight: str
) -> DataFrame:
    return (
        view_events.groupBy(bucket, "film_id", "user_id")
        .agg(expr(f"sum({weight}) AS count"))
        .filter("count != 0")
    )
