"""Aggregations for the dashboard charts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number, when

from reelwright.clock import utc_date
from reelwright.functions.times import is_weekend
from reelwright.operators.marts import filter_recent_views, filter_recommendation_clicks


def funnel_stages(conversion: DataFrame) -> DataFrame:
    """Unpivot the conversion mart to one row per rule and funnel stage."""
    stage_counts = conversion.selectExpr(
        "rule_code", "sent_users AS sent", "clicked_users AS clicked"
    )
    return stage_counts.unpivot("rule_code", ["sent", "clicked"], "stage", "users")


def hourly_activity(
    film_watch_hourly: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Aggregate views per hour. Viewers are summed across films, so a user who watched two films counts twice."""
    return (
        film_watch_hourly.filter(col("bucket_hour") > as_of - timedelta(days=days))
        .groupBy("bucket_hour")
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("unique_viewers").alias("viewer_film_pairs"),
        )
    )


def top_segments(
    segment_film_activity: DataFrame, as_of: datetime, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` segments by viewer count on the ``as_of`` date, summed across films."""
    sort_order = [desc("viewers"), "segment"]
    return (
        segment_film_activity.filter(col("bucket_date") == utc_date(as_of))
        .groupBy("segment")
        .agg(F.sum("viewer_count_24h").alias("viewers"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "segment",
            "viewers",
        )
    )


def views_by_day_type(events: DataFrame, as_of: datetime, days: int = 60) -> DataFrame:
    """Count recent views by day type (weekend or weekday)."""
    day_type = (
        when(is_weekend("client_time"), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    return (
        filter_recent_views(events, as_of, days)
        .groupBy(day_type)
        .agg(count("*").alias("views"))
    )


def responders(events: DataFrame) -> DataFrame:
    """Count the distinct users who clicked a recommendation and their total clicks."""
    aggregates = count_distinct("user_id").alias("responders"), count("*").alias(
        "click_events"
    )
    return filter_recommendation_clicks(events).agg(*aggregates)
