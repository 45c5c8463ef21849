"""Jobs that build the standard audiences and their film recommendations. When given a store, they include its events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import audiences, dimensions, marts, recommendations
from reelwright.sources.kept_tables import current_table, read_current_tables
from reelwright.sources.store import Store


def audience_winback(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    quiet_days: int = 7,
) -> DataFrame:
    """Find the viewers who were active last month and are now inactive, with their favourite genres."""
    events, films, links = _read_events_and_catalogue(spark, source_dir, target_dir)
    return audiences.lapsed_viewers(
        events, dimensions.film_dimension(films, links, as_of), as_of, quiet_days
    )


def audience_segment_trend(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    threshold: int = 100,
) -> DataFrame:
    """Find the users who have not seen a film that is trending in their segment today."""
    events, accounts = read_current_tables(
        Store(spark, target_dir), source_dir, "user_events", "accounts"
    )
    users = dimensions.user_dimension(accounts)
    return audiences.segment_trend_audience(
        marts.segment_film_activity(events, users, as_of),
        users,
        events,
        as_of,
        threshold,
    )


def audience_weekend(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find the users who regularly watch films that are popular at weekends."""
    events = current_table(Store(spark, target_dir), source_dir, "user_events")
    return audiences.weekend_regulars(
        marts.weekend_film_activity(events, as_of), events, as_of
    )


def audience_dropoff(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find the new releases that most viewers abandon before minute 15, and the viewers who abandoned them."""
    events, films = read_current_tables(
        Store(spark, target_dir), source_dir, "user_events", "films"
    )
    return audiences.failed_release_viewers(events, films, as_of)


def winback_film_picks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    count: int = 5,
) -> DataFrame:
    """Recommend to each lapsed viewer the top unseen new releases in their favourite genres."""
    lapsed_viewers = audience_winback(spark, source_dir, target_dir, as_of)
    return recommendations.recommend_new_releases(
        lapsed_viewers,
        *_read_events_and_catalogue(spark, source_dir, target_dir),
        as_of,
        count
    )


def dropoff_alternatives(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend the top unseen film of the same genre to each viewer who abandoned a failed release."""
    viewers = audience_dropoff(spark, source_dir, target_dir, as_of)
    return recommendations.recommend_alternatives(
        viewers, *_read_events_and_catalogue(spark, source_dir, target_dir)
    )


def _read_events_and_catalogue(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> list[DataFrame]:
    return read_current_tables(
        Store(spark, target_dir), source_dir, "user_events", "films", "film_links"
    )
