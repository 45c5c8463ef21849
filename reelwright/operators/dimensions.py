"""Build the warehouse dimension tables and the dispatch log."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    date_format,
    expr,
    lit,
)

from reelwright.clock import utc_date
from reelwright.functions.times import is_weekend

NEW_RELEASE_DAYS = 30
# Inclusive upper bound of each age band; older users fall into OLDEST_BAND.
AGE_BANDS = {"0-17": 17, "18-24": 24, "25-34": 34, "35-44": 44, "45-54": 54}
OLDEST_BAND = "55+"
UNKNOWN_SEGMENT_PART = "X"
# Use MM-DD for recurring holidays and YYYY-MM-DD for one-off dates.
DEFAULT_HOLIDAYS = ("01-01",)


def genre_links(links: DataFrame) -> DataFrame:
    """Return only the film-to-genre links."""
    return links.filter("link_role = 'genre'")


def is_new_release(as_of: datetime) -> Column:
    """Check whether a film is upcoming or was released in the last 30 days; null if it has no release date."""
    return col("creation_date") > utc_date(as_of) - timedelta(days=NEW_RELEASE_DAYS)


def film_dimension(films: DataFrame, links: DataFrame, as_of: datetime) -> DataFrame:
    """Build the film dimension with a new-release flag and sorted genre names (null if there are none)."""
    genres = (
        genre_links(links)
        .groupBy("film_id")
        .agg(expr("sort_array(collect_list(target_name)) AS genres"))
    )
    is_new = coalesce(is_new_release(as_of), lit(False)).alias("is_new")
    film_attributes = films.select(
        "film_id", "title", "film_type", "creation_date", "rating", is_new
    )
    return film_attributes.join(genres, "film_id", "left")


def user_dimension(accounts: DataFrame) -> DataFrame:
    """Build the user dimension with a segment code of gender, age band and country, such as ``female_25-34_PL``."""
    when_clauses = " ".join(
        f"WHEN age <= {max_age} THEN '{band}'" for band, max_age in AGE_BANDS.items()
    )
    age_band = f"CASE {when_clauses} WHEN age IS NOT NULL THEN '{OLDEST_BAND}' END"
    segment_parts = ", ".join(
        f"coalesce({part}, '{UNKNOWN_SEGMENT_PART}')"
        for part in ("gender", age_band, "country")
    )
    return accounts.selectExpr(
        "user_id",
        "gender",
        "age",
        "country",
        f"concat_ws('_', {segment_parts}) AS segment_code",
        "created_at AS registered_at",
        "is_demo",
    )


def genre_dimension(links: DataFrame) -> DataFrame:
    """Build the genre dimension, taking each name from the latest link. Ties go to the name that sorts first."""
    return (
        genre_links(links)
        .groupBy(col("target_id").alias("genre_id"))
        .agg(
            expr("min(struct(-unix_micros(created), target_name)).target_name AS name")
        )
    )


def date_dimension(
    events: DataFrame, holidays: Collection[str] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Build the date dimension for the full years spanned by the events' ``server_time``, using ISO weeks."""
    day = col("calendar_date")
    date_strings = array(date_format(day, "MM-dd"), day.cast("string"))
    return (
        events.selectExpr(
            "year(min(server_time)) AS first_year",
            "year(max(server_time)) AS last_year",
        )
        .selectExpr("explode(sequence(first_year, last_year)) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date",
            "year",
        )
        .selectExpr(
            "*",
            "quarter(calendar_date) AS quarter",
            "month(calendar_date) AS month",
            "day(calendar_date) AS day",
            "weekday(calendar_date) + 1 AS day_of_week",
            "weekofyear(calendar_date) AS week_of_year",
        )
        .withColumn("is_weekend", is_weekend(day))
        .withColumn(
            "is_holiday",
            arrays_overlap(date_strings, lit(list(holidays)).cast("array<string>")),
        )
    )


def dispatch_log(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the dispatch history with rule codes, dropping dispatches of unknown rules."""
    joined = history.join(rules.select("rule_id", "rule_code"), "rule_id")
    return joined.select("dispatch_id", "rule_code", "user_id", "channel", "sent_at")
