"""Recommend top-rated unseen films without joining each user to every film in a genre."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwright.clock import utc_date
from reelwright.operators.catalogue import rating_sort_order
from reelwright.operators.dimensions import genre_links, is_new_release
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.marts import views
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.skew import skew_join, materialize_with_size
from reelwright.session import materialize, run_concurrently

PLACES_PER_ROW = 10_000


def get_top_unseen_films(
    user_genres: DataFrame, genre_films: DataFrame, events: DataFrame, count: int
) -> DataFrame:
    """Return unseen candidate films per (user_id, genre), including at least the top ``count`` available.

    ``genre_films`` must be unique on (genre, film_id, rating). If a user has seen n films in a genre,
    the top unseen films rank within the first n + ``count``, so only those ranks are fetched.
    The cost scales with the number of views rather than users times films. ``user_genres`` is read twice.
    """

    def get_viewed_films() -> DataFrame:
        user_views = skew_join(
            views(events),
            user_genres.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        return user_views.select("user_id", "film_id").distinct()

    ranked_films, viewed_films = run_concurrently(
        events.sparkSession,
        lambda: materialize_with_size(
            row_number_by_ranges(
                genre_films, ["genre"], rating_sort_order(), "shelf_place"
            )
        ).join_side,
        get_viewed_films,
    )
    seen_ranks = materialize(
        viewed_films.join(ranked_films, "film_id").select(
            "user_id", "genre", "shelf_place"
        )
    )
    # Generate the ranks in chunks so that no single row holds a heavy viewer's entire sequence.
    chunk_end_sql = f"least(depth, start + {PLACES_PER_ROW - 1})"
    return (
        user_genres.join(
            seen_ranks.groupBy("user_id", "genre").count(), ["user_id", "genre"], "left"
        )
        .selectExpr("user_id", "genre", f"coalesce(count, 0) + {count:d} AS depth")
        .selectExpr("*", f"explode(sequence(1, depth, {PLACES_PER_ROW})) AS start")
        .selectExpr(
            "user_id",
            "genre",
            f"explode(sequence(start, {chunk_end_sql})) AS shelf_place",
        )
        .join(seen_ranks, ["user_id", "genre", "shelf_place"], "left_anti")
        .join(ranked_films, ["genre", "shelf_place"])
        .drop("shelf_place")
    )


def recommend_new_releases(
    audience: DataFrame,
    events: DataFrame,
    films: DataFrame,
    links: DataFrame,
    as_of: datetime,
    count: int = 5,
) -> DataFrame:
    """Return each user's top-rated unseen films released in the last 30 days in their ``top_genres``."""
    user_genres = materialize(
        audience.selectExpr("user_id", "explode(top_genres) AS genre")
    )
    new_releases = films.filter(
        is_new_release(as_of) & (col("creation_date") <= utc_date(as_of))
    )
    genres = genre_links(links).selectExpr("film_id", "target_name AS genre")
    genre_films = genres.join(
        new_releases.select("film_id", "title", "rating"), "film_id"
    ).distinct()
    candidates = (
        get_top_unseen_films(user_genres, genre_films, events, count)
        .drop("genre")
        .distinct()
    )
    recommendations = get_top_n_rows(
        candidates, ["user_id"], rating_sort_order(), count
    )
    return recommendations.select("user_id", "place", "film_id", "title", "rating")


def recommend_alternatives(
    abandoned: DataFrame, events: DataFrame, films: DataFrame, links: DataFrame
) -> DataFrame:
    """For each abandoned (user_id, film_id), return the top-rated unseen film that shares a genre with it.

    Films that appear in ``abandoned`` for any user are never recommended.
    """
    abandoned = materialize(abandoned.select("user_id", "film_id"))
    genres = genre_links(links).selectExpr("film_id", "target_id AS genre")
    eligible_films = films.select("film_id", "rating").join(
        abandoned.select("film_id").distinct(), "film_id", "left_anti"
    )
    abandoned_genres = abandoned.join(genres, "film_id").withColumnRenamed(
        "film_id", "abandoned_id"
    )
    candidates = get_top_unseen_films(
        abandoned_genres.select("user_id", "genre").distinct(),
        genres.join(eligible_films, "film_id"),
        events,
        1,
    )
    best_per_genre = get_top_n_rows(
        candidates, ["user_id", "genre"], rating_sort_order(), 1
    ).drop("place")
    best_per_film = get_top_n_rows(
        skew_join(abandoned_genres, best_per_genre, ["user_id", "genre"]),
        ["user_id", "abandoned_id"],
        rating_sort_order(),
        1,
    )
    alternatives = best_per_film.selectExpr(
        "user_id",
        "abandoned_id AS film_id",
        "film_id AS alternative_film_id",
        "rating AS alternative_rating",
    )
    return abandoned.join(alternatives, ["user_id", "film_id"], "left")
