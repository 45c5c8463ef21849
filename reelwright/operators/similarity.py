"""Find films that share a genre, without a self-join on genre.

Films with the same genre set have the same neighbours, so results are computed once per distinct set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from reelwright.operators.catalogue import rating_sort_order
from reelwright.operators.dimensions import genre_links
from reelwright.operators.keyed import get_top_n_rows, union_all
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.skew import skew_join, get_shuffle_partitions
from reelwright.session import materialize, run_concurrently

# Genre sets up to this size have few enough subsets to enumerate.
MAX_SMALL_SET_SIZE = 8


def find_similar_films(
    films: DataFrame, links: DataFrame, count: int = 50
) -> DataFrame:
    """For each film, return the top-rated other films that share a genre with it, and the total number of such films."""
    film_genres = (
        genre_links(links)
        .groupBy("film_id")
        .agg(expr("sort_array(collect_set(target_id)) AS genres"))
    )
    with_set_id = film_genres.selectExpr(
        "*", "unhex(sha2(to_json(genres), 256)) AS set_id"
    )
    catalogue = materialize(
        films.select("film_id", "title", "rating").join(with_set_id, "film_id")
    )
    genre_sets = materialize(
        catalogue.groupBy("set_id", "genres").agg(F.count("*").alias("films"))
    )
    # Fetch one extra film, since a film may appear in the top results for its own genre set.
    top_films, match_counts = run_concurrently(
        films.sparkSession,
        lambda: _top_films_per_genre_set(catalogue, genre_sets, count + 1),
        lambda: _count_matching_films(catalogue, genre_sets),
    )
    source_films = catalogue.select("film_id", "set_id").repartition(
        get_shuffle_partitions(films.sparkSession)
    )
    other_films_sql = (
        f"slice(filter(shortlist, other -> other.film_id != film_id), 1, {count:d})"
    )
    return (
        skew_join(source_films, top_films.join(match_counts, "set_id"), "set_id")
        .selectExpr(
            "film_id", "reach", f"posexplode({other_films_sql}) AS (position, other)"
        )
        .selectExpr(
            "film_id",
            "position + 1 AS place",
            "other.film_id AS similar_film_id",
            "other.title",
            "other.rating",
            "reach - 1 AS total_similar",
        )
    )


def _top_films_per_genre_set(
    catalogue: DataFrame, genre_sets: DataFrame, limit: int
) -> DataFrame:
    """Return each genre set's top films in rank order. Only the top films of each individual genre can qualify."""
    genre_films = catalogue.selectExpr(
        "explode(genres) AS genre", "film_id", "title", "rating"
    )
    top_per_genre = get_top_n_rows(
        genre_films, ["genre"], rating_sort_order(), limit
    ).drop("place")
    candidates = (
        skew_join(_explode_genres(genre_sets), top_per_genre, "genre")
        .drop("genre")
        .distinct()
    )
    return (
        get_top_n_rows(candidates, ["set_id"], rating_sort_order(), limit)
        .groupBy("set_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, film_id, title, rating))) AS shortlist"
            )
        )
    )


def _count_matching_films(catalogue: DataFrame, genre_sets: DataFrame) -> DataFrame:
    """For each genre set, return the exact number of films that have at least one of its genres."""
    is_small_set = size("genres") <= MAX_SMALL_SET_SIZE
    partial_counts = [_count_by_inclusion_exclusion(genre_sets.filter(is_small_set))]
    if not genre_sets.filter(~is_small_set).isEmpty():
        partial_counts.append(
            _count_by_bitmaps(
                genre_sets.filter(is_small_set), catalogue.filter(~is_small_set)
            )
        )
        partial_counts.append(
            _count_by_bitmaps(genre_sets.filter(~is_small_set), catalogue)
        )
    return (
        union_all(partial_counts).groupBy("set_id").agg(F.sum("reach").alias("reach"))
    )


def _count_by_inclusion_exclusion(genre_sets: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms: the count of films with every genre in a subset, negated for even-sized subsets."""
    subsets = genre_sets.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(genres)) - 1)) AS mask"
    ).selectExpr(
        "set_id",
        "films",
        "filter(genres, (genre, index) -> getbit(mask, index) = 1) AS subset",
    )
    subset_counts = subsets.groupBy("subset").agg(F.sum("films").alias("holders"))
    signed_count_sql = "if(size(subset) % 2 = 1, holders, -holders)"
    return skew_join(subsets, subset_counts, "subset").selectExpr(
        "set_id", f"{signed_count_sql} AS reach"
    )


def _count_by_bitmaps(genre_sets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Assign each film a bit position, then count the set bits in the union of each set's genre bitmaps, per bucket."""
    bitmaps = (
        row_number_by_ranges(
            catalogue.select("set_id", "film_id", "genres"), [], ["set_id", "film_id"]
        )
        .selectExpr(
            "explode(genres) AS genre", "bitmap_bucket_number(place) AS block", "place"
        )
        .groupBy("genre", "block")
        .agg(expr("bitmap_construct_agg(bitmap_bit_position(place)) AS bits"))
    )
    return (
        skew_join(_explode_genres(genre_sets), bitmaps, "genre")
        .groupBy("set_id", "block")
        .agg(expr("bitmap_count(bitmap_or_agg(bits)) AS reach"))
        .drop("block")
    )


def _explode_genres(genre_sets: DataFrame) -> DataFrame:
    return genre_sets.selectExpr("set_id", "explode(genres) AS genre")
