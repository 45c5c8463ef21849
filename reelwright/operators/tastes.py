"""Segment viewers by running k-means on each user's share of views per genre."""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from reelwright.operators.dimensions import genre_links
from reelwright.operators.marts import genre_views, views
from reelwright.session import collect_small, materialize

# Centroids are dense vectors held on the driver, which limits the number of genres.
MAX_GENRES = 10_000
# Convergence threshold for centroid movement. Once it is met, a user's assigned centroid
# is at most twice this value farther away than their nearest one.
TOLERANCE = 0.0004
MAX_ITERATIONS = 300


def build_genre_profiles(
    events: DataFrame, links: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return each viewer's ``genre_views`` and ``profile`` vector of genre shares, plus the genre ids in vector order."""
    genres = genre_links(links).select("film_id", "target_id")
    genre_ids = sorted(
        genre
        for (genre,) in collect_small(
            genres.select("target_id").distinct(), MAX_GENRES, "genres"
        )
    )
    film_genres = genres.groupBy("film_id").agg(
        collect_list("target_id").alias("genres")
    )
    views_by_genre = expr(
        "map_from_entries(collect_list(struct(genre, views))) AS by_genre"
    )
    by_user = genre_views(views(events), film_genres).groupBy("user_id")
    view_counts = by_user.agg(F.sum("views").alias("genre_views"), views_by_genre)
    shares = transform(
        lit(genre_ids).cast("array<string>"),
        lambda genre: coalesce(try_element_at("by_genre", genre), lit(0))
        / col("genre_views"),
    )
    return (
        materialize(
            view_counts.select("user_id", "genre_views", shares.alias("profile"))
        ),
        genre_ids,
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> tuple[DataFrame, list[list[float]]]:
    """Return the profiles with their ``segment_no`` and ``distance`` to its centroid, plus the centroids.

    MLlib computes the initial clustering. It may leave a cluster empty, and its centroids lag one iteration
    behind its assignments, so they are then refined until every cluster is non-empty and the centroids converge.
    """
    centroids = [
        profile
        for (profile,) in profiles.select("profile")
        .distinct()
        .limit(num_clusters + 1)
        .collect()
    ]
    if not centroids:
        return profiles.selectExpr("*", "0 AS segment_no", "0D AS distance"), []
    effective_k = min(num_clusters, len(centroids))
    if len(centroids) > num_clusters > 1:
        features = profiles.select(array_to_vector(col("profile")).alias("features"))
        model = KMeans(
            k=num_clusters, seed=seed, tol=TOLERANCE / 2, maxIter=MAX_ITERATIONS
        ).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = centroids[:effective_k]
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_nearest_centroid(profiles, centroids)
        new_centroids = _compute_centroids(assignments)
        if len(new_centroids) < effective_k:
            new_centroids.append(
                _assign_nearest_centroid(profiles, new_centroids)
                .agg(max_by("profile", "gap"))
                .first()[0]
            )
        elif (
            np.linalg.norm(np.subtract(new_centroids, centroids), axis=1).max()
            < TOLERANCE
        ):
            distance = _euclidean_distance(
                col("profile"), _centroids_literal(new_centroids)[col("segment_no")]
            )
            return (
                assignments.withColumn("distance", distance).drop("gap"),
                new_centroids,
            )
        centroids = new_centroids
    raise RuntimeError("The taste segments did not come to rest.")


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    distances = transform(
        _centroids_literal(centroids),
        lambda centroid, index: struct(
            _euclidean_distance(col("profile"), centroid).alias("gap"),
            index.alias("segment_no"),
        ),
    )
    return profiles.select("*", inline(array(array_min(distances))))


def _compute_centroids(assignments: DataFrame) -> list[list[float]]:
    shares = assignments.selectExpr(
        "segment_no", "posexplode(profile) AS (genre_no, share)"
    )
    centroids: dict[int, list[float]] = {}
    for segment_no, _, mean in sorted(
        shares.groupBy("segment_no", "genre_no").avg("share").collect()
    ):
        centroids.setdefault(segment_no, []).append(mean)
    return list(centroids.values())


def _euclidean_distance(profile: Column, centroid: Column) -> Column:
    squared_diffs = zip_with(profile, centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _centroids_literal(centroids: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>")
