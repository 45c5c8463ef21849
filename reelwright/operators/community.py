"""Derive ratings and bookmarks from the log of API calls that set and remove them.

Calls apply in (called_at, call_id) order. State is computed with min/max aggregations rather than
by replaying each key's calls, so it is unaffected by row order, duplicate rows and hot keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, lit

from reelwright.functions.common import half_up_ratio
from reelwright.operators.keyed import union_all
from reelwright.operators.skew import skew_join

USER_FILM_KEY = ["user_id", "film_id"]
CALL_ORDER = "struct(called_at, call_id)"
LATEST_SCORE_EXPR = f"max_by(if(kind = 'rate', score, NULL), {CALL_ORDER})"
LOWEST_SCORE, HIGHEST_SCORE = 0, 10
VALID_SCORE = f"score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
VALID_VOTE = "score IN (1, -1)"
# Validation predicate for each kind of call.
CALL_CONSTRAINTS = {
    "rate": f"film_id IS NOT NULL AND {VALID_SCORE}",
    "unrate": "film_id IS NOT NULL",
    "bookmark": "film_id IS NOT NULL",
    "unbookmark": "film_id IS NOT NULL",
    "review": "review_id IS NOT NULL AND film_id IS NOT NULL AND review_text != ''",
    "edit_review": "review_id IS NOT NULL AND review_text IS DISTINCT FROM ''",
    "delete_review": "review_id IS NOT NULL",
    "vote": f"review_id IS NOT NULL AND {VALID_VOTE}",
    "unvote": "review_id IS NOT NULL",
}


def is_valid(*kinds: str) -> Column:
    """Return a predicate that matches valid calls of the given kinds."""
    return expr(
        " OR ".join(f"(kind = '{kind}' AND {CALL_CONSTRAINTS[kind]})" for kind in kinds)
    )


def resolve_current_state(
    upserts: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's latest score and first and last timestamps, using only upserts after its latest delete."""
    latest_deletes = deletes.groupBy(*keys).agg(expr(f"max({CALL_ORDER}) AS cleared"))
    return (
        skew_join(upserts, latest_deletes, keys, "left")
        .filter(f"cleared IS NULL OR {CALL_ORDER} > cleared")
        .groupBy(*keys)
        .agg(
            expr(f"max_by(score, {CALL_ORDER}) AS score"),
            F.min("called_at").alias("created_at"),
            F.max("called_at").alias("updated_at"),
        )
    )


def ratings(calls: DataFrame) -> DataFrame:
    """Return the current ratings, each with its latest score and original ``created_at``."""
    return resolve_current_state(
        calls.filter(is_valid("rate")), calls.filter(is_valid("unrate")), USER_FILM_KEY
    )


def latest_scores(calls: DataFrame) -> DataFrame:
    """Return the current ratings in a single pass by omitting ``created_at``."""
    return (
        calls.filter(is_valid("rate", "unrate"))
        .groupBy(*USER_FILM_KEY)
        .agg(
            expr(f"{LATEST_SCORE_EXPR} AS score"),
            F.max("called_at").alias("updated_at"),
        )
        .filter("score IS NOT NULL")
    )


def bookmarks(calls: DataFrame) -> DataFrame:
    """Return the current bookmarks. Repeated adds keep the original ``created_at``."""
    current_bookmarks = resolve_current_state(
        calls.filter(is_valid("bookmark")),
        calls.filter(is_valid("unbookmark")),
        USER_FILM_KEY,
    )
    return current_bookmarks.select(*USER_FILM_KEY, "created_at")


def snapshot_to_calls(snapshot: DataFrame, kind: str) -> DataFrame:
    """Convert a ratings or bookmarks snapshot to synthetic calls, which sort before real calls with the same timestamp."""
    timestamp_columns = [
        name for name in ("created_at", "updated_at") if name in snapshot.columns
    ]
    calls = snapshot.withColumn("called_at", explode(array(*timestamp_columns))).drop(
        *timestamp_columns
    )
    return calls.withColumns({"kind": lit(kind), "call_id": lit(None).cast("long")})


def rating_statistics(current_ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute the rating count, likes, dislikes and mean score for every film in either input."""
    return (
        union_all([current_ratings.select("film_id", "score"), films.select("film_id")])
        .groupBy("film_id")
        .agg(
            count("score").alias("total_ratings"),
            expr(f"count_if(score = {HIGHEST_SCORE}) AS likes"),
            expr(f"count_if(score = {LOWEST_SCORE}) AS dislikes"),
            avg("score").alias("average_score"),
            half_up_ratio("sum(score)", "count(score)", 2).alias("average_rounded"),
        )
    )


def ratings_in_range(
    current_ratings: DataFrame, min_score: int, max_score: int
) -> DataFrame:
    """Collect each user's ratings from ``min_score`` to ``max_score`` inclusive, highest score first."""
    sorted_ratings_expr = """transform(sort_array(collect_list(named_struct('lack', -score, 'film_id', film_id))),
                          rated -> named_struct('film_id', rated.film_id, 'score', -rated.lack))"""
    return (
        current_ratings.filter(col("score").between(min_score, max_score))
        .groupBy("user_id")
        .agg(count("*").alias("film_count"), expr(sorted_ratings_expr).alias("ratings"))
    )


def rating_deltas(calls: DataFrame, since: datetime) -> DataFrame:
    """Return the films whose rating or like count changed after ``since``, with the previous counts and deltas."""
    return (
        calls.filter(is_valid("rate", "unrate"))
        .withColumn("is_old", col("called_at") <= since)
        .groupBy(*USER_FILM_KEY)
        .agg(
            expr(f"{LATEST_SCORE_EXPR} FILTER (WHERE is_old) AS before"),
            expr(f"{LATEST_SCORE_EXPR} AS after"),
        )
        .groupBy("film_id")
        .agg(
            expr("count(before) AS ratings_before"),
            expr(f"count_if(before = {HIGHEST_SCORE}) AS likes_before"),
            expr("count(after) - count(before) AS ratings_delta"),
            expr(
                f"count_if(after = {HIGHEST_SCORE}) - count_if(before = {HIGHEST_SCORE}) AS likes_delta"
            ),
        )
        .filter("ratings_delta != 0 OR likes_delta != 0")
    )


def integrity_report(calls: DataFrame) -> DataFrame:
    """Count how often the raw calls would violate each constraint of the community tables."""

    def count_violations(df: DataFrame, checks: dict[str, str]) -> DataFrame:
        counts = df.agg(
            *[
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in checks.items()
            ]
        )
        return counts.unpivot([], list(checks), "check_name", "violations")

    uniqueness_checks = {
        "repeated_rating": "rate",
        "repeated_bookmark": "bookmark",
        "repeated_review": "review",
    }
    duplicate_flags = (
        calls.filter(
            col("kind").isin(*uniqueness_checks.values()) & col("film_id").isNotNull()
        )
        .groupBy("kind", *USER_FILM_KEY)
        .agg(expr("min(call_id) != max(call_id) AS repeats"))
    )
    review_ids = (
        calls.filter("kind = 'review'")
        .selectExpr("review_id", "true AS has_review")
        .distinct()
    )
    call_scores = calls.select("call_id", "kind", "review_id", "score")
    votes = skew_join(
        call_scores.filter("kind = 'vote'").distinct(), review_ids, "review_id", "left"
    )
    invalid_ratings = call_scores.filter(
        f"kind = 'rate' AND ({VALID_SCORE}) IS NOT TRUE"
    ).distinct()
    return union_all(
        [
            count_violations(
                duplicate_flags,
                {
                    name: f"repeats AND kind = '{kind}'"
                    for name, kind in uniqueness_checks.items()
                },
            ),
            count_violations(invalid_ratings, {"rating_range": "true"}),
            count_violations(
                votes,
                {
                    "vote_value": f"({VALID_VOTE}) IS NOT TRUE",
                    "orphan_vote": "has_review IS NULL",
                },
            ),
        ]
    )
