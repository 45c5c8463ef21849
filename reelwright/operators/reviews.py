"""Derive the current state of reviews and their votes from create, edit and delete calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, greatest

from reelwright.functions.common import page_number
from reelwright.operators.community import (
    CALL_ORDER,
    CALL_CONSTRAINTS,
    USER_FILM_KEY,
    is_valid,
    resolve_current_state,
)
from reelwright.operators.graphs import find_terminal_nodes
from reelwright.operators.keyed import union_all
from reelwright.operators.ordering import row_number_in_groups, running_agg_by_ranges
from reelwright.operators.skew import (
    skew_join,
    transform_by_group_size,
    materialize_with_size,
)
from reelwright.session import materialize

USER_REVIEW_KEY = ["user_id", "review_id"]
EDITABLE_FIELDS = ["title", "review_text"]
# Supported sort orders for a film's reviews, mapping each rank column to its sort expression.
SORT_KEYS = {
    "place_newest": "created_at",
    "place_likes": "likes",
    "place_rating": "likes - dislikes",
}


def get_active_reviews(calls: DataFrame) -> DataFrame:
    """Return the reviews still active after all calls: review_id, user_id, film_id and the creating call (``opened``).

    Only the first call for a review id can create the review, which stays active until its author's
    next delete. A user can have only one active review per film; the earliest attempt takes precedence.
    """
    first_call_sql = f"min_by(struct(user_id, film_id, {CALL_CONSTRAINTS['review']} AS is_valid), {CALL_ORDER}) AS first"
    attempts = materialize_with_size(
        calls.filter("kind = 'review' AND review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(expr(first_call_sql), expr(f"min({CALL_ORDER}) AS opened"))
        .filter("first.is_valid")
        .select("review_id", "first.user_id", "first.film_id", "opened")
    )
    deletes = calls.filter(is_valid("delete_review")).selectExpr(
        *USER_REVIEW_KEY, f"{CALL_ORDER} AS closed"
    )
    matched_deletes = deletes.join(attempts.join_side, USER_REVIEW_KEY).filter(
        "closed > opened"
    )
    spans = (
        union_all([attempts.rows, matched_deletes])
        .groupBy(*attempts.rows.columns)
        .agg(F.min("closed").alias("closed"))
    )
    return transform_by_group_size(
        materialize(spans),
        USER_FILM_KEY,
        small=_find_active_by_scan,
        large=_find_active_by_pointer_jumping,
    )


def reviews(calls: DataFrame, active_reviews: DataFrame) -> DataFrame:
    """Return the active reviews with their latest title and text. Edits that change nothing do not affect ``updated_at``."""
    write_calls = calls.filter(is_valid("review", "edit_review")).selectExpr(
        *USER_REVIEW_KEY, "kind", *EDITABLE_FIELDS, f"{CALL_ORDER} AS call"
    )
    author_calls = skew_join(write_calls, active_reviews, USER_REVIEW_KEY)
    versions = materialize(
        author_calls.filter("if(kind = 'review', call = opened, call > opened)")
    )

    # A field's last change is the first version that sets it after the last version that differs from its final value.
    edits = versions.filter("kind = 'edit_review'")
    final_values = edits.groupBy("review_id").agg(
        *[_last_value(field).alias(f"final_{field}") for field in EDITABLE_FIELDS]
    )
    last_differing_calls = (
        skew_join(versions, final_values, "review_id")
        .groupBy("review_id")
        .agg(*map(_last_differing_call, EDITABLE_FIELDS))
    )
    created_at = F.min("call.called_at")
    return (
        skew_join(versions, last_differing_calls, "review_id", "left")
        .groupBy("review_id", *USER_FILM_KEY)
        .agg(
            *[_last_value(field).alias(field) for field in EDITABLE_FIELDS],
            created_at.alias("created_at"),
            greatest(created_at, *map(_last_changed_at, EDITABLE_FIELDS)).alias(
                "updated_at"
            ),
        )
    )


def get_current_votes(calls: DataFrame, active_reviews: DataFrame) -> DataFrame:
    """Return the current votes on active reviews, ignoring votes cast before the review was created."""
    vote_calls = skew_join(
        calls.filter(is_valid("vote")),
        active_reviews.select("review_id", "opened"),
        "review_id",
    )
    return resolve_current_state(
        vote_calls.filter(f"{CALL_ORDER} > opened"),
        calls.filter(is_valid("unvote")),
        USER_REVIEW_KEY,
    )


def paginate_reviews(
    active_reviews: DataFrame,
    current_votes: DataFrame,
    page_size: int = 20,
    descending: bool = True,
) -> DataFrame:
    """Return each active review with its vote totals and its rank within the film for each sort order."""
    vote_totals = current_votes.groupBy("review_id").agg(
        expr("count_if(score = 1) AS likes"), expr("count_if(score = -1) AS dislikes")
    )
    review_dates = active_reviews.selectExpr(
        "review_id", "film_id", "opened.called_at AS created_at"
    )
    scored_reviews = materialize(
        review_dates.join(vote_totals, "review_id", "left").fillna(
            0, ["likes", "dislikes"]
        )
    )
    direction = desc if descending else asc
    sort_orders = {
        rank_col: [direction(expr(sort_key)), "review_id"]
        for rank_col, sort_key in SORT_KEYS.items()
    }
    return row_number_in_groups(
        scored_reviews, ["film_id"], sort_orders, total="total_reviews"
    ).select(
        "review_id",
        "film_id",
        "likes",
        "dislikes",
        *SORT_KEYS,
        page_number("place_newest", page_size).alias("page_no"),
        "total_reviews",
        page_number("total_reviews", page_size).alias("total_pages"),
    )


def _last_value(field: str) -> Column:
    return expr(f"max_by({field}, call) FILTER (WHERE {field} IS NOT NULL)")


def _last_differing_call(field: str) -> Column:
    """Return the last call that set the field to something other than its final value.

    A null in an edit means "unchanged", but a null in the original review is compared as a regular value.
    """
    differs_sql = f"({field} IS NOT NULL OR call = opened) AND {field} IS DISTINCT FROM final_{field}"
    return expr(f"max(call) FILTER (WHERE {differs_sql}) AS outdated_{field}")


def _last_changed_at(field: str) -> Column:
    return expr(
        f"min(call.called_at) FILTER (WHERE {field} IS NOT NULL AND call > outdated_{field})"
    )


def _find_active_by_scan(spans: DataFrame) -> DataFrame:
    """Find active reviews in small (user, film) groups by scanning the attempts in order.

    An attempt is accepted only if it opens after the previously accepted one has closed.
    """
    last_accepted_sql = "aggregate(attempts, attempts[0], (held, next) -> if(next.opened > held.closed, next, held))"
    return (
        spans.groupBy(*USER_FILM_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(opened, closed, review_id))) AS attempts"
            )
        )
        .selectExpr(*USER_FILM_KEY, f"inline(array({last_accepted_sql}))")
        .filter("closed IS NULL")
        .select("review_id", *USER_FILM_KEY, "opened")
    )


def _find_active_by_pointer_jumping(spans: DataFrame) -> DataFrame:
    """Find active reviews in large (user, film) groups, with the same result as ``_find_active_by_scan``.

    Each attempt is linked to the first one that opens after it closes, and the chain is followed to its end.
    """
    timeline = union_all(
        [
            spans.selectExpr(*USER_FILM_KEY, "opened AS call", "opened"),
            spans.filter("closed IS NOT NULL").selectExpr(
                *USER_FILM_KEY, "closed AS call", "opened AS node"
            ),
        ]
    )
    successors = running_agg_by_ranges(
        timeline, USER_FILM_KEY, [desc("call")], "min", "opened", "successor"
    )
    edges = union_all(
        [
            successors.filter("node IS NOT NULL").select("node", "successor"),
            spans.filter("closed IS NULL").selectExpr("opened AS node"),
        ]
    )
    first_attempts = spans.groupBy(*USER_FILM_KEY).agg(F.min("opened").alias("node"))
    last_accepted = (
        find_terminal_nodes(edges)
        .join(first_attempts, "node")
        .selectExpr("last AS opened")
    )
    return (
        spans.filter("closed IS NULL")
        .join(last_accepted, "opened")
        .select("review_id", *USER_FILM_KEY, "opened")
    )
