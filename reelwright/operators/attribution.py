"""Last-touch attribution of recommendation clicks to dispatches."""

from pyspark.sql import DataFrame

from reelwright.operators.keyed import union_all
from reelwright.operators.marts import filter_recommendation_clicks
from reelwright.operators.ordering import running_agg_in_groups

RECIPIENT_KEY = ["rule_code", "user_id"]


def attribute_clicks(events: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Return each click with the latest preceding dispatch for its rule and user, if any, and the delay in seconds.

    This as-of join unions clicks and dispatches and forward-fills the latest dispatch, which
    avoids a many-to-many join for users with many of each.
    """
    dispatches = dispatch_log.selectExpr(
        *RECIPIENT_KEY,
        "sent_at AS time",
        "false AS is_click",
        "struct(sent_at, dispatch_id) AS dispatch"
    )
    clicks = filter_recommendation_clicks(events).selectExpr(
        *RECIPIENT_KEY, "server_time AS time", "true AS is_click", "request_id"
    )
    combined = union_all([dispatches, clicks])
    timeline = running_agg_in_groups(
        combined, RECIPIENT_KEY, ["time", "is_click"], "max", "dispatch", "cause"
    )
    return timeline.filter("is_click").selectExpr(
        "request_id",
        "user_id",
        "rule_code",
        "cause.dispatch_id",
        "cause.sent_at",
        "(unix_micros(time) - unix_micros(cause.sent_at)) DIV 1000000 AS delay_seconds",
    )
