"""Audit past dispatches against the frequency caps, to investigate complaints about too many messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelwright.operators.dispatch import DAILY_CAP, Rule
from reelwright.operators.ordering import row_number_in_groups, lag_in_groups
from reelwright.session import create_small_df, materialize

DISPATCH_ORDER = ["sent_at", "dispatch_id"]


def find_cap_violations(
    dispatch_log: DataFrame, rules: Sequence[Rule], daily_cap: int = DAILY_CAP
) -> DataFrame:
    """Return dispatches sent within their rule's current ``cap_days`` of the previous one, or over the daily cap.

    All rows count towards the caps, including duplicates, earlier violations and dispatches of deleted rules.
    """
    dispatches = dispatch_log.selectExpr(
        "dispatch_id", "rule_id", "user_id", "sent_at", "to_date(sent_at) AS day"
    )
    numbered = materialize(
        row_number_in_groups(
            dispatches, ["user_id", "day"], {"send_of_day": DISPATCH_ORDER}
        )
    )
    with_previous = lag_in_groups(
        numbered, ["user_id", "rule_id"], DISPATCH_ORDER, "sent_at", "previous_sent_at"
    )
    rule_caps = create_small_df(
        dispatch_log.sparkSession,
        map(vars, rules),
        "rule_id STRING, rule_code STRING, cap_days INT",
    )
    flagged = with_previous.join(broadcast(rule_caps), "rule_id", "left").selectExpr(
        "dispatch_id",
        "user_id",
        "rule_code",
        "sent_at",
        "send_of_day",
        "previous_sent_at",
        "cap_days",
        "(timestampdiff(DAY, previous_sent_at, sent_at) < cap_days) IS TRUE AS broke_rule_cap",
        f"{daily_cap:d} > 0 AND send_of_day > {daily_cap:d} AS broke_daily_cap",
    )
    return flagged.filter("broke_rule_cap OR broke_daily_cap")
