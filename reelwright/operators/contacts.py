"""Incremental conversion metrics from signed rows. A *contact* is a (rule, user) pair with send and click counts.

Distinct user counts are not additive, but contact counts are: a rule's totals change only when
the send or click count of one of its contacts becomes positive or drops back to zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.keyed import union_all
from reelwright.operators.marts import filter_recommendation_clicks

CONTACT_KEY = ["rule_code", "user_id"]


def contact_deltas(signed_dispatches: DataFrame, signed_events: DataFrame) -> DataFrame:
    """Compute per-contact deltas from signed dispatches and events. Clicks count even before the first send."""
    clicks = filter_recommendation_clicks(signed_events).dropna(subset=CONTACT_KEY)
    return merge_contact_deltas(
        signed_dispatches.selectExpr(
            *CONTACT_KEY, "sign AS sends", "0 AS clicks", "sent_at AS touched_at"
        ),
        clicks.selectExpr(
            *CONTACT_KEY, "0 AS sends", "sign AS clicks", "server_time AS touched_at"
        ),
    )


def merge_contact_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum the deltas into one row per contact, dropping contacts whose counts net to zero."""
    sums = [F.sum(name).alias(name) for name in ("sends", "clicks")]
    merged = (
        union_all(deltas)
        .groupBy(*CONTACT_KEY)
        .agg(*sums, F.max("touched_at").alias("touched_at"))
    )
    return merged.filter("sends != 0 OR clicks != 0")


def rule_total_deltas(contacts: DataFrame, sign: int = 1) -> DataFrame:
    """Return each contact's contribution to its rule's totals. A ``sign`` of -1 retracts the contribution."""
    return contacts.filter("sends > 0").selectExpr(
        "rule_code",
        f"{sign:d}L AS sent_users",
        f"if(clicks > 0, {sign:d}L, 0L) AS clicked_users",
    )


def merge_rule_totals(*partial_totals: DataFrame) -> DataFrame:
    """Sum the partial totals into one row per rule, dropping rules with no remaining recipients."""
    sums = [F.sum(name).alias(name) for name in ("sent_users", "clicked_users")]
    return (
        union_all(partial_totals)
        .groupBy("rule_code")
        .agg(*sums)
        .filter("sent_users > 0")
    )
