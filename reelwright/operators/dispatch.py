"""Select each rule's recipients, subject to its cooldown, the cross-rule daily cap and its ``max_users`` limit."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    regexp_extract,
    row_number,
    timestamp_diff,
    when,
)

from reelwright.clock import start_of_day
from reelwright.functions.common import with_bound_value
from reelwright.functions.json_text import (
    as_number,
    as_string,
    json_object,
    get_json_field,
)
from reelwright.operators.keyed import union_all
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.skew import max_group_rows
from reelwright.session import collect_small, create_small_df, materialize

# Maximum messages per user per UTC day across all rules; 0 disables the cap.
DAILY_CAP = 3
INTERVAL_KEY = "per_rule_per_user_days"
# Rules are hand-written configuration, so there are few enough to collect to the driver.
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """The settings needed to run a rule."""

    rule_id: str
    rule_code: str
    sql_query: str
    channel: str
    max_users: int
    is_enabled: bool
    cap_days: int | None
    has_template: bool


@dataclass(frozen=True)
class AudienceSize:
    """A rule's user counts before and after frequency capping against the stored dispatch history."""

    matched: int = 0
    unblocked: int = 0


def cap_days(frequency_cap: Column) -> Column:
    """Parse a rule's cooldown in whole days from a number or a digit string; null if it has none."""

    def parse_days(value: Column) -> Column:
        days_from_string = regexp_extract(as_string(value), r"\A[0-9]+\z", 0).try_cast(
            "double"
        )
        days = coalesce(as_number(value), days_from_string)
        return when(days >= 1, least(days, lit(2**31 - 1)).cast("int"))

    return with_bound_value(
        get_json_field(json_object(frequency_cap), INTERVAL_KEY), parse_days
    )


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Collect the rules to the driver, sorted by rule code."""
    settings = rules.select(
        "rule_id",
        "rule_code",
        "sql_query",
        "channel",
        "max_users",
        "is_enabled",
        cap_days(col("frequency_cap")).alias("cap_days"),
        expr("msg_template.is_active IS TRUE AS has_template"),
    )
    collected_rules = [
        Rule(**row.asDict()) for row in collect_small(settings, MAX_RULES, "rules")
    ]
    return sorted(collected_rules, key=lambda rule: (rule.rule_code, rule.rule_id))


def find_users_in_cooldown(
    history: DataFrame, rules: Sequence[Rule], as_of: datetime
) -> DataFrame:
    """Return the (``rule_id``, ``user_id``) pairs whose last dispatch is within the rule's cooldown."""
    cooldowns = create_small_df(
        history.sparkSession, map(vars, set(rules)), "rule_id STRING, cap_days INT"
    )
    max_cap_days = max((rule.cap_days or 0 for rule in rules), default=0)
    if max_cap_days < as_of.toordinal() - 1:
        # Unlike the per-rule bound, a literal bound can be pushed down so the scan skips older history.
        history = history.filter(col("sent_at") > as_of - timedelta(days=max_cap_days))
    return (
        history.join(broadcast(cooldowns), "rule_id")
        .filter(timestamp_diff("DAY", "sent_at", lit(as_of)) < col("cap_days"))
        .select("rule_id", "user_id")
        .distinct()
    )


def sent_today(history: DataFrame, as_of: datetime) -> DataFrame:
    """Count each user's dispatches since midnight across all rules."""
    since_midnight = history.filter(col("sent_at") >= start_of_day(as_of))
    return since_midnight.groupBy("user_id").agg(count("*").alias("sent_today"))


def find_capped_users(
    history: DataFrame,
    rules: Sequence[Rule],
    as_of: datetime,
    daily_cap: int = DAILY_CAP,
) -> DataFrame:
    """Return the currently capped users for each rule, with flags for the rule's cooldown and the daily cap."""
    rule_ids = lit([rule.rule_id for rule in rules]).cast("array<string>")
    daily_capped = sent_today(history, as_of).filter(
        ~_is_under_daily_cap("sent_today", daily_cap)
    )
    reasons = union_all(
        [
            find_users_in_cooldown(history, rules, as_of).withColumn(
                "is_daily", lit(False)
            ),
            daily_capped.select(
                explode(rule_ids).alias("rule_id"),
                "user_id",
                lit(True).alias("is_daily"),
            ),
        ]
    )
    settings = create_small_df(
        history.sparkSession,
        map(vars, rules),
        "rule_id STRING, rule_code STRING, cap_days INT",
    )
    return (
        reasons.groupBy("rule_id", "user_id")
        .agg(
            expr("bool_or(NOT is_daily) AS by_rule_cap"),
            expr("bool_or(is_daily) AS by_daily_cap"),
        )
        .join(broadcast(settings), "rule_id")
        .select("rule_code", "user_id", "cap_days", "by_rule_cap", "by_daily_cap")
    )


def flag_eligible_users(
    audiences: DataFrame,
    rules_by_turn: Mapping[int, Rule],
    history: DataFrame,
    as_of: datetime,
    daily_cap: int = DAILY_CAP,
) -> DataFrame:
    """Set ``is_free`` on the (turn, user_id, context) rows that are not capped by the stored dispatch history.

    A turn is a single execution of a rule; turns are applied in ascending order.
    """
    settings = create_small_df(
        history.sparkSession,
        (vars(rule) | {"turn": turn} for turn, rule in rules_by_turn.items()),
        "turn INT, rule_id STRING, cap_days INT, has_template BOOLEAN",
    )
    in_cooldown = find_users_in_cooldown(
        history, list(rules_by_turn.values()), as_of
    ).withColumn("too_soon", lit(True))
    return materialize(
        audiences.join(broadcast(settings), "turn")
        .join(in_cooldown, ["rule_id", "user_id"], "left")
        .join(sent_today(history, as_of), "user_id", "left")
        .fillna({"sent_today": 0})
        .withColumn(
            "is_free",
            col("too_soon").isNull() & _is_under_daily_cap("sent_today", daily_cap),
        )
        .drop("too_soon")
    )


def audience_sizes(flagged_users: DataFrame) -> dict[int, AudienceSize]:
    """Return the audience size of each turn, omitting turns with no users."""
    sizes = flagged_users.groupBy("turn").agg(count("*"), count_if("is_free"))
    return {
        turn: AudienceSize(matched, unblocked)
        for turn, matched, unblocked in sizes.collect()
    }


def allocate_dispatches(
    flagged_users: DataFrame,
    rules_by_turn: Mapping[int, Rule],
    sizes: Mapping[int, AudienceSize],
    daily_cap: int = DAILY_CAP,
) -> DataFrame:
    """Return the recipients each turn would have if the turns ran sequentially, with ``sends_today``.

    A ``max_users`` limit keeps the smallest user ids, so it reduces to one cutoff id per turn. Given
    the cutoffs, users can be evaluated independently. The cutoffs are computed on shortlists, so the
    full audiences are ranked once and capped once, regardless of the number of rules.
    """
    candidates = flagged_users.filter(
        col("is_free")
        & col("turn").isin([n for n in rules_by_turn if rules_by_turn[n].max_users > 0])
    )
    user_limits = {}
    shortlist_sizes = {}
    max_prior_sends = 0
    for turn, rule in sorted(rules_by_turn.items()):
        eligible_count = sizes.get(turn, AudienceSize()).unblocked
        if 0 < rule.max_users < eligible_count:
            # The caps cannot exclude more users from a turn than the earlier turns send to.
            user_limits[turn], shortlist_sizes[turn] = rule.max_users, min(
                eligible_count, rule.max_users + max_prior_sends
            )
        max_prior_sends += max(0, min(eligible_count, rule.max_users))
    cutoff_candidates = candidates
    max_audience_size = max((sizes[turn].unblocked for turn in user_limits), default=0)
    if len(user_limits) > 1:
        shortlists = _ranked(candidates, shortlist_sizes, max_audience_size).filter(
            "place <= wanted_place"
        )
        cutoff_candidates = materialize(
            candidates.join(shortlists, "user_id", "left_semi").withColumn(
                "context", lit(None)
            )
        )
        max_audience_size = min(max_audience_size, sum(shortlist_sizes.values()))
    cutoff_ids = _find_cutoff_ids(
        cutoff_candidates, user_limits, max_audience_size, daily_cap
    )
    return (
        _apply_frequency_caps(candidates, cutoff_ids, daily_cap)
        .filter("is_taken")
        .drop("is_taken")
    )


def _find_cutoff_ids(
    candidates: DataFrame, user_limits: Mapping[int, int], longest: int, daily_cap: int
) -> dict[int, str | None]:
    """Return the last user id each turn sends to, or None if the caps keep the turn below its user limit.

    This is a fixed-point iteration: each pass evaluates all turns using the previous pass's cutoffs,
    and finalizes the turns up to and including the first whose cutoff changed. Turns that do not
    compete for users converge in two passes.
    """
    cutoff_ids, pending_limits = dict.fromkeys(user_limits), dict(user_limits)
    while pending_limits:
        ranked = _ranked(
            _apply_frequency_caps(candidates, cutoff_ids, daily_cap),
            pending_limits,
            longest,
        )
        new_ids = dict(
            ranked.filter("place = wanted_place").select("turn", "user_id").collect()
        )
        changed_ids = {
            turn: new_ids.get(turn)
            for turn in pending_limits
            if new_ids.get(turn) != cutoff_ids[turn]
        }
        cutoff_ids |= changed_ids
        pending_limits = {
            turn: limit
            for turn, limit in pending_limits.items()
            if changed_ids and turn > min(changed_ids)
        }
    return cutoff_ids


def _ranked(rows: DataFrame, places: Mapping[int, int], longest: int) -> DataFrame:
    """Rank users by id within each turn in ``places``, adding ``place`` and the turn's target rank, ``wanted_place``.

    ``longest`` is an upper bound on the number of users per turn.
    """
    users = rows.select("turn", "user_id").join(
        _build_turn_lookup(rows, places, "wanted_place BIGINT"), "turn"
    )
    if longest > max_group_rows(rows):
        return row_number_by_ranges(users, ["turn"], ["user_id"])
    return users.withColumn(
        "place", row_number().over(Window.partitionBy("turn").orderBy("user_id"))
    )


def _apply_frequency_caps(
    candidates: DataFrame, cutoff_ids: Mapping[int, str | None], daily_cap: int
) -> DataFrame:
    """Return the rows that pass the frequency caps; ``is_taken`` flags those also within their turn's cutoff.

    Each user's turns are evaluated in order. A user has at most one row per turn, so window partitions are small.
    """
    prior_turns = (
        Window.partitionBy("user_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_sent = col("has_template") & col("is_taken")
    cooldown_rule_id = when(is_sent & isnotnull("cap_days"), col("rule_id"))
    return (
        candidates.join(
            _build_turn_lookup(candidates, cutoff_ids, "last_id STRING"), "turn", "left"
        )
        .withColumn("is_taken", expr("(user_id <= last_id) IS NOT FALSE"))
        .withColumn(
            "is_repeat",
            array_contains(
                collect_set(cooldown_rule_id).over(prior_turns), col("rule_id")
            ),
        )
        .filter("NOT is_repeat")
        .withColumn(
            "sent_before", col("sent_today") + count_if(is_sent).over(prior_turns)
        )
        .filter(_is_under_daily_cap("sent_before", daily_cap))
        .selectExpr(
            "turn",
            "user_id",
            "context",
            "int(sent_before + 1) AS sends_today",
            "is_taken",
        )
    )


def _build_turn_lookup(
    rows: DataFrame, values: Mapping[int, object], column_ddl: str
) -> DataFrame:
    """Build a broadcast lookup of one value per turn for ``rows``. ``column_ddl`` is the value's name and type."""
    records = (
        {"turn": turn, column_ddl.split()[0]: value} for turn, value in values.items()
    )
    return broadcast(
        create_small_df(rows.sparkSession, records, f"turn INT, {column_ddl}")
    )


def _is_under_daily_cap(sent: str, daily_cap: int) -> Column:
    return col(sent) < daily_cap if daily_cap > 0 else lit(True)
