"""Resolve the recipients of mailing tasks and render one message per recipient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    to_json,
    when,
)

from reelwright.functions.common import evaluate_once
from reelwright.functions.json_text import (
    STRICT_JSON,
    as_string,
    json_fields,
    json_object,
)
from reelwright.functions.templates import (
    fill_template,
    parameter_values,
    split_template,
    text_value,
)
from reelwright.operators.keyed import get_latest_rows
from reelwright.operators.skew import skew_join, get_shuffle_partitions

LISTED, EVERYONE = "user_ids", "all_users"
# Maps each user placeholder available in templates to its account column.
USER_PLACEHOLDER_COLUMNS = {
    "user.id": "user_id",
    "user.login": "login",
    "user.email": "email",
    "user.first_name": "first_name",
    "user.last_name": "last_name",
}
# A task's recipients are rendered in shards, roughly one per this many characters of its id list.
LIST_CHARS_PER_SHARD = 100_000


def classify_audiences(tasks: DataFrame) -> DataFrame:
    """Add each task's ``audience_type`` (null if unsupported) and shard count (``shares``).

    Recipients are sharded so that a large mailing never becomes a single hot key.
    """
    audience_type = col("audience_type")
    max_shards = _max_shards(tasks)
    list_shards = least(
        max_shards, expr(f"int(1 + length(audience) DIV {LIST_CHARS_PER_SHARD})")
    )
    return tasks.withColumn(
        "audience_type", evaluate_once(json_fields(col("audience"), ["type"])["type"])
    ).withColumns(
        {
            "audience_type": when(audience_type.isin(LISTED, EVERYONE), audience_type),
            "shares": when(audience_type == EVERYONE, max_shards).otherwise(
                list_shards
            ),
        }
    )


def extract_listed_users(tasks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct lowercased user ids listed by each classified task, including ids with no account."""
    user_ids = from_json("audience", "values ARRAY<VARIANT>", STRICT_JSON)["values"]
    listed = _filter_by_audience_type(tasks, LISTED).select(
        "task_id", *extra_cols, explode(user_ids).alias("user_id")
    )
    return (
        listed.withColumn("user_id", lower(as_string(col("user_id"))))
        .dropna()
        .distinct()
    )


def resolve_task_recipients(tasks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the recipients of classified tasks with their shard, account (null if missing) and ``personal`` parameters."""
    users = accounts.select(*USER_PLACEHOLDER_COLUMNS.values())
    listed = extract_listed_users(tasks, "shares").select(
        "task_id", "user_id", _shard_id(col("shares"))
    )
    all_users_shards = _filter_by_audience_type(tasks, EVERYONE).select(
        "task_id", _explode_shards()
    )
    all_users = users.select("*", _shard_id(_max_shards(tasks))).join(
        all_users_shards, "share"
    )
    recipients = listed.join(users, "user_id", "left").unionByName(all_users)
    return recipients.join(
        _extract_personal_parameters(tasks), ["task_id", "user_id"], "left"
    )


def draft_rule_messages(
    dispatches: DataFrame, tasks: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Run ``draft_messages`` for rule dispatches, using each dispatch's context as its personal parameters."""
    num_shards = _max_shards(tasks)
    listed = dispatches.select(
        "task_id", "user_id", _shard_id(num_shards), col("context").alias("personal")
    )
    recipients = listed.join(
        accounts.select(*USER_PLACEHOLDER_COLUMNS.values()), "user_id", "left"
    )
    return draft_messages(
        recipients, tasks.withColumns({"shares": num_shards, "run_at": col("sent_at")})
    )


def render_messages(recipients: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join recipients to their tasks and add ``subject`` and ``body``, both null unless ``rendered``.

    Each distinct template is parsed once, and shared parameters are parsed once per task.
    """
    split_sql = f"transform(array(msg_template.subject, msg_template.body), text -> {split_template('text')})"
    templates = (
        tasks.select("msg_template")
        .distinct()
        .selectExpr("*", f"{split_sql} AS pieces")
    )
    task_shards = (
        skew_join(tasks, templates, "msg_template", "left")
        .withColumn("params", json_object(col("params")))
        .withColumn("shared_values", evaluate_once(expr(parameter_values("params"))))
        .select("*", "msg_template.body_format", _explode_shards())
        .drop("audience", "msg_template", "params", "shares")
    )
    user_values = ", ".join(
        f"'{name}', {text_value(column)}"
        for name, column in USER_PLACEHOLDER_COLUMNS.items()
    )
    recipient_maps = {
        "user_values": f"map({user_values})",
        "personal_values": parameter_values("try_parse_json(personal)"),
    }

    def resolve_placeholder(name: str) -> str:
        return f"coalesce(user_values[{name}], personal_values[{name}], shared_values[{name}])"

    render_sql = fill_template(
        "template", resolve_placeholder, escape="index = 1 AND body_format = 'html'"
    )
    # Rendering costs far more than shuffling, so repartition explicitly to keep small shards from being coalesced.
    return (
        recipients.repartition(
            get_shuffle_partitions(recipients.sparkSession), "task_id", "share"
        )
        .join(task_shards.hint("merge"), ["task_id", "share"])
        .selectExpr(
            "*", *[f"{map_sql} AS {name}" for name, map_sql in recipient_maps.items()]
        )
        .withColumn(
            "texts",
            evaluate_once(
                expr(f"transform(pieces, (template, index) -> {render_sql})")
            ),
        )
        .selectExpr("*", "texts[0] IS NOT NULL AND texts[1] IS NOT NULL AS rendered")
        .selectExpr(
            "*",
            "if(rendered, texts[0], NULL) AS subject",
            "if(rendered, texts[1], NULL) AS body",
        )
        .drop("texts", "pieces", "share", "shared_values", *recipient_maps)
    )


def draft_messages(recipients: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one draft per recipient, with a ``skip_reason`` if it cannot be sent. Tasks must have a ``run_at``."""
    return render_messages(recipients, tasks).selectExpr(
        "task_id",
        "run_at",
        "user_id",
        "channel",
        "if(channel = 'email', email, NULL) AS recipient_address",
        "subject",
        "body",
        "coalesce(body_format, 'text') AS body_format",
        """CASE WHEN login IS NULL THEN 'no_account'
                WHEN channel = 'email' AND coalesce(email, '') = '' THEN 'no_address'
                WHEN NOT rendered THEN 'render_failed' END AS skip_reason""",
    )


def build_audience_report(tasks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each task's requested users and how many of them are unknown, have no address or are reachable."""
    tasks = classify_audiences(tasks)
    users = accounts.selectExpr("user_id", "coalesce(email, '') = '' AS lacks_address")
    counts = expr(
        "struct(count(*) AS asked, count(lacks_address) AS known, count_if(lacks_address) AS lacking)"
    )
    listed_counts = (
        extract_listed_users(tasks)
        .join(users, "user_id", "left")
        .groupBy("task_id")
        .agg(counts.alias("tally"))
    )
    zero_counts = expr("named_struct('asked', 0L, 'known', 0L, 'lacking', 0L)")
    total_counts = users.agg(counts).scalar()
    audience_type = col("audience_type")
    return (
        tasks.join(listed_counts, "task_id", "left")
        .withColumn(
            "tally",
            when(audience_type == EVERYONE, total_counts).when(
                audience_type == LISTED, coalesce("tally", zero_counts)
            ),
        )
        .selectExpr(
            "task_id",
            "msg_template.code AS template_code",
            "tally IS NOT NULL AS supported",
            "tally.asked AS requested_users",
            "tally.asked - tally.known AS missing_users",
            "tally.lacking * int(channel = 'email') AS without_address",
        )
        .selectExpr(
            "*", "requested_users - missing_users - without_address AS reachable_users"
        )
    )


def _filter_by_audience_type(tasks: DataFrame, audience_type: str) -> DataFrame:
    return tasks.filter(col("audience_type") == audience_type)


def _max_shards(df: DataFrame) -> Column:
    """Return the shard limit: several per shuffle partition, so that hash partitioning stays balanced."""
    return lit(4 * get_shuffle_partitions(df.sparkSession))


def _shard_id(num_shards: Column) -> Column:
    return pmod(F.hash("user_id"), num_shards).alias("share")


def _explode_shards() -> Column:
    return expr("explode(sequence(0, shares - 1)) AS share")


def _extract_personal_parameters(tasks: DataFrame) -> DataFrame:
    params_by_user = from_json(
        "audience", "params_by_user MAP<STRING, VARIANT>", STRICT_JSON
    )["params_by_user"]
    entries = tasks.select(
        "task_id", posexplode(params_by_user).alias("position", "user_id", "personal")
    )
    serialized = entries.withColumn("personal", to_json("personal"))
    return get_latest_rows(serialized, ["task_id", "user_id"], ["position"]).drop(
        "position"
    )
