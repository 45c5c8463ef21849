"""Incrementally maintained streaming marts. None uses a watermark, so late rows are never dropped."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_union_agg, struct

from reelwright.operators import dimensions, events, marts
from reelwright.operators.attribution import RECIPIENT_KEY
from reelwright.operators.events import ARRIVAL_ORDER
from reelwright.operators.keyed import semi_join, union_all
from reelwright.operators.skew import materialize_with_size
from reelwright.sources.kept_tables import current_table
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import Store, Write, collect_partition_values, replace
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.sink import (
    StoreSink,
    process_available_data,
    get_last_batch_id,
    filter_unseen_keys,
)

FILM_HOUR_KEY = ["bucket_hour", "film_id"]
VIEW_DAY_EXPR = "to_date(bucket_hour)"
FUNNEL_TABLE = "rule_funnel"
# Per-user deltas to a rule's metrics, derived from the user's batch counts and running totals of sends and clicks.
FUNNEL_DELTA_EXPRS = {
    "sent_users": "int(all_sends > 0) - int(all_sends > sends)",
    "clicked_users": "int(all_sends > 0 AND all_clicks > 0) - int(all_sends > sends AND all_clicks > clicks)",
}


def film_hours(store: Store) -> KeyedTable:
    """Return the streaming mart of view and viewer counts per film and hour."""
    return KeyedTable(
        store, "film_watch_hourly", FILM_HOUR_KEY, partition_by=VIEW_DAY_EXPR
    )


def hourly_viewers(store: Store) -> KeyedTable:
    """Return the streaming mart of view counts and HLL viewer sketches per hour."""
    return KeyedTable(
        store,
        "hourly_viewers",
        ["bucket_hour"],
        partition_by="trunc(bucket_hour, 'month')",
    )


def track_film_hours(records: DataFrame, store: Store) -> StoreSink:
    """Build a sink that maintains exact counts in the hourly film mart from raw view records.

    Each batch recomputes only the groups that receive a view or lose an updated one. Views are
    partitioned by day to prune group reads, and indexed by key to look up an updated view's previous version.
    """
    views = KeyedTable(
        store, "hourly_views", ["request_id"], partition_by=VIEW_DAY_EXPR, indexed=True
    )
    mart = film_hours(store)
    arrival = struct(*ARRIVAL_ORDER).alias("arrival")

    def build_writes(batch: DataFrame) -> list[Write]:
        latest_views = events.get_latest_events(
            events.parse_records(batch.filter("topic = 'views'"))
        )
        latest_views = latest_views.select(
            "request_id", "user_id", marts.bucket_hour(), "film_id", arrival
        )
        incoming = materialize_with_size(
            exclude_purged_users(store, latest_views), views.keys
        )
        if not mart.exists():
            return [
                views.overwrite(incoming.rows),
                mart.overwrite(
                    marts.count_views_and_viewers(incoming.rows, "bucket_hour")
                ),
            ]
        existing = views.lookup(incoming).select(
            "request_id", struct("arrival", *FILM_HOUR_KEY).alias("old")
        )
        changed = materialize_with_size(
            incoming.rows.join(existing, "request_id", "left").filter(
                "old IS NULL OR arrival > old.arrival"
            )
        )
        if changed.is_empty:
            return []
        upserts = changed.rows.drop("old")
        superseded = changed.rows.filter("old IS NOT NULL").select("old.*")
        affected_groups = materialize_with_size(
            union_all([upserts, superseded]).select(*FILM_HOUR_KEY).distinct()
        )
        days = collect_partition_values(affected_groups.rows, VIEW_DAY_EXPR)
        group_views = semi_join(
            views.read(days), affected_groups.join_side, FILM_HOUR_KEY
        )
        unchanged = group_views.join(changed.join_side, "request_id", "left_anti")
        updated_counts = marts.count_views_and_viewers(
            unchanged.unionByName(upserts), "bucket_hour"
        )
        return [
            views.upsert(upserts, changed, days),
            mart.upsert(updated_counts, affected_groups, days),
        ]

    return StoreSink(records, store, "film_hours", build_writes)


def track_conversion(
    history: DataFrame, user_events: DataFrame, store: Store, rules: DataFrame
) -> StoreSink:
    """Build a sink that maintains an exact funnel per rule from dispatch and event streams, in any arrival order."""
    sends = dimensions.dispatch_log(history, rules).selectExpr(
        *RECIPIENT_KEY, "1L AS sends", "0L AS clicks"
    )
    clicks = marts.filter_recommendation_clicks(user_events).selectExpr(
        *RECIPIENT_KEY, "0L AS sends", "1L AS clicks"
    )
    return build_funnel_sink(
        sends.union(clicks.dropna()), store, FUNNEL_TABLE, FUNNEL_DELTA_EXPRS
    )


def build_funnel_sink(
    changes: DataFrame, store: Store, table: str, delta_exprs: Mapping[str, str]
) -> StoreSink:
    """Build a sink that accumulates per-rule metrics from a stream of ``sends`` and ``clicks`` per rule and user.

    Running totals live in Spark's state store, so a batch touches only its own users. Combining the updated
    totals with the batch's rows gives the previous totals, from which ``delta_exprs`` compute the funnel's change.
    """
    key_columns = changes.drop("sends", "clicks").columns
    totals = changes.groupBy(*key_columns).agg(
        F.sum("sends").alias("all_sends"), F.sum("clicks").alias("all_clicks")
    )

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in df.drop(*keys).columns]
        )

    def sum_by_rule(df: DataFrame) -> DataFrame:
        return sum_by(df, "rule_code").filter(
            " OR ".join(f"{name} != 0" for name in delta_exprs)
        )

    def build_writes(batch: DataFrame) -> list[Write]:
        user_deltas = sum_by(batch, *key_columns).selectExpr(
            "rule_code", *[f"{expr} AS {name}" for name, expr in delta_exprs.items()]
        )
        rule_deltas = materialize_with_size(sum_by_rule(user_deltas))
        if get_last_batch_id(store, table) < 0:
            return [replace(table, rule_deltas.rows)]
        return (
            []
            if rule_deltas.is_empty
            else [
                replace(
                    table, sum_by_rule(store.read(table).unionByName(rule_deltas.rows))
                )
            ]
        )

    return StoreSink(union_all([totals, changes]), store, table, build_writes, "update")


def track_hourly_viewers(user_events: DataFrame, store: Store) -> StoreSink:
    """Build a sink that merges each batch into a view count and a compact HLL sketch of viewers per hour."""
    table = hourly_viewers(store)

    def build_writes(batch: DataFrame) -> list[Write]:
        views = events.get_last_ingested_events(
            marts.views(batch), "user_id", "client_time"
        )
        views = views.select("request_id", "user_id", marts.bucket_hour())
        views, seen_keys_write = filter_unseen_keys(
            store, "counted_views", views, "request_id", "bucket_hour"
        )
        aggregates = count("*").alias("views"), marts.viewer_sketch().alias("viewers")
        deltas = materialize_with_size(
            views.groupBy("bucket_hour").agg(*aggregates), table.keys
        )
        partials = (
            deltas.rows.unionByName(table.lookup(deltas))
            if table.exists()
            else deltas.rows
        )
        merged = (
            partials.groupBy("bucket_hour")
            .agg(F.sum("views"), hll_union_agg("viewers"))
            .toDF(*partials.columns)
        )
        return [table.upsert_in_place(merged, deltas), seen_keys_write]

    return StoreSink(user_events, store, "hourly_viewers", build_writes)


def stream_film_watch_hourly(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the view records into the hourly film mart, and return the mart."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["topic_records"], track_film_hours, batch_bytes
    )
    return film_hours(store).read()


def stream_rule_conversion(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    static_dir: str | None = None,
) -> DataFrame:
    """Stream dispatches and events into the sent-to-clicked funnel, and return the funnel.

    Alert rules are read from ``static_dir``, which defaults to ``source_dir``.
    """
    store = Store(spark, target_dir)
    rules = current_table(store, static_dir or source_dir, "alert_rules")
    sink_factory = partial(track_conversion, rules=rules)
    process_available_data(
        store,
        source_dir,
        ["dispatch_history", "user_events"],
        sink_factory,
        batch_bytes,
    )
    return store.read(FUNNEL_TABLE)


def stream_hourly_viewers_approx(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream events into hourly view counts and approximate distinct viewers, and return the latest values."""
    store = Store(spark, target_dir)
    process_available_data(
        store, source_dir, ["user_events"], track_hourly_viewers, batch_bytes
    )
    return (
        hourly_viewers(store)
        .read()
        .selectExpr(
            "bucket_hour", "views", "hll_sketch_estimate(viewers) AS approx_viewers"
        )
    )


def _max_flags_per_recipient(df: DataFrame) -> DataFrame:
    return df.groupBy(*RECIPIENT_KEY).agg(
        *[F.max(name).alias(name) for name in df.columns if name not in RECIPIENT_KEY]
    )
