"""Jobs that load, validate and publish user events."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import attribution, dimensions, events, logs, marts
from reelwright.operators.events import EVENT_COLUMNS, EVENT_KEY
from reelwright.operators.keyed import union_all
from reelwright.operators.skew import materialize_with_size
from reelwright.plans.campaign_marts import CONVERSION, EVENTS, HISTORY
from reelwright.plans.rule_admin import dispatch_retention
from reelwright.plans.warehouse import Warehouse, rebuild
from reelwright.session import (
    map_in_parallel,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from reelwright.sources.event_tables import (
    build_event_writes,
    parse_and_deduplicate_records,
    read_topic_events,
)
from reelwright.sources.kept_tables import (
    current_table,
    read_current_tables,
    kept_table,
    open_stored_table,
)
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import Store, replace
from reelwright.sources.tables import read_table_for_parsing, read_table
from reelwright.sources.topics import read_topic_files, write_kafka, write_topic_files


def event_topic_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the four event topics into the event table, keeping the latest record per key, and return those events."""
    store = Store(spark, target_dir)
    incoming, rejected = parse_and_deduplicate_records(
        read_table_for_parsing(spark, source_dir, "topic_records")
    )
    store.commit(*build_event_writes(store, incoming, rejected, col("appended_at")))
    return read_topic_events(store)


def event_table_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert pending topic records into the event table and label each event as inserted, replaced or kept."""
    store = Store(spark, target_dir)
    _, incoming, rejected = _load_stored_and_pending_events(store, source_dir)
    table = open_stored_table(store, EVENTS)
    incoming_keys = materialize_with_size(incoming.select(*EVENT_KEY))
    existing_keys = table.lookup(incoming_keys).selectExpr(
        *EVENT_KEY, "'replaced' AS outcome"
    )
    store.commit(*build_event_writes(store, incoming, rejected, lit(as_of)))
    outcomes = materialize_with_size(
        incoming_keys.rows.join(existing_keys, EVENT_KEY, "left").fillna(
            {"outcome": "inserted"}
        )
    )
    # Rows unchanged from the source table are always 'kept', so these historical rows can skip the join.
    stored = table.read()
    was_loaded = col("appended_at").isNotNull() | col("ingestion_time").eqNullSafe(
        as_of
    )
    result = union_all(
        [
            stored.filter(was_loaded).join(outcomes.join_side, EVENT_KEY, "left"),
            stored.filter(~was_loaded),
        ]
    )
    return result.selectExpr(
        *EVENT_COLUMNS, "ingestion_time", "coalesce(outcome, 'kept') AS outcome"
    )


def event_validation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate raw records, split them into valid and quarantine tables, and return the rejection reasons."""
    store = Store(spark, target_dir)
    validated = materialize(
        events.validate_records(
            exclude_purged_users(store, read_table(spark, source_dir, "topic_records"))
        )
    )
    store.commit(
        replace("valid_records", events.valid_records(validated)),
        replace("invalid_records", events.invalid_records(validated)),
    )
    return store.read("invalid_records").drop("record_value")


def event_load_error_budget(
    spark: SparkSession,
    source_dir: str,
    batch_size: int = 200_000,
    max_errors: int = 1000,
) -> DataFrame:
    """Count rejected records per topic and load batch, and show where a load would pause."""
    return events.compute_error_budget(
        read_table_for_parsing(spark, source_dir, "topic_records"),
        batch_size,
        max_errors,
    )


def event_topic_publish(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topics_dir: str | None = None,
    servers: str | None = None,
) -> DataFrame:
    """Write the stored events as keyed JSON records, ordered per user, to the new directory ``topics_dir``.

    If ``servers`` is set, the records are then also published to that Kafka cluster.
    """
    topics_dir = topics_dir or new_scratch_path(spark, "topics")
    sequenced = events.sequence_events(
        current_table(Store(spark, target_dir), source_dir, "user_events")
    )
    records = sequenced.select(
        "topic",
        "request_id",
        col("user_id").alias("record_key"),
        "sequence_no",
        events.serialize_event(sequenced).alias("record_value"),
    )
    write_topic_files(records, topics_dir)
    published = read_topic_files(spark, topics_dir)
    if servers:
        write_kafka(published, servers)
    return published


def email_click_capture(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Convert hits on message links to recommendation records, deduplicating repeated hits on a link."""
    store = Store(spark, target_dir)
    hits = materialize(
        exclude_purged_users(
            store,
            logs.extract_unique_link_hits(
                read_table(spark, source_dir, "container_logs")
            ),
        )
    )
    clicks = logs.link_clicks(hits)
    click_events = logs.click_events(clicks)
    records = click_events.select(
        lit("recommendations").alias("topic"),
        col("user_id").alias("record_key"),
        events.serialize_event(click_events).alias("record_value"),
    )
    store.commit(
        replace("link_click_records", records),
        replace("rejected_link_hits", hits.filter("rejection IS NOT NULL")),
    )
    return clicks


def closed_loop_conversion(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert pending events and link clicks into the event table, and compare conversion before and after."""
    store = Store(spark, target_dir)
    read_current = partial(current_table, store, source_dir)
    (events_before, incoming, rejected), clicks = run_concurrently(
        spark,
        lambda: _load_stored_and_pending_events(store, source_dir),
        lambda: materialize_with_size(
            logs.click_events(
                logs.link_clicks(
                    logs.extract_unique_link_hits(read_current("container_logs"))
                )
            )
        ),
    )
    unmatched_events = incoming.join(clicks.join_side, EVENT_KEY, "left_anti")
    updates = union_all(
        [unmatched_events, clicks.rows.withColumn("appended_at", lit(as_of))]
    )
    store.commit(*build_event_writes(store, updates, rejected, lit(as_of)))
    rebuild(store, ["mart_rule_conversion"], read_current, as_of)
    dispatches = dimensions.dispatch_log(
        read_current("dispatch_history"), read_current("alert_rules")
    )
    conversion_before = marts.rule_conversion(dispatches, events_before).selectExpr(
        "rule_code", "clicked_users AS clicked_before"
    )
    conversion_after = store.read("mart_rule_conversion")
    return conversion_after.join(conversion_before, "rule_code").selectExpr(
        "rule_code",
        "sent_users",
        "clicked_before",
        "clicked_users AS clicked_after",
        "click_pct",
    )


def conversion_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = 90,
) -> DataFrame:
    """Snapshot the conversion mart initially, after loading pending records, and after expiring old dispatches.

    The later refreshes are incremental: they recompute only users whose clicks or dispatches have changed.
    """
    store = Store(spark, target_dir)
    warehouse = Warehouse(store, source_dir, as_of)

    def refresh_mart(refresh_no: int) -> DataFrame:
        warehouse.refresh([CONVERSION])
        return warehouse.read(CONVERSION).select(
            lit(refresh_no).alias("refresh_no"), "*"
        )

    map_in_parallel(spark, partial(kept_table, store, source_dir), [HISTORY, EVENTS])
    records = read_table_for_parsing(spark, source_dir, "topic_records")
    initial_snapshot, (incoming, rejected) = run_concurrently(
        spark, lambda: refresh_mart(1), lambda: parse_and_deduplicate_records(records)
    )
    store.commit(*build_event_writes(store, incoming, rejected, lit(as_of)))
    post_load_snapshot = refresh_mart(2)
    dispatch_retention(spark, source_dir, store.folder.root, as_of, retention_days)
    store.reopen()
    return union_all([initial_snapshot, post_load_snapshot, refresh_mart(3)])


def click_attribution(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Attribute each recommendation click to the preceding dispatch and measure the time to click."""
    store = Store(spark, target_dir)
    user_events, history, rules = read_current_tables(
        store, source_dir, "user_events", "dispatch_history", "alert_rules"
    )
    return attribution.attribute_clicks(
        user_events, dimensions.dispatch_log(history, rules)
    )


def _load_stored_and_pending_events(
    store: Store, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the event table (synced with the source), the pending topic events and the rejected records."""
    records = read_table_for_parsing(store.spark, source_dir, "topic_records")
    table, (incoming, rejected) = run_concurrently(
        store.spark,
        lambda: kept_table(store, source_dir, "user_events"),
        lambda: parse_and_deduplicate_records(records),
    )
    return table.read(), incoming, rejected
