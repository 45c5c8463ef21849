"""Updating a few events in every daily partition must not rewrite the whole event table."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reelwright.operators import marts
from reelwright.operators.skew import MAX_BROADCAST_BYTES_SETTING
from reelwright.plans import events
from reelwright.plans.viewing_marts import FILM_HOUR_BYTES, HOURS
from reelwright.plans.warehouse import marts_incremental_refresh
from reelwright.session import create_small_df
from reelwright.sources.changes import TableChanges
from reelwright.sources.kept_tables import current_table, kept_table
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import build_purge_writes
from reelwright.sources.store import ADDRESS_BYTES, Store, get_superseded_table_name
from reelwright.streaming.topic_load import load_topics
from tests.builders import ago, record
from tests.comparison import values
from tests.plans import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("few_tasks")


@pytest.fixture
def revised(deliver) -> str:
    """Create a source with 20 events on each of two days, plus records that update one per day and insert one."""
    records = [
        record("views", offset, request_id=request_id)
        for offset, request_id in enumerate(["r0", "r1", "new"])
    ]
    existing_events = [
        {"server_time": ago(days=1 + n % 2), "user_id": f"viewer {n}"}
        for n in range(40)
    ]
    return deliver(user_events=existing_events, topic_records=records)


def test_small_upsert_does_not_rewrite_partitions(spark, revised, target_dir):
    store = Store(spark, target_dir)
    table = kept_table(store, revised, "user_events")
    folders_before = store.folders(table.name)
    events.event_topic_load(spark, revised, target_dir)
    store.reopen()
    assert set(folders_before) < set(store.folders(table.name))
    assert values(table.read(), "request_id") == sorted(
        ["new", *(f"r{n}" for n in range(40))]
    )
    changes_df = TableChanges(store, table.name, folders_before).signed()
    assert values(changes_df, "request_id", "sign") == [
        ("new", 1),
        ("r0", -1),
        ("r0", 1),
        ("r1", -1),
        ("r1", 1),
    ]

    purged_users_df = create_small_df(
        spark, [{"user_id": "viewer 0"}], "user_id STRING"
    )
    store.commit(*build_purge_writes(store, store.tables(), purged_users_df))
    assert values(store.read(get_superseded_table_name(table.name)), "user_id") == [
        "viewer 1"
    ]
    assert table.read().count() == 41


def test_reads_stay_consistent_across_deferred_rewrites_and_compaction(
    spark, target_dir, settings, monkeypatch
):
    monkeypatch.setattr("reelwright.sources.store.MAX_APPENDS", 2)
    settings({MAX_BROADCAST_BYTES_SETTING: str(8 * ADDRESS_BYTES)})
    rng = random.Random(0)
    store = Store(spark, target_dir)
    table = KeyedTable(
        store, "a", ["key"], ["value"], "day", indexed=True, defers_rewrites=True
    )
    batches = [
        dict.fromkeys([None, *range(90)], 1),
        {None: 2, 0: 2, 1: 0},
        {0: 3, 2: 3, 100: 3},
    ]
    latest_by_key, snapshots = {}, []
    for batch in [*batches, dict.fromkeys(range(12), 2)]:
        rows = [
            {"key": key, "value": value, "day": rng.randrange(3)}
            for key, value in batch.items()
        ]
        store.commit(
            table.upsert(create_small_df(spark, rows, "key INT, value INT, day INT"))
        )
        latest_by_key |= {
            key: max(value, latest_by_key.get(key, 0)) for key, value in batch.items()
        }
        current_rows = Counter(latest_by_key.items())
        assert (
            Counter(map(tuple, table.read().select("key", "value").collect()))
            == current_rows
        )
        for position, previous_rows in snapshots[-2:]:
            changes = (
                TableChanges(store, "a", position)
                .signed()
                .select("key", "value", "sign")
                .collect()
            )
            added, removed = (
                Counter(row[:2] for row in changes if row.sign == sign)
                for sign in (1, -1)
            )
            assert (
                removed <= previous_rows
                and previous_rows - removed + added == current_rows
            )
        snapshots.append((store.position("a"), current_rows))
    assert 0 < store.read(get_superseded_table_name("a")).count() <= 8


def test_hourly_mart_aggregates_signed_changes_without_request_ids(spark):
    changes = [
        ("f", "stays", 1),
        ("f", "stays", 1),
        ("f", "moves", 1),
        ("f", "moves", -1),
        ("g", "moves", 1),
    ]
    changes += [("gone", "moves", 1), ("gone", "moves", -1), (None, None, 1)]
    rows = [
        {"film_id": film_id, "user_id": user_id, "sign": sign}
        for film_id, user_id, sign in changes
    ]
    views_df = create_small_df(
        spark, rows, "film_id STRING, user_id STRING, sign INT, client_time TIMESTAMP"
    )
    hourly_df = marts.film_watch_hourly(
        views_df.selectExpr("*", "'view' AS event_type"), "sign"
    )
    assert values(hourly_df, "film_id", "views", "unique_viewers") == [
        (None, 1, 0),
        ("f", 2, 1),
        ("g", 1, 1),
    ]


@pytest.mark.parametrize("room", [3, 1000])
def test_hourly_mart_incremental_refresh_matches_full_recompute(
    spark, deliver, target_dir, settings, room
):
    settings({MAX_BROADCAST_BYTES_SETTING: str(room * FILM_HOUR_BYTES)})
    existing_events = [
        {"client_time": ago(days=1 + n % 2), "film_id": [None, "f", "g"][n % 3]}
        for n in range(9)
    ]
    records = [
        record("views", offset, request_id=key)
        for offset, key in enumerate(["r0", "r5", "a", "b"])
    ]
    marts_incremental_refresh(
        spark, deliver(user_events=existing_events, topic_records=records), target_dir
    )
    store = Store(spark, target_dir)
    columns = ("bucket_hour", "film_id", "views", "unique_viewers")
    assert values(store.read(HOURS), *columns) == values(
        marts.film_watch_hourly(store.read("user_events")), *columns
    )


def test_load_broadcasts_key_hashes_instead_of_keys(
    spark, revised, target_dir, monkeypatch
):
    kept_table(Store(spark, target_dir), revised, "user_events")
    broadcast_columns = set()
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.update(df.columns) or original_broadcast(df),
    )
    assert values(
        load_topics(Store(spark, target_dir), revised, {"views": 0}), "stored_events"
    ) == [3]
    assert "key_hash" in broadcast_columns and "request_id" not in broadcast_columns


def test_upsert_does_not_shuffle_unchanged_events(spark, revised, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1b",
            MAX_BROADCAST_BYTES_SETTING: str(2 * ADDRESS_BYTES),
        }
    )
    merged_df = events.event_table_upsert(spark, revised)
    assert Counter(values(merged_df, "outcome")) == {
        "kept": 38,
        "replaced": 2,
        "inserted": 1,
    }
    assert count_shuffled_rows(merged_df) <= 6


def test_source_merges_with_previous_load_without_shuffle(
    spark, revised, deliver, target_dir, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1b",
            MAX_BROADCAST_BYTES_SETTING: "200",
        }
    )
    deliver(
        topic_records=[
            record("views", 10 + n, request_id=f"new {n}") for n in range(10)
        ]
    )
    events.event_topic_load(spark, revised, target_dir)
    merged_df = current_table(Store(spark, target_dir), revised, "user_events")
    assert merged_df.count() == 51
    assert count_shuffled_rows(merged_df) == 0
