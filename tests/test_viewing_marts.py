import random
import time
from datetime import datetime, timedelta

import pytest

from reelwright.jobs import build_result_sql
from reelwright.plans.events import event_table_upsert
from reelwright.plans.viewing_marts import HOURS, JOURNAL, MART_KEYS, SEGMENTS, WEEKENDS
from reelwright.plans.warehouse import (
    Warehouse,
    mart_user_activity,
    marts_incremental_refresh,
)
from reelwright.sources.files import Folder
from reelwright.sources.store import Store
from reelwright.streaming.timers import start_mart_refresh
from tests.builders import NOW, ago, genre, record
from tests.comparison import assert_same_rows, connect, collect_dicts, values

pytestmark = pytest.mark.usefixtures("few_tasks")


def rebuilt(connection, name: str, as_of: datetime) -> list[dict]:
    """Return a mart's rows, fully recomputed from its reference SQL at ``as_of``."""
    sql = build_result_sql(name).replace(
        f"{NOW:%Y-%m-%d %H:%M}", f"{as_of:%Y-%m-%d %H:%M}"
    )
    return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_full_rebuild(
    spark, source: str, target_dir: str, as_of: datetime
) -> None:
    warehouse = Warehouse(Store(spark, target_dir), source, as_of)
    warehouse.refresh(MART_KEYS)
    with connect(source) as connection:
        connection.register("user_events", warehouse.read("user_events").toArrow())
        for name in MART_KEYS:
            assert_same_rows(
                collect_dicts(warehouse.read(name)), rebuilt(connection, name, as_of)
            )


def test_reported_changes_match_diff_between_full_rebuilds(spark, source_dir):
    def get_rows_by_key(as_of: datetime) -> dict[tuple, dict]:
        marts = {name: rebuilt(connection, name, as_of) for name in MART_KEYS}
        return {
            (name, *map(row.get, MART_KEYS[name])): row
            for name, rows in marts.items()
            for row in rows
        }

    with connect(source_dir) as connection:
        before = get_rows_by_key(NOW)
        connection.execute(
            f"CREATE TABLE merged AS {build_result_sql('event_table_upsert')}"
        )
        connection.execute("CREATE OR REPLACE VIEW user_events AS FROM merged")
        after = get_rows_by_key(ago(hours=-1))
    changes_df = marts_incremental_refresh(spark, source_dir)
    expected = []
    for key, row in (before | after).items():
        if before.get(key) != after.get(key):
            change_type = (
                "inserted"
                if key not in before
                else "updated" if key in after else "deleted"
            )
            expected.append(
                dict.fromkeys(changes_df.columns)
                | row
                | {"mart": key[0], "change": change_type}
            )
    assert_same_rows(collect_dicts(changes_df), expected)


def test_incremental_refresh_matches_full_rebuild_after_event_dimension_and_time_changes(
    spark, make_source, target_dir
):
    rng = random.Random(0)
    times = [
        ago(days=days, hours=hours)
        for days in (0, 1, 6, 30, 33, 61)
        for hours in (-1, 0, 1)
    ]
    times += [ago(days=30_000), ago(days=-2000)]

    def upsert_random_views(first_offset: int) -> None:
        views = [
            record(
                offset_no=first_offset + i,
                request_id=f"r{rng.randrange(60)}",
                user_id=rng.choice(["u0", f"u{rng.randrange(12)}"]),
                film_id=rng.choice(["f0", "f1", "f2", None]),
                timestamp=rng.choice(times).isoformat(),
                server_timestamp=ago(days=rng.randrange(2)).isoformat(),
            )
            for i in range(50)
        ]
        event_table_upsert(spark, make_source(topic_records=views), target_dir)

    links = [genre("f0", name) for name in "abc"] + [
        genre("f1", "d"),
        genre("f1", "e", target_name="d"),
    ]
    source = make_source(films=[{}] * 3, film_links=links, accounts=[{}] * 10)
    upsert_random_views(0)
    assert_matches_full_rebuild(spark, source, target_dir, NOW)
    upsert_random_views(100)
    assert_matches_full_rebuild(spark, source, target_dir, ago(hours=-1))
    upsert_random_views(200)
    make_source(film_links=[*links[1:], genre("f2", "z")], accounts=[{"age": 30}] * 11)
    assert_matches_full_rebuild(spark, source, target_dir, ago(days=3))
    assert_matches_full_rebuild(spark, source, target_dir, ago(days=-29))
    mart_user_activity(spark, source, target_dir)
    assert_matches_full_rebuild(spark, source, target_dir, ago(days=-24))


def test_late_view_recomputes_only_affected_partitions(
    spark, make_source, target_dir, opened, monkeypatch
):
    history = [
        {"client_time": ago(days=n, minutes=-1), "server_time": ago(days=n)}
        for n in (1, 2, 6, 13, 20, 30)
    ]
    source = make_source(user_events=history, accounts=[{}])
    event_table_upsert(spark, source, target_dir)
    baseline_store = Store(spark, target_dir)
    Warehouse(baseline_store, source, NOW).refresh(MART_KEYS)
    event_table_upsert(
        spark,
        make_source(topic_records=[record(timestamp=ago(days=13).isoformat())]),
        target_dir,
    )

    refresh_time = NOW + timedelta(minutes=5)
    Warehouse(Store(spark, target_dir), source, refresh_time).refresh(["dim_films"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_text", lambda *_: 1 / 0)
        Warehouse(Store(spark, target_dir), source, refresh_time).refresh(MART_KEYS)
    store = Store(spark, target_dir)
    assert all(
        store.folders(name) == baseline_store.folders(name) for name in MART_KEYS
    )

    opened.clear()
    Warehouse(store, source, refresh_time).refresh(MART_KEYS)
    assert opened["user_events"] == {"2025-03-14"}
    assert opened[JOURNAL] == {"2025-03-01", "2025-03-13", "2025-02-12"}
    for name, day in {
        HOURS: "2025-03-01",
        WEEKENDS: "2025-03-01",
        SEGMENTS: "2025-03-13",
    }.items():
        assert {
            folder[-10:]
            for folder in set(store.folders(name)) ^ set(baseline_store.folders(name))
        } == {day}
    assert_matches_full_rebuild(spark, source, target_dir, refresh_time)
    assert Store(spark, target_dir).version == store.version


def test_scheduled_refresh_picks_up_new_loads(spark, make_source, target_dir):
    store = Store(spark, target_dir)
    source = make_source(user_events=[{}], topic_records=[record()])

    def wait_for_views(expected_views: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            store.has(HOURS) and values(store.read(HOURS), "views") == [expected_views]
        ):
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline
            store.reopen()

    query = start_mart_refresh(store, source, lambda: NOW, every_seconds=1)
    try:
        wait_for_views(1)
        event_table_upsert(spark, source, target_dir)
        wait_for_views(2)
    finally:
        query.stop()
