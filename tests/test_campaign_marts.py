"""Test that incremental refreshes of the dispatch log, conversion mart and date dimension match a full rebuild."""

import pytest

from reelwright.jobs import build_result_sql
from reelwright.plans.accounts import demo_account_purge
from reelwright.plans.campaign_marts import CONTACTS, CONVERSION, EVENTS, HISTORY, LOG
from reelwright.plans.rule_admin import dispatch_retention
from reelwright.plans.warehouse import Warehouse, dispatch_log, mart_rule_conversion
from reelwright.sources.files import Folder
from reelwright.sources.kept_tables import kept_table
from reelwright.sources.store import Store
from tests.builders import NOW, ago
from tests.comparison import assert_same_rows, connect, collect_dicts, values

pytestmark = pytest.mark.usefixtures("few_tasks")


def click(user_id: str, rule_code: str | None = "rule0", **overrides) -> dict:
    return {
        "event_type": "recommendation",
        "action": "clicked",
        "user_id": user_id,
        "rule_code": rule_code,
    } | overrides


def make_warehouse(store: Store, source: str) -> Warehouse:
    for table_name in (HISTORY, EVENTS):
        kept_table(store, source, table_name)
    return Warehouse(store, source, NOW)


def refresh_and_verify_mart(store: Store, source: str) -> list[tuple]:
    """Refresh the mart, assert that it and the log match their reference SQL on the current tables, and return its counts."""
    warehouse = make_warehouse(store, source)
    warehouse.refresh([CONVERSION])
    with connect(source) as connection:
        for table_name in (HISTORY, EVENTS):
            connection.register(table_name, warehouse.read(table_name).toArrow())
        for table_name in (LOG, CONVERSION):
            expected = (
                connection.sql(build_result_sql(table_name))
                .to_arrow_table()
                .to_pylist()
            )
            assert_same_rows(collect_dicts(warehouse.read(table_name)), expected)
    return values(
        warehouse.read(CONVERSION), "rule_code", "sent_users", "clicked_users"
    )


def test_refresh_retracts_updated_clicks_and_expired_dispatches(
    spark, make_source, target_dir
):
    expired_sent_at = ago(days=110)
    dispatches = [
        {"sent_at": expired_sent_at},
        {},
        {"user_id": "u1"},
        {"rule_id": "id1", "sent_at": expired_sent_at},
    ]
    clicks = [click("u0"), click("u0"), click("u1"), click("u2"), click("u0", None)]
    source = make_source(
        alert_rules=[{}, {}], dispatch_history=dispatches, user_events=clicks
    )
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 2, 2),
        ("rule1", 1, 0),
    ]
    updated_clicks = [
        click("u0"),
        click("u0", "rule1"),
        click("u1", action="dismissed"),
    ]
    make_source(
        user_events=updated_clicks, dispatch_history=[*dispatches, {"user_id": "u2"}]
    )
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 3, 2),
        ("rule1", 1, 1),
    ]
    dispatch_retention(spark, source, target_dir)
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 3, 2)
    ]


def test_rule_code_changes_propagate_to_dispatches(spark, make_source, target_dir):
    dispatches = [{"rule_id": f"id{i}", "sent_at": ago(weeks=i)} for i in range(4)]
    source = make_source(
        alert_rules=[{}] * 3,
        dispatch_history=dispatches,
        user_events=[click("u0", "renamed")],
    )
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 1, 0),
        ("rule1", 1, 0),
        ("rule2", 1, 0),
    ]
    unchanged_dirs = Store(spark, target_dir).folders(LOG, {"2025-03-10"})
    new_dispatches = [{"user_id": "u1"}, dispatches[1] | {"user_id": "u1"}]
    make_source(
        alert_rules=[{}, {"rule_code": "renamed"}, {"rule_id": "id3"}],
        dispatch_history=dispatches + new_dispatches,
    )
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("renamed", 2, 1),
        ("rule0", 2, 0),
        ("rule2", 1, 0),
    ]
    assert unchanged_dirs and set(unchanged_dirs) < set(
        Store(spark, target_dir).folders(LOG)
    )


def test_incremental_refresh_reads_only_affected_partitions_and_recovers_from_crash(
    spark, deliver, target_dir, opened, monkeypatch
):
    dispatches = [{"user_id": f"u{i}", "sent_at": ago(weeks=i)} for i in range(1, 9)]
    views = [{"server_time": ago(days=i)} for i in range(1, 9)]
    source = deliver(alert_rules=[{}], dispatch_history=dispatches, user_events=views)
    make_warehouse(Store(spark, target_dir), source).refresh([CONVERSION])
    deliver(dispatch_history=[{}], user_events=[click("u2")])
    warehouse = make_warehouse(Store(spark, target_dir), source)
    existing_dirs = set(warehouse.store.folders(LOG))

    opened.clear()
    warehouse.refresh([LOG])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_text", lambda *_: 1 / 0)
        warehouse.refresh([CONVERSION])
    warehouse = Warehouse(Store(spark, target_dir), source, NOW)
    assert warehouse.refresh([CONVERSION]) == {CONVERSION}
    assert opened[HISTORY] == opened[LOG] == {"2025-03-10"}
    assert (opened[EVENTS], opened[CONTACTS]) == ({"2025-03-14"}, {"2025-02-24"})
    assert existing_dirs < set(warehouse.store.folders(LOG))
    assert values(warehouse.read(CONVERSION), "sent_users", "clicked_users") == [(9, 1)]
    assert warehouse.refresh([CONVERSION]) == set()


def test_no_double_counting_after_rebuild_or_purge(spark, make_source, target_dir):
    dispatches = [{"user_id": f"u{i}"} for i in range(3)]
    source = make_source(
        alert_rules=[{}], dispatch_history=dispatches[:2], accounts=[{"is_demo": True}]
    )
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 2, 0)
    ]
    make_source(dispatch_history=dispatches, user_events=[click("u0"), click("u2")])
    for rebuild in (dispatch_log, mart_rule_conversion):
        rebuild(spark, source, target_dir)
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 3, 2)
    ]
    demo_account_purge(spark, source, target_dir)
    assert refresh_and_verify_mart(Store(spark, target_dir), source) == [
        ("rule0", 2, 1)
    ]


def test_contacts_are_recomputed_after_vacuum(spark, make_source, target_dir):
    store = Store(spark, target_dir)
    source = make_source(
        alert_rules=[{}], dispatch_history=[{}], user_events=[click("u0")]
    )
    assert refresh_and_verify_mart(store, source) == [("rule0", 1, 1)]
    kept_table(store, make_source(user_events=[click("u0", action="opened")]), EVENTS)
    store.sweep()
    assert refresh_and_verify_mart(store, source) == [("rule0", 1, 0)]


def test_dim_date_reads_only_first_and_last_event_partitions(
    spark, make_source, target_dir, opened
):
    warehouse = make_warehouse(Store(spark, target_dir), make_source())
    warehouse.refresh(["dim_date"])
    assert warehouse.read("dim_date").isEmpty()
    make_warehouse(
        warehouse.store,
        make_source(
            user_events=[{"server_time": ago(days=days)} for days in (0, 9, 50, 100)]
        ),
    )
    opened.clear()
    warehouse.refresh(["dim_date"])
    assert opened[EVENTS] == {"2024-12-04", "2025-03-14"}
    assert warehouse.read("dim_date").count() == 366 + 365
