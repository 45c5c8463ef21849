import os
import uuid
from datetime import date, timedelta

import pytest

from reelwright.operators import dimensions, marts
from reelwright.plans.warehouse import (
    TABLE_SPECS,
    TableSpec,
    Warehouse,
    approx_film_reach,
)
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table
from tests.builders import NOW, ago, genre
from tests.comparison import collect_dicts, query_rows, values


def test_refresh_rebuilds_only_tables_with_changed_inputs(
    spark, make_source, target_dir
):
    source = make_source(user_events=[{}], accounts=[{}])

    def refresh(as_of=NOW) -> set[str]:
        return Warehouse(Store(spark, target_dir), source, as_of).refresh()

    assert refresh() == set(TABLE_SPECS)
    assert refresh() == set()
    make_source(accounts=[{}, {}])
    assert refresh() == {"dim_users", "mart_segment_film_activity"}
    assert refresh(ago(hours=-1)) == {
        name for name, spec in TABLE_SPECS.items() if spec.needs_time
    }


def test_failed_refresh_preserves_table_and_retry_succeeds(
    spark, make_source, target_dir, monkeypatch
):
    mart = "mart_segment_film_activity"
    warehouse = Warehouse(
        Store(spark, target_dir), make_source(user_events=[{}], accounts=[{}]), NOW
    )
    warehouse.refresh([mart])
    make_source(accounts=[{"age": 20}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(
            TABLE_SPECS, mart, TableSpec(lambda *_: 1 / 0, TABLE_SPECS[mart].inputs)
        )
        warehouse.refresh([mart])
    assert values(warehouse.read(mart), "segment") == ["X_X_X"]
    assert warehouse.refresh([mart]) == {mart}
    warehouse.register([mart])
    assert values(spark.sql(f"SELECT * FROM {mart}"), "segment") == ["X_18-24_X"]


def test_segment_codes(table):
    age_bands = {
        -1: "0-17",
        17: "0-17",
        18: "18-24",
        34: "25-34",
        35: "35-44",
        54: "45-54",
        55: "55+",
    }
    accounts_df = table(
        "accounts", [{"age": age, "gender": "", "country": "pl"} for age in age_bands]
    )
    expected = [(age, f"_{band}_pl") for age, band in age_bands.items()]
    assert (
        values(dimensions.user_dimension(accounts_df), "age", "segment_code")
        == expected
    )


def test_film_dimension(table):
    release_dates = [date(2025, 2, 12), date(2025, 2, 13), date(2030, 1, 1), None]
    links = [genre("f0", "b"), genre("f0", "b2", target_name="b"), genre("f0", "Z")]
    links.append(genre("f1", "c", link_role="Genre"))
    films_df = table("films", [{"creation_date": day} for day in release_dates])
    assert values(
        dimensions.film_dimension(films_df, table("film_links", links), NOW),
        "film_id",
        "is_new",
        "genres",
    ) == [
        ("f0", False, ["Z", "b", "b"]),
        ("f1", True, None),
        ("f2", True, None),
        ("f3", False, None),
    ]


def test_date_dimension_supports_recurring_and_one_off_holidays(table):
    events_df = table("user_events", [{}, {"server_time": ago(days=100)}])
    calendar_df = dimensions.date_dimension(events_df, ["05-01", "2025-04-20"])
    assert calendar_df.count() == 366 + 365
    holidays = [date(2024, 5, 1), date(2025, 4, 20), date(2025, 5, 1)]
    assert values(calendar_df.filter("is_holiday"), "calendar_date") == holidays
    assert dimensions.date_dimension(table("user_events", [])).count() == 0


def test_lookback_windows_have_exclusive_start_and_no_upper_bound(table):
    times = [ago(days=30), ago(days=30) + timedelta(microseconds=1), ago(days=-400)]
    activity_df = marts.user_activity(
        table("user_events", [{"client_time": time} for time in times]), NOW
    )
    assert values(activity_df, "watches_last_30d", "last_watch_at") == [(2, times[2])]


def test_marts_use_predicate_pushdown_and_column_pruning(spark, source_dir, capsys):
    marts.user_activity(read_table(spark, source_dir, "user_events"), NOW).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(event_type,view), GreaterThan(client_time," in plan
    assert (
        "ReadSchema: struct<event_type:string,user_id:string,client_time:timestamp>"
        in plan
    )


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, source_dir):
    exact_rows = query_rows(
        source_dir,
        """SELECT film_id, window_days, count(*) AS views, count(DISTINCT user_id) AS viewers
           FROM (SELECT *, unnest([1, 7, 30]) AS window_days FROM user_events)
           WHERE event_type = 'view' AND film_id IS NOT NULL
             AND DATE '2025-03-14' - client_time::DATE BETWEEN 0 AND window_days - 1
           GROUP BY ALL""",
    )
    estimates = {
        (row["film_id"], row["window_days"]): row
        for row in collect_dicts(approx_film_reach(spark, source_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["film_id"], row["window_days"]]
        assert estimate["views"] == row["views"]
        assert estimate["approx_viewers"] == pytest.approx(
            row["viewers"], rel=0.04, abs=1
        )


def test_reach_counts_empty_user_id_and_rewrites_only_affected_partitions(
    spark, make_source, target_dir
):
    views = [
        {"film_id": "f", "user_id": ""},
        {"film_id": "f", "client_time": ago(days=60)},
    ]
    assert values(
        approx_film_reach(spark, make_source(user_events=views), target_dir),
        "approx_viewers",
    ) == [1, 1, 1]
    oldest_folder = min(Store(spark, target_dir).folders("film_day_sketches"))
    source = make_source(
        user_events=[*views, {"film_id": "f", "client_time": ago(days=29)}]
    )
    assert values(approx_film_reach(spark, source, target_dir), "approx_viewers") == [
        1,
        1,
        2,
    ]
    assert oldest_folder in Store(spark, target_dir).folders("film_day_sketches")
