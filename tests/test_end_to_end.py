"""End-to-end tests that run jobs against a shared store in the order a scheduler would."""

import pytest

from reelwright.jobs import build_result_sql
from reelwright.plans import community, outbox
from reelwright.plans.accounts import (
    demo_account_purge,
    login_history_pages,
    random_id_sample,
    user_permissions,
)
from reelwright.plans.charts import (
    dashboard_points,
    event_to_dashboard,
    hourly_activity_line,
    table_counts,
)
from reelwright.plans.events import (
    click_attribution,
    closed_loop_conversion,
    event_table_upsert,
    event_topic_load,
    event_topic_publish,
)
from reelwright.plans.models import taste_segments
from reelwright.plans.rule_runs import rule_letters, rule_run_winback, rules_live_tick
from reelwright.plans.warehouse import Warehouse, dim_users, mart_film_watch_hourly
from reelwright.sources.store import Store
from reelwright.streaming.events import stream_event_enrichment, stream_event_load
from reelwright.streaming.marts import stream_rule_conversion
from tests.builders import (
    NOW,
    make_access_log_line,
    ago,
    genre,
    record,
    make_uuid,
    template,
)
from tests.comparison import assert_same_rows, connect, collect_dicts, values

USERS = [make_uuid(n) for n in (1, 2, 3)]
VIEWS = [record(request_id=f"r{user}", user_id=user) for user in USERS]


def test_conversion_pipeline_from_topic_records_to_email_clicks(
    spark, make_source, target_dir
):
    link_template = "/email/click?rule={{ params.rule_code }}&user={{ user.id }}&run={{ params.run_id }}"
    source = make_source(
        topic_records=VIEWS,
        accounts=[{"user_id": user, "is_demo": user == USERS[2]} for user in USERS],
        alert_rules=[
            {
                "sql_query": "SELECT user_id FROM mart_user_activity",
                "msg_template": template(link_template),
            }
        ],
    )

    def refresh_conversion_counts() -> list[tuple]:
        warehouse = Warehouse(Store(spark, target_dir), source, NOW)
        warehouse.refresh(["mart_rule_conversion"])
        return values(
            warehouse.read("mart_rule_conversion"), "sent_users", "clicked_users"
        )

    event_table_upsert(spark, source, target_dir)
    links_by_user = dict(
        values(rule_letters(spark, source, target_dir), "user_id", "body")
    )
    assert outbox.outbox_claim(spark, source, target_dir).count() == 3
    assert refresh_conversion_counts() == [(3, 0)]

    make_source(
        container_logs=[
            make_access_log_line(links_by_user[user])
            for user in (USERS[0], USERS[0], USERS[2])
        ]
    )
    conversion = closed_loop_conversion(spark, source, target_dir)
    assert values(
        conversion, "sent_users", "clicked_before", "clicked_after", "click_pct"
    ) == [(3, 0, 2, 66.7)]

    removed_counts = dict(
        values(
            demo_account_purge(spark, source, target_dir), "table_name", "rows_removed"
        )
    )
    expected = {
        "accounts": 1,
        "user_events": 2,
        "dispatch_history": 1,
        "outbox_messages": 1,
        "community_calls": 0,
    }
    assert removed_counts == expected
    assert refresh_conversion_counts() == [(2, 1)]


@pytest.mark.parametrize("first", range(3))
def test_all_loaders_upsert_into_event_history(
    spark, make_source, target_dir, written_plans, first
):
    loaders = 2 * [event_topic_load, stream_event_load, event_table_upsert]
    history = [
        {"request_id": "old", "film_id": "history"},
        {"request_id": "revised", "film_id": "outdated"},
    ]
    source = make_source(user_events=history)
    for i, loader in enumerate(loaders[first : first + 3]):
        new_record = record(offset_no=i, request_id=f"new{i}", film_id="loaded")
        make_source(
            topic_records=[
                new_record,
                record(offset_no=9 - i, request_id="revised", film_id=f"version{i}"),
            ]
        )
        loader(spark, source, target_dir)
    expected = [("history", 1), ("loaded", 3), ("version0", 1)]
    assert (
        values(mart_film_watch_hourly(spark, source, target_dir), "film_id", "views")
        == expected
    )

    make_source(
        user_events=[
            history[1] | {"page": "/"},
            {"request_id": "late", "film_id": "backfilled"},
        ]
    )
    for _ in range(2):
        written_plans.clear()
        hourly_views = mart_film_watch_hourly(spark, source, target_dir)
        assert values(hourly_views, "film_id", "views") == [
            ("backfilled", 1),
            *expected,
        ]
    (mart_plan,) = written_plans
    assert "Join" not in mart_plan


def test_source_changes_propagate_to_store_after_purge(spark, make_source, target_dir):
    accounts = [{"user_id": user, "is_demo": user == USERS[0]} for user in USERS]
    source = make_source(
        accounts=accounts, topic_records=VIEWS, user_events=[{"user_id": USERS[0]}]
    )
    event_topic_load(spark, source, target_dir)
    removed_counts = dict(
        values(
            demo_account_purge(spark, source, target_dir), "table_name", "rows_removed"
        )
    )
    assert (removed_counts["accounts"], removed_counts["user_events"]) == (1, 2)
    make_source(
        accounts=[accounts[0], accounts[1] | {"age": 30}, {"user_id": "newcomer"}]
    )
    assert values(dim_users(spark, source, target_dir), "user_id", "age") == [
        (USERS[1], 30),
        ("newcomer", None),
    ]


def test_purge_cascades_to_merged_tables_and_reports(spark, make_source, target_dir):
    accounts = [
        {"user_id": user, "is_demo": user == "demo", "logins": [{"created_at": NOW}]}
        for user in ("demo", "u")
    ]
    calls = [
        {"kind": "rate", "user_id": "demo", "film_id": "f0", "score": 10},
        {"kind": "rate", "user_id": "demo", "film_id": "f0", "score": 11},
        {"kind": "rate", "user_id": "u", "film_id": "f0", "score": 4},
        {
            "kind": "review",
            "user_id": "demo",
            "film_id": "f0",
            "review_id": "gone",
            "review_text": "Fine.",
        },
        {"kind": "vote", "user_id": "u", "review_id": "gone", "score": 1},
    ]
    job_args = spark, make_source(accounts=accounts, community_calls=calls), target_dir
    for job in (
        community.ratings_merge,
        community.review_votes_merge,
        login_history_pages,
        demo_account_purge,
    ):
        job(*job_args)
    read = Store(spark, target_dir).read
    for name in ("ratings", "ratings_calls", "review_votes_calls", "login_history"):
        assert values(read(name), "user_id") == ["u"]
    assert all(
        read(name).isEmpty()
        for name in ("ratings_invalid_calls", "review_votes", "review_votes_attempts")
    )
    assert values(
        community.film_rating_stats(*job_args), "total_ratings", "average_score"
    ) == [(1, 4)]
    assert (
        values(user_permissions(*job_args), "user_id")
        == values(random_id_sample(*job_args), "drawn_id")
        == ["u"]
    )
    assert values(login_history_pages(*job_args), "user_id") == ["u"]

    make_source(community_calls=[*calls, calls[2] | {"score": 6}])
    assert values(community.ratings_merge(*job_args), "user_id", "score") == [("u", 6)]


def test_purged_user_is_absent_from_all_tables_after_later_loads(
    spark, make_source, target_dir
):
    accounts = [{"user_id": user, "is_demo": user == USERS[0]} for user in USERS]
    rules = [{"sql_query": "SELECT user_id FROM mart_user_activity"}]
    job_args = (
        spark,
        make_source(accounts=accounts, topic_records=VIEWS, alert_rules=rules),
        target_dir,
    )

    def find_tables_with_demo_user() -> set[str]:
        store = Store(spark, target_dir)
        return {
            name
            for name in store.tables()
            if USERS[0] in str(store.read(name).collect())
        }

    for job in (event_table_upsert, stream_event_enrichment, rule_letters):
        job(*job_args)
    assert find_tables_with_demo_user() >= {
        "user_events",
        "enriched_events",
        "rule_task_recipients",
        "view_journal",
        "outbox_messages",
    }
    demo_account_purge(*job_args)
    make_source(
        accounts=[account | {"age": 30} for account in accounts],
        user_events=[{"user_id": USERS[0]}],
    )
    for job in (event_table_upsert, stream_event_enrichment):
        job(*job_args)
    assert values(rules_live_tick(*job_args, ago(hours=-1)), "user_id") == USERS[1:]
    assert find_tables_with_demo_user() == set()


def test_rule_tick_and_click_load_update_streaming_funnel(
    spark, make_source, target_dir, few_tasks
):
    click = record("recommendations", user_id="u0", rule_code="rule0", action="clicked")
    job_args = (
        spark,
        make_source(accounts=[{}, {}], alert_rules=[{}], topic_records=[click]),
        target_dir,
    )
    for job, clicked_users in {rules_live_tick: 0, event_topic_load: 1}.items():
        job(*job_args)
        assert values(
            stream_rule_conversion(*job_args), "sent_users", "clicked_users"
        ) == [(2, clicked_users)]


def test_loaded_events_are_visible_to_downstream_jobs(spark, make_source, target_dir):
    click = record("recommendations", rule_code="rule0", action="clicked")
    source = make_source(
        user_events=[{"film_id": "f0"}] * 5,
        topic_records=[
            click,
            *[record(request_id=make_uuid(n), film_id="f1") for n in range(5)],
        ],
        film_links=[genre("f0", "noir"), genre("f1", "farce")],
        alert_rules=[{}],
        dispatch_history=[
            {"rule_id": "id0", "user_id": USERS[1], "sent_at": ago(seconds=90)}
        ],
    )
    job_args = spark, source, target_dir
    event_topic_load(*job_args)
    assert (
        dict(values(table_counts(*job_args), "table_name", "row_count"))["user_events"]
        == 11
    )
    assert event_topic_publish(*job_args).count() == 11
    assert values(click_attribution(*job_args), "user_id", "delay_seconds") == [
        (USERS[1], 90)
    ]
    assert values(taste_segments(*job_args, count=2), "user_id") == [USERS[1], "u0"]


def test_winback_excludes_reactivated_viewers(spark, make_source, target_dir):
    source = make_source(
        alert_rules=[{"rule_code": "lapsed_viewers"}],
        user_events=[
            {"user_id": USERS[n % 2], "film_id": "f0", "client_time": ago(days=9)}
            for n in range(24)
        ],
        topic_records=VIEWS[:1],
        films=[{}],
        film_links=[genre("f0", "noir")],
    )
    event_topic_load(spark, source, target_dir)
    assert values(rule_run_winback(spark, source, target_dir), "user_id") == [USERS[1]]


def test_dashboard_updates_after_load_and_reads_stored_marts(
    spark, source_dir, target_dir
):
    with connect(source_dir) as connection:
        before = (
            connection.execute(build_result_sql("dashboard_points"))
            .df()
            .to_dict("records")
        )
        connection.execute(
            f"CREATE TABLE merged AS {build_result_sql('event_table_upsert')}"
        )
        connection.execute("CREATE OR REPLACE VIEW user_events AS FROM merged")
        after = (
            connection.execute(build_result_sql("dashboard_points"))
            .df()
            .to_dict("records")
        )
    expected = [row | {"refresh_no": 1} for row in before] + [
        row | {"refresh_no": 2} for row in after
    ]
    assert_same_rows(
        collect_dicts(event_to_dashboard(spark, source_dir, target_dir)), expected
    )
    assert_same_rows(
        collect_dicts(dashboard_points(spark, source_dir, target_dir)), after
    )
    input_files = hourly_activity_line(spark, source_dir, target_dir).inputFiles()
    assert input_files and all("mart_film_watch_hourly" in path for path in input_files)
