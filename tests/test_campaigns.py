import time
from collections import defaultdict

import pytest

from reelwright.jobs import build_result_sql
from reelwright.plans.events import event_topic_load
from reelwright.sources.feeds import ChangeFeed
from reelwright.sources.files import Folder
from reelwright.sources.store import Store
from reelwright.streaming.campaigns import (
    FUNNEL,
    REJECTED_HITS,
    LiveFunnel,
    capture_clicks,
    live_campaign_funnel,
)
from reelwright.streaming.sink import process_available_data
from tests.builders import make_access_log_line, ago, record, make_uuid
from tests.comparison import collect_dicts, source_rows, query_rows, values

FUNNEL_COLUMNS = "rule_code", "sent_users", "clicked_users", "click_events"

pytestmark = pytest.mark.usefixtures("few_tasks")


def reference_funnel(
    dispatches: list[dict], events: list[dict], rule_codes: dict[str, str]
) -> list[tuple]:
    recipients = defaultdict(set)
    clicks = defaultdict(list)
    for row in dispatches:
        recipients[rule_codes.get(row["rule_id"])].add(row["user_id"])
    recipients.pop(None, None)
    for event in {
        (event["request_id"], event["event_type"]): event for event in events
    }.values():
        if (event["event_type"], event["action"]) == ("recommendation", "clicked"):
            clicks[event["rule_code"]].append(event["user_id"])
    return sorted(
        (code, len(users), len(users & set(clicks[code])), len(clicks[code]))
        for code, users in recipients.items()
    )


def test_funnel_matches_reference_at_each_stage(spark, source_dir, target_dir):
    result_df = live_campaign_funnel(spark, source_dir, target_dir)
    rule_codes = {
        rule["rule_id"]: rule["rule_code"]
        for rule in source_rows(source_dir, "alert_rules")
    }
    history = source_rows(source_dir, "dispatch_history")
    events = source_rows(source_dir, "user_events")
    updated_history = collect_dicts(Store(spark, target_dir).read("dispatch_history"))
    upserted_events = query_rows(source_dir, build_result_sql("event_table_upsert"))
    email_clicks = [
        row | {"event_type": "recommendation"}
        for row in query_rows(source_dir, build_result_sql("email_click_capture"))
    ]
    assert len(updated_history) > len(history)
    stages = [
        (history, events),
        (updated_history, events),
        (updated_history, upserted_events),
        (updated_history, upserted_events + email_clicks),
    ]
    for stage_no, stage_inputs in enumerate(stages, 1):
        assert values(
            result_df.filter(f"stage_no = {stage_no}"), *FUNNEL_COLUMNS
        ) == reference_funnel(*stage_inputs, rule_codes)


def test_funnel_auto_refreshes_retracts_clicks_and_skips_commits_when_idle(
    spark, make_source, target_dir
):
    def make_topic_records(offset_no: int, action: str) -> list[dict]:
        return [
            record(
                "recommendations",
                offset_no,
                user_id="u0",
                rule_code="rule0",
                action=action,
            )
        ]

    source = make_source(
        alert_rules=[{}],
        dispatch_history=[{}, {}],
        topic_records=make_topic_records(0, "clicked"),
    )
    with LiveFunnel(Store(spark, target_dir), source, every_seconds=1) as funnel:
        assert values(funnel.drained(), *FUNNEL_COLUMNS) == [("rule0", 1, 0, 0)]
        event_topic_load(spark, source, target_dir)
        deadline = time.monotonic() + 120
        while values(funnel.read(), *FUNNEL_COLUMNS, "click_pct") != [
            ("rule0", 1, 1, 1, 100)
        ]:
            assert (
                not funnel.timer.awaitTermination(0.5) and time.monotonic() < deadline
            )
        version = Store(spark, target_dir).version
        funnel.drained()
        assert Store(spark, target_dir).version == version

    event_topic_load(
        spark, make_source(topic_records=make_topic_records(1, "dismissed")), target_dir
    )
    with LiveFunnel(Store(spark, target_dir), source) as funnel:
        assert values(funnel.drained(), *FUNNEL_COLUMNS) == [("rule0", 1, 0, 0)]
        make_source(alert_rules=[{"rule_code": "renamed"}])
        assert values(funnel.drained(), *FUNNEL_COLUMNS) == [("renamed", 1, 0, 0)]
    assert Store(spark, target_dir).read(FUNNEL).count() == 1


def test_deduplicates_link_clicks_within_and_across_batches(spark, deliver, target_dir):
    def make_click_line(run: str, hours_ago: float, user: str = make_uuid(1)) -> dict:
        return make_access_log_line(
            f"/email/click?rule=r&user={user}&run={run}", read_at=ago(hours=hours_ago)
        )

    def ingest(*lines: dict) -> Store:
        process_available_data(
            Store(spark, target_dir),
            deliver(container_logs=list(lines)),
            ["container_logs"],
            capture_clicks,
            1,
        )
        return Store(spark, target_dir)

    invalid_line = make_click_line("a", 9, user="nobody") | {"line_id": 99}
    initial_store = ingest(
        make_click_line("a", 9), make_click_line("a", 9), invalid_line, invalid_line
    )
    assert ingest(make_click_line("a", 8.5)).folders(
        "user_events"
    ) == initial_store.folders("user_events")
    ingest(make_click_line("b", 0))
    assert (
        spark.read.load(f"{target_dir}/checkpoints/link_clicks-1", "statestore").count()
        == 1
    )
    store = ingest(make_click_line("a", 0), make_click_line("late", 30), invalid_line)
    assert values(store.read("user_events").groupBy("request_id").count(), "count") == [
        1,
        1,
        1,
    ]
    assert values(store.read(REJECTED_HITS), "line_id", "rejection") == [
        (99, "bad_user")
    ]


@pytest.mark.parametrize(
    ("owner", "failing", "delivered"),
    [(Store, "commit", [1]), (ChangeFeed, "_reveal", [0, 1])],
)
def test_change_feed_delivers_exactly_the_committed_batches(
    spark, target_dir, monkeypatch, owner, failing, delivered
):
    with monkeypatch.context() as patch:
        patch.setattr(owner, failing, lambda *_, **__: None)
        ChangeFeed(Store(spark, target_dir), "numbers", "id BIGINT").publish(
            spark.range(1), {}
        )
    ChangeFeed(Store(spark, target_dir), "numbers", "id BIGINT").publish(
        spark.range(1, 2), {}
    )
    assert (
        values(
            spark.read.parquet(Folder(spark, target_dir).path("feeds/numbers/ready-*")),
            "id",
        )
        == delivered
    )
