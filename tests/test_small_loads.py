"""Test that the cost of an incremental load does not grow with the size of the history."""

import os
from pathlib import Path

import pytest

from reelwright.plans.charts import table_counts
from reelwright.plans.community import ratings_merge
from reelwright.plans.events import event_table_upsert, event_topic_load
from reelwright.plans.outbox import OutboxProcessor, message_journal
from reelwright.plans.rule_runs import rules_live_tick
from reelwright.sources.kept_tables import kept_table
from reelwright.sources.run_ledger import RECIPIENTS_TABLE
from reelwright.sources.store import Store
from reelwright.streaming.events import load_events
from reelwright.streaming.sink import process_available_data
from tests.builders import NOW, ago, record
from tests.comparison import values

pytestmark = pytest.mark.usefixtures("few_tasks")


def corrupt_files(source: str, table: str) -> None:
    """Zero out a table's existing files, preserving their sizes and timestamps."""
    for path in Path(source, f"{table}.parquet").iterdir():
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_load_reads_only_partitions_with_matching_keys(
    spark, deliver, target_dir, opened
):
    store = Store(spark, target_dir)
    events = kept_table(
        store,
        deliver(user_events=[{"server_time": ago(days=n)} for n in range(20)]),
        "user_events",
    )

    def load_and_get_read_partitions(request_id: str, days_ago: int) -> set[str]:
        opened.clear()
        source = deliver(
            topic_records=[
                record(
                    request_id=request_id,
                    server_timestamp=ago(days=days_ago).isoformat(),
                )
            ]
        )
        process_available_data(store, source, ["topic_records"], load_events, 1)
        return opened["user_events"]

    assert load_and_get_read_partitions("new", 0) == set()
    assert load_and_get_read_partitions("r13", 4) == {"2025-03-01"}
    assert load_and_get_read_partitions("r13", 5) == {"2025-03-10"}
    assert values(events.read().filter("request_id = 'r13'"), "server_time") == [
        ago(days=5)
    ]
    assert events.read().count() == 21


def test_table_sync_reads_only_new_source_files(spark, deliver, target_dir):
    def sync_events(*events: dict) -> list[tuple]:
        corrupt_files(deliver(), "user_events")
        table = kept_table(
            Store(spark, target_dir), deliver(user_events=list(events)), "user_events"
        )
        return values(table.read(), "request_id", "film_id")

    assert sync_events({"film_id": "a"}) == [("r0", "a")]
    assert sync_events({}, {"request_id": "r0", "film_id": "b"}) == [
        ("r0", "b"),
        ("r1", None),
    ]
    assert sync_events({"request_id": "r0", "film_id": "a"}) == [
        ("r0", "a"),
        ("r1", None),
    ]


def test_ratings_merge_reads_only_new_calls_and_rewrites_only_affected_partitions(
    spark, deliver, target_dir
):
    ratings = [
        {"kind": "rate", "film_id": f"f{n}", "score": 1, "called_at": ago(days=n + 2)}
        for n in range(100)
    ]
    source = deliver(community_calls=ratings)
    ratings_merge(spark, source, target_dir)
    old_folders = Store(spark, target_dir).folders("ratings")
    corrupt_files(source, "community_calls")
    updates = [rating | {"score": 2, "called_at": NOW} for rating in ratings]
    deliver(
        community_calls=updates[:10]
        + [rating | {"user_id": "newcomer"} for rating in updates]
    )
    assert (
        values(ratings_merge(spark, source, target_dir), "score")
        == [1] * 90 + [2] * 110
    )
    store = Store(spark, target_dir)
    assert {
        folder[-10:] for folder in set(old_folders) - set(store.folders("ratings"))
    } == {"2025-03-03", "2025-03-10"}
    assert ratings_merge(spark, source, target_dir).count() == 200
    assert Store(spark, target_dir).version == store.version


@pytest.mark.parametrize("load", [event_topic_load, event_table_upsert])
def test_report_includes_new_source_rows_without_committing(
    spark, deliver, target_dir, load
):
    load(
        spark,
        deliver(
            user_events=[{}, {}], topic_records=[record(request_id="r0"), record()]
        ),
        target_dir,
    )
    version = Store(spark, target_dir).version
    counts_df = table_counts(
        spark, deliver(user_events=[{}, {"request_id": "r0", "page": "/"}]), target_dir
    )
    assert dict(values(counts_df, "table_name", "row_count"))["user_events"] == 4
    assert Store(spark, target_dir).version == version


def test_outbox_processing_skips_closed_message_partitions(
    spark, deliver, target_dir, opened
):
    source = deliver(
        outbox_messages=[
            {"status": "sent"},
            {"status": "dead", "run_at": ago(days=30)},
            {},
        ]
    )
    processor = OutboxProcessor(Store(spark, target_dir), source, NOW)
    closed_folders = {
        folder
        for folder in processor.store.folders("outbox_messages")
        if not folder.endswith("=open")
    }
    processor.requeue_stuck()
    processor.confirm(processor.decide(processor.claim()))
    assert opened["outbox_messages"] == {"open"}
    assert len(closed_folders) == 2 and closed_folders < set(
        processor.store.folders("outbox_messages")
    )
    deliver(outbox_messages=[{"message_id": "m2", "user_id": "u2"}])
    assert values(message_journal(spark, source, target_dir), "status") == [
        "dead",
        "sent",
        "sent",
    ]


def test_rule_tick_reads_only_current_day_recipients(
    spark, make_source, target_dir, opened
):
    source = make_source(alert_rules=[{}], accounts=[{}])
    for days in (1, 0):
        opened.clear()
        assert values(
            rules_live_tick(spark, source, target_dir, ago(days=days)), "sent_at"
        ) == [ago(days=days)]
    assert opened[RECIPIENTS_TABLE] == {"2025-03-14"}
