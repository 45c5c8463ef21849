"""Real-time campaign tracking: stream link clicks into the event table and maintain a funnel over the store."""

import threading
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, nvl2

from reelwright.clock import DEFAULT_AS_OF
from reelwright.functions.ids import link_click_id
from reelwright.operators import logs, marts
from reelwright.operators.dispatch import MAX_RULES
from reelwright.operators.keyed import union_all
from reelwright.plans.rule_runs import RuleRunner
from reelwright.session import collect_small, map_in_parallel, create_small_df
from reelwright.sources.changes import (
    get_checkpoint_marks,
    read_changes_since_checkpoint,
)
from reelwright.sources.event_tables import build_click_upsert
from reelwright.sources.feeds import ChangeFeed
from reelwright.sources.kept_tables import (
    get_current_fingerprint,
    current_table,
    kept_table,
)
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import user_digest, exclude_purged_users
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import BATCH_BYTES
from reelwright.streaming.events import load_events
from reelwright.streaming.marts import FUNNEL_DELTA_EXPRS, build_funnel_sink
from reelwright.streaming.sink import process_available_data
from reelwright.streaming.timeline import TimedSink, StreamWatermark
from reelwright.streaming.timers import REFRESH_SECONDS, run_periodically

FUNNEL = "campaign_funnel"
REJECTED_HITS = "quarantined_link_hits"
HISTORY = "dispatch_history"
EVENTS = "user_events"
FUNNEL_CHANGES_SCHEMA = (
    "rule_code STRING, user_digest BINARY, sends BIGINT, clicks BIGINT"
)


def capture_clicks(
    lines: DataFrame, store: Store, memory: timedelta = timedelta(hours=1)
) -> TimedSink:
    """Upsert hits on message links into the event table, one event per link, and quarantine rejected hits.

    ``memory`` is the deduplication window: repeat clicks within it never reach the table. A later click,
    or a line that arrives too late to be deduplicated, overwrites the link's event under the same key.
    """
    watermark = StreamWatermark(store, "link_clicks", memory, is_final=False)
    hits = logs.extract_link_requests(lines)
    dedup_key = nvl2(
        "rejection",
        col("line_id").cast("string"),
        link_click_id("rule_code", "run_id", "user_id"),
    )
    unique_hits = watermark.timed(
        hits.withColumn("link", dedup_key), "read_at"
    ).dropDuplicatesWithinWatermark(["link"])

    def build_writes(on_time_hits: DataFrame, late_hits: DataFrame) -> list[Write]:
        batch_hits = exclude_purged_users(
            store, on_time_hits.drop("link").unionByName(late_hits)
        )
        rejected = batch_hits.filter("rejection IS NOT NULL").distinct()
        quarantine = KeyedTable(store, REJECTED_HITS, ["line_id"])
        return [
            build_click_upsert(store, logs.click_events(logs.link_clicks(batch_hits))),
            quarantine.upsert(rejected),
        ]

    return watermark.sink(unique_hits, hits, "read_at", build_writes)


class LiveFunnel:
    """Context manager that keeps the ``campaign_funnel`` table in sync with a store's dispatches and events.

    A timer converts commits from any job into signed send and click deltas, so a replaced event or an
    expired dispatch is retracted. A stateful streaming query sums the deltas per rule and user.
    """

    def __init__(
        self, store: Store, source_dir: str, every_seconds: int = REFRESH_SECONDS
    ):
        self.source_dir = source_dir
        self.every_seconds = every_seconds
        self._feed = ChangeFeed(
            Store(store.spark, store.folder.root), FUNNEL, FUNNEL_CHANGES_SCHEMA
        )
        self._turn = threading.Lock()
        self._is_open = False

    def __enter__(self) -> Self:
        store = self._feed.store
        map_in_parallel(
            store.spark,
            lambda name: kept_table(store, self.source_dir, name),
            [HISTORY, EVENTS],
        )
        delta_exprs = FUNNEL_DELTA_EXPRS | {"click_events": "clicks"}
        sink = build_funnel_sink(
            self._feed.stream(),
            Store(store.spark, store.folder.root),
            FUNNEL,
            delta_exprs,
        )
        self.counter = sink.start(processingTime="500 milliseconds")
        self._is_open = True
        self.timer = run_periodically(
            store.spark, self._pass_on_changes, self.every_seconds
        )
        return self

    def __exit__(self, *_) -> None:
        # Wait for any in-progress refresh to finish, and prevent new ones from starting.
        with self._turn:
            self._is_open = False
        self.timer.stop()
        self.counter.stop()

    def read(self) -> DataFrame:
        """Read the stored funnel for rules with at least one dispatch."""
        funnel = (
            Store(self._feed.store.spark, self._feed.store.folder.root)
            .read(FUNNEL)
            .filter("sent_users > 0")
        )
        return funnel.select(
            "rule_code",
            "sent_users",
            "clicked_users",
            marts.click_percent(),
            "click_events",
        )

    def drained(self) -> DataFrame:
        """Process all committed changes without waiting for the timer, then return the funnel."""
        self._pass_on_changes()
        self.counter.processAllAvailable()
        return self.read()

    def _pass_on_changes(self) -> None:
        with self._turn:
            if not self._is_open:
                return
            store = self._feed.store
            store.reopen()
            checkpoint = get_checkpoint_marks(store, FUNNEL, HISTORY, EVENTS)
            checkpoint[f"rules:{FUNNEL}"] = get_current_fingerprint(
                store, self.source_dir, "alert_rules"
            )
            if any(store.mark(name) != value for name, value in checkpoint.items()):
                rules = current_table(store, self.source_dir, "alert_rules").select(
                    "rule_id", "rule_code"
                )
                rule_codes = dict(collect_small(rules, MAX_RULES, "rules"))
                changes = _compute_funnel_changes(
                    store, store.mark(f"codes:{FUNNEL}", {}), rule_codes
                )
                self._feed.publish(
                    changes, checkpoint | {f"codes:{FUNNEL}": rule_codes}
                )


def live_campaign_funnel(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_bytes: int = BATCH_BYTES,
    streams_dir: str | None = None,
) -> DataFrame:
    """Snapshot a live funnel four times: initially, after the rules fire, after the topics load, and after link clicks.

    Topic records and container logs are read from ``streams_dir``, which defaults to ``source_dir``.
    """
    store = Store(spark, target_dir)
    streams_dir = streams_dir or source_dir
    with LiveFunnel(store, source_dir) as funnel:
        snapshots = [funnel.drained()]
        store.reopen()
        RuleRunner(store, source_dir, as_of).tick()
        snapshots.append(funnel.drained())
        for table, build_sink in {
            "topic_records": load_events,
            "container_logs": capture_clicks,
        }.items():
            process_available_data(store, streams_dir, [table], build_sink, batch_bytes)
            snapshots.append(funnel.drained())
    return union_all(
        df.select(lit(stage_no).alias("stage_no"), "*")
        for stage_no, df in enumerate(snapshots, 1)
    )


def _compute_funnel_changes(
    store: Store, old_codes: dict[str, str], new_codes: dict[str, str]
) -> DataFrame:
    """Compute send and click deltas per rule code and user.

    Changed dispatches are counted under the old codes; if a rule's code changed, all its dispatches then move to it.
    """

    def compute_send_deltas(
        dispatches: DataFrame, signs: dict[tuple[str, str], int]
    ) -> DataFrame:
        rules = [
            {"rule_id": rule_id, "rule_code": code, "weight": sign}
            for (rule_id, code), sign in signs.items()
        ]
        weights = broadcast(
            create_small_df(
                store.spark, rules, "rule_id STRING, rule_code STRING, weight BIGINT"
            )
        )
        return dispatches.join(weights, "rule_id").selectExpr(
            "rule_code", "user_id", "sign * weight AS sends"
        )

    code_changes = {
        rule: 1 if rule in new_codes.items() else -1
        for rule in new_codes.items() ^ old_codes.items()
    }
    clicks = marts.filter_recommendation_clicks(
        read_changes_since_checkpoint(store, FUNNEL, EVENTS).signed()
    ).filter("rule_code IS NOT NULL")
    deltas = [
        compute_send_deltas(
            read_changes_since_checkpoint(store, FUNNEL, HISTORY).signed(),
            dict.fromkeys(old_codes.items(), 1),
        ),
        compute_send_deltas(
            store.read(HISTORY, None if code_changes else ()).withColumn(
                "sign", lit(1)
            ),
            code_changes,
        ),
        clicks.selectExpr("rule_code", "user_id", "sign AS clicks"),
    ]
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("sends", "clicks")]
    return (
        union_all(deltas)
        .groupBy("rule_code", user_digest())
        .agg(*sums)
        .filter("sends != 0 OR clicks != 0")
    )
