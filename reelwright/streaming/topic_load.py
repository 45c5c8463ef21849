"""Load event topics by offset, in bounded batches and under an error budget.

Each topic runs as a separate stream. Available records are split into batches in offset order, and each batch's
events, rejected records and offsets are committed atomically. A batch that exceeds the budget commits only its rejection
reasons and stops the stream. On restart, the stream receives the same files and resumes from its committed offsets.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from reelwright.functions.common import page_number, translate
from reelwright.operators.events import KAFKA_RECORD_KEY, TOPICS
from reelwright.operators.keyed import union_all
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.skew import materialize_with_size
from reelwright.session import (
    collect_small,
    map_in_parallel,
    iter_partitions,
    create_small_df,
)
from reelwright.sources.event_tables import (
    build_event_writes,
    parse_and_deduplicate_records,
    read_topic_events,
)
from reelwright.sources.store import MAX_PARTITIONS, Store, Write, append
from reelwright.sources.tables import read_table
from reelwright.streaming.sink import StoreSink, open_source_streams

BATCH_SIZE, MAX_ERRORS = 200_000, 1000
PAUSES_TABLE = "load_pauses"
PARTITION_KEY = ["topic", "partition_no"]
POSITION_SCHEMA = "topic STRING, partition_no INT, last_offset BIGINT, records BIGINT, rejected BIGINT"
# Files may not be in offset order, so each micro-batch reads all available files.
UNLIMITED_BATCH_BYTES = 2**62


class OverBudgetError(RuntimeError):
    """Raised when a batch has more rejected records than its topic's error budget allows."""


@dataclass(frozen=True)
class TopicLoad:
    """Loads one topic into a store's event table. A ``budget`` of None allows any number of rejected records."""

    store: Store
    topic: str
    batch_size: int = BATCH_SIZE
    budget: int | None = MAX_ERRORS

    @property
    def is_paused(self) -> bool:
        return self.store.mark(f"paused:{self.topic}", False)

    def positions(self) -> DataFrame:
        """Return the last offset and cumulative record and rejection counts for each partition with committed records."""
        return create_small_df(
            self.store.spark,
            self.store.mark(f"positions:{self.topic}", []),
            POSITION_SCHEMA,
        )

    def sink(self, records: DataFrame) -> StoreSink:
        """Build a sink for this topic's records, skipping replays at or below their partition's committed offset."""
        return StoreSink(
            records.filter(col("topic") == self.topic),
            self.store,
            f"topic_{self.topic}",
            self._take,
        )

    def drain(self, records: DataFrame, source_version: str = "") -> None:
        """Load all available records, stopping early if the topic exceeds its error budget and pauses."""
        try:
            self.sink(records).drain(source_version)
        except StreamingQueryException as error:
            if OverBudgetError.__name__ not in str(error):
                raise

    def _take(self, records: DataFrame) -> list[Write]:
        for batch in self._batches(records):
            self._commit(batch)
        return []

    def _batches(self, records: DataFrame) -> Iterable[DataFrame]:
        with_offsets = records.join(broadcast(self.positions()), PARTITION_KEY, "left")
        unprocessed = with_offsets.filter(
            "last_offset IS NULL OR offset_no > last_offset"
        ).select(*records.columns)
        pending = materialize_with_size(unprocessed.distinct(), KAFKA_RECORD_KEY)
        if pending.count <= self.batch_size:
            return [] if pending.is_empty else [pending.rows]
        numbered = row_number_by_ranges(pending.rows, [], ["offset_no", "partition_no"])
        return iter_partitions(numbered, page_number("place", self.batch_size))

    def _commit(self, batch: DataFrame) -> None:
        store = self.store
        valid_events, rejected = parse_and_deduplicate_records(
            batch.repartition(store.spark.sparkContext.defaultParallelism)
        )
        rejected = materialize_with_size(rejected, KAFKA_RECORD_KEY)
        if self.budget is not None and rejected.count > self.budget:
            self._pause(rejected.rows)
            raise OverBudgetError(
                f"{rejected.count} records of a batch of {self.topic} were rejected."
            )
        position_inputs = [
            self.positions(),
            batch.selectExpr(
                *PARTITION_KEY,
                "offset_no AS last_offset",
                "1L AS records",
                "0L AS rejected",
            ),
            rejected.rows.selectExpr(*PARTITION_KEY, "1L AS rejected"),
        ]
        sums = [F.sum(name).alias(name) for name in ("records", "rejected")]
        positions_df = (
            union_all(position_inputs)
            .groupBy(*PARTITION_KEY)
            .agg(F.max("last_offset").alias("last_offset"), *sums)
        )
        positions = [
            row.asDict()
            for row in collect_small(positions_df, MAX_PARTITIONS, "partitions")
        ]
        with store.lock("topic load"):
            store.reopen()
            writes = build_event_writes(
                store, valid_events, rejected.rows, col("appended_at")
            )
            store.commit(
                *writes,
                marks={
                    f"positions:{self.topic}": positions,
                    f"paused:{self.topic}": False,
                },
            )

    def _pause(self, rejected: DataFrame) -> None:
        reasons = rejected.groupBy(*PARTITION_KEY, "rejection").agg(
            count("*").alias("rejected"), F.min("offset_no").alias("first_offset")
        )
        with self.store.lock("topic load"):
            self.store.reopen()
            pause_records = reasons.withColumns(
                {"budget": lit(self.budget), "load_no": lit(self.store.version + 1)}
            )
            self.store.commit(
                append(PAUSES_TABLE, pause_records),
                marks={f"paused:{self.topic}": True},
            )


def load_topics(
    store: Store,
    source_dir: str,
    budgets: Mapping[str, int | None],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load the topics in ``budgets`` in parallel, and report each partition's offset and each topic's status.

    A topic that exceeds its budget pauses independently and records the reasons in ``load_pauses``. Call again to resume it.
    """
    (records,), source_version = open_source_streams(
        store, source_dir, ["topic_records"], UNLIMITED_BATCH_BYTES
    )
    loaders = [
        TopicLoad(
            Store(store.spark, store.folder.root), topic, batch_size, budgets[topic]
        )
        for topic in budgets
    ]
    map_in_parallel(
        store.spark, lambda loader: loader.drain(records, source_version), loaders
    )
    store.reopen()
    return _build_load_report(
        store, source_dir, [TopicLoad(store, topic) for topic in budgets]
    )


def stream_load_pause_resume(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    max_errors: int = MAX_ERRORS,
    strict_topic: str = "clicks",
    resume: bool = True,
) -> DataFrame:
    """Load the event topics by offset under an error budget, resume with no budget, and report both stages.

    ``strict_topic`` has a budget of 0. If ``resume`` is False, a paused topic stays paused.
    """
    store = Store(spark, target_dir)
    stages = [{topic: 0 if topic == strict_topic else max_errors for topic in TOPICS}]
    if resume:
        stages.append(dict.fromkeys(TOPICS))
    return union_all(
        load_topics(store, source_dir, budgets, batch_size).select(
            lit(stage_no).alias("stage_no"), "*"
        )
        for stage_no, budgets in enumerate(stages, 1)
    )


def _build_load_report(
    store: Store, source_dir: str, loaders: list[TopicLoad]
) -> DataFrame:
    topic = col("topic")
    partitions = (
        read_table(store.spark, source_dir, "topic_records")
        .select(*PARTITION_KEY)
        .distinct()
    )
    stored_events = (
        read_topic_events(store)
        if store.has("user_events")
        else create_small_df(store.spark, [], "event_type STRING")
    )
    event_topic = translate(
        col("event_type"), {spec.event_type: name for name, spec in TOPICS.items()}
    )
    return (
        partitions.filter(topic.isin([loader.topic for loader in loaders]))
        .join(
            union_all(loader.positions() for loader in loaders), PARTITION_KEY, "left"
        )
        .join(
            stored_events.groupBy(event_topic.alias("topic")).agg(
                count("*").alias("stored_events")
            ),
            "topic",
            "left",
        )
        .withColumn(
            "paused",
            topic.isin([loader.topic for loader in loaders if loader.is_paused]),
        )
        .fillna(0, ["records", "rejected", "stored_events"])
        .select(
            *PARTITION_KEY,
            "paused",
            "last_offset",
            "records",
            "rejected",
            "stored_events",
        )
    )
