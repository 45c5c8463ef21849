"""Jobs that process outbox messages and report on them.

The stored outbox and worker log are initialized from the source. A state transition and its log entries share a commit.
Transitions read and rewrite only open messages; sent or dead messages move permanently to their weekly partition.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import outbox
from reelwright.operators.skew import materialize_with_size
from reelwright.plans.mailing import all_tasks, task_fanout
from reelwright.session import materialize, new_scratch_path
from reelwright.sources.kept_tables import current_table, kept_table
from reelwright.sources.outbox_tables import read_open_messages, build_transition_writes
from reelwright.sources.store import Store

MESSAGES, LOG = "outbox_messages", "worker_log"
CLAIM_BATCH_SIZE = 200


class OutboxProcessor:
    """Apply state transitions to a store's outbox at ``as_of``.

    Each transition returns the messages it processed, in their resulting state.
    """

    def __init__(self, store: Store, source_dir: str, as_of: datetime):
        self.store, self.as_of = store, as_of
        self.table = kept_table(store, source_dir, MESSAGES)

    def requeue_stuck(self) -> DataFrame:
        requeued = outbox.requeue_stuck(read_open_messages(self.table), self.as_of)
        return self._commit(
            requeued, "recovery", lit("recovery_requeue"), col("stuck_from")
        )

    def claim(self) -> DataFrame:
        claimed = outbox.claim(read_open_messages(self.table), self.as_of)
        return self._commit(claimed, "publisher", lit("claim"), lit(None))

    def decide(self, messages: DataFrame) -> DataFrame:
        decisions = materialize(outbox.add_send_decisions(messages))
        failure_operation = when(col("status") == "dead", "failed:dead")
        self._commit(
            decisions.filter("decision IN ('send', 'no_address')"),
            "sender",
            failure_operation,
            col("last_error"),
        )
        return decisions

    def being_sent(self) -> DataFrame:
        return read_open_messages(self.table).filter("status = 'sending'")

    def confirm(self, messages: DataFrame) -> DataFrame:
        return self._commit(
            outbox.mark_sent(messages, self.as_of), "sender", lit("sent"), lit(None)
        )

    def fail(self, messages: DataFrame, error: str, max_attempts: int) -> DataFrame:
        failed = outbox.fail(messages, lit(error), self.as_of, max_attempts)
        return self._commit(
            failed, "sender", expr("'failed:' || status"), col("last_error")
        )

    def _commit(
        self,
        updated_messages: DataFrame,
        worker_id: str,
        operation: Column,
        note: Column,
    ) -> DataFrame:
        updates = materialize_with_size(updated_messages, self.table.keys)
        if writes := build_transition_writes(
            self.table, updates, worker_id, operation, note, lit(self.as_of)
        ):
            self.store.commit(*writes)
        return updates.rows


def outbox_claim(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_size: int = CLAIM_BATCH_SIZE,
) -> DataFrame:
    """Mark all due messages as queued and assign them to batches, oldest first."""
    claimed = outbox.assign_claim_batches(
        OutboxProcessor(Store(spark, target_dir), source_dir, as_of).claim(), batch_size
    )
    return claimed.select(
        "message_id", "batch_no", "channel", "status", "queued_at", "next_attempt_at"
    )


def outbox_send_decision(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Decide for each message that was ever claimed whether to send it, skip it or mark it as dead."""
    processor = OutboxProcessor(Store(spark, target_dir), source_dir, as_of)
    claims = current_table(processor.store, source_dir, LOG).filter(
        "operation = 'claim'"
    )
    decisions = processor.decide(
        outbox.get_handed_off_messages(processor.table.read(), claims)
    )
    return decisions.select("message_id", "decision", "status", "attempts")


def outbox_delivery_confirm(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Mark all messages in ``sending`` status as sent, once the relay has accepted them."""
    processor = OutboxProcessor(Store(spark, target_dir), source_dir, as_of)
    sent = processor.confirm(processor.being_sent())
    return sent.select(
        "message_id", "status", "attempts", "sent_at", "next_attempt_at", "last_error"
    )


def outbox_failure_retry(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    error: str = "relay outage",
    max_attempts: int = outbox.MAX_ATTEMPTS,
) -> DataFrame:
    """Record a failure for each message in ``sending`` status, then schedule a retry or mark it as dead."""
    processor = OutboxProcessor(Store(spark, target_dir), source_dir, as_of)
    failed = processor.fail(processor.being_sent(), error, max_attempts)
    return failed.select(
        "message_id", "status", "attempts", "next_attempt_at", "last_error"
    )


def outbox_requeue_stuck(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reset messages that have been ``queued`` or ``sending`` for too long to ``pending``."""
    requeued = OutboxProcessor(
        Store(spark, target_dir), source_dir, as_of
    ).requeue_stuck()
    return requeued.select(
        "message_id",
        "stuck_from",
        "status",
        "attempts",
        "next_attempt_at",
        "last_error",
    )


def outbox_delivery_cycle(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fan out the due tasks, then requeue, claim, decide and confirm; return every message in its final state.

    Send decisions cover only messages claimed in this cycle, so those still held by another sender are unchanged.
    """
    target_dir = target_dir or new_scratch_path(spark, "store")
    new_messages = task_fanout(spark, source_dir, target_dir, as_of).selectExpr(
        "message_id", "true AS is_new"
    )
    processor = OutboxProcessor(Store(spark, target_dir), source_dir, as_of)
    processor.requeue_stuck()
    processor.confirm(processor.decide(processor.claim()).filter("decision = 'send'"))

    claim_counts = (
        current_table(processor.store, source_dir, LOG)
        .filter("operation = 'claim'")
        .groupBy("message_id")
        .count()
    )
    return (
        processor.table.read()
        .join(
            all_tasks(processor.store, source_dir).select("task_id", "task_name"),
            "task_id",
            "left",
        )
        .join(new_messages, "message_id", "left")
        .join(claim_counts, "message_id", "left")
        .selectExpr(
            *outbox.MESSAGE_KEY,
            "message_id",
            "task_name",
            "is_new IS TRUE AS is_new",
            "status",
            "attempts",
            "queued_at",
            "sent_at",
            "next_attempt_at",
            "last_error",
            "coalesce(count, 0) AS claims",
        )
    )


def message_status_replay(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the latest state and attempt counts of every message by replaying the worker log."""
    return outbox.replay_log(current_table(Store(spark, target_dir), source_dir, LOG))


def user_inbox(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, size: int = 50
) -> DataFrame:
    """Build each user's inbox from their most recent messages."""
    return outbox.build_inboxes(
        current_table(Store(spark, target_dir), source_dir, MESSAGES), size
    )


def message_journal(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List all messages for operators, including the task name and excluding the body."""
    store = Store(spark, target_dir)
    return outbox.journal(
        current_table(store, source_dir, MESSAGES), all_tasks(store, source_dir)
    )


def delivered_genres_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    label: str = "Your genres:",
) -> DataFrame:
    """Audit personalisation by extracting the genre list from the rendered message bodies."""
    return outbox.extract_labelled_lists(
        current_table(Store(spark, target_dir), source_dir, MESSAGES), label
    )
