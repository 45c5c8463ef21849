from reelwright.operators.outbox import extract_labelled_lists
from reelwright.plans.outbox import (
    message_journal,
    message_status_replay,
    outbox_claim,
    outbox_delivery_cycle,
    outbox_failure_retry,
    outbox_requeue_stuck,
    outbox_send_decision,
)
from tests.builders import ago
from tests.comparison import values


def test_message_lifecycle_through_claim_failure_and_requeue(
    spark, make_source, target_dir
):
    source = make_source(
        outbox_messages=[
            {},
            {"channel": "email"},
            {"status": "sent"},
            {"next_attempt_at": ago(days=-1)},
        ],
        worker_log=[
            {"message_id": message_id}
            for message_id in ("m1", "m1", "m2", "gone", None)
        ],
    )
    claimed_df = outbox_claim(spark, source, target_dir, batch_size=1)
    assert values(claimed_df, "message_id", "batch_no") == [("m0", 1), ("m1", 2)]
    assert outbox_claim(spark, source, target_dir).count() == 0
    assert values(
        outbox_send_decision(spark, source, target_dir),
        "message_id",
        "decision",
        "attempts",
    ) == [
        ("gone", "not_found", None),
        ("m0", "send", 1),
        ("m1", "no_address", 1),
        ("m2", "skip_sent", 0),
    ]
    failed_df = outbox_failure_retry(
        spark, source, target_dir, ago(seconds=-1), error="x" * 300
    )
    assert values(failed_df, "message_id", "next_attempt_at") == [
        ("m0", ago(seconds=-61))
    ]
    assert outbox_claim(spark, source, target_dir, ago(seconds=-61)).count() == 1
    for seconds, expected_count in [(361, 0), (362, 1), (362, 0)]:
        assert (
            outbox_requeue_stuck(
                spark, source, target_dir, ago(seconds=-seconds)
            ).count()
            == expected_count
        )

    statuses = values(
        message_journal(spark, source, target_dir), "message_id", "status"
    )
    assert statuses == [
        ("m0", "pending"),
        ("m1", "dead"),
        ("m2", "sent"),
        ("m3", "pending"),
    ]
    state_df = message_status_replay(spark, source, target_dir).filter(
        "message_id = 'm0'"
    )
    assert values(state_df, "state", "claims", "failures", "requeues", "last_note") == [
        ("pending", 2, 1, 1, "x" * 255)
    ]


def test_retry_backs_off_exponentially_until_max_attempts(spark, make_source):
    source = make_source(
        outbox_messages=[
            {"status": "sending", "attempts": count} for count in (-2, 0, 4, 5, 9999)
        ]
    )
    assert values(
        outbox_failure_retry(spark, source), "attempts", "status", "next_attempt_at"
    ) == [
        (-2, "pending", ago(seconds=-30)),
        (0, "pending", ago(seconds=-30)),
        (4, "pending", ago(seconds=-480)),
        (5, "dead", None),
        (9999, "dead", None),
    ]


def test_extracts_comma_separated_list_after_label(table):
    bodies = ["Genres: a, ,b b,a \nGenres: z", "Genres:", "genres: no"]
    lists_df = extract_labelled_lists(
        table("outbox_messages", [{"body": body} for body in bodies]), "Genres:"
    )
    expected = [("m0", "a, ,b b,a", ["a", "b b", "a"]), ("m1", "", [])]
    assert values(lists_df, "message_id", "genres_text", "genres") == expected
