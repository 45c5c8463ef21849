import pytest
from pyspark.errors import StreamingQueryException

from reelwright.sources.event_tables import quarantine, read_topic_events
from reelwright.sources.store import Store
from reelwright.streaming.topic_load import (
    PAUSES_TABLE,
    load_topics,
    stream_load_pause_resume,
)
from tests.builders import record
from tests.comparison import values

REPORT_COLUMNS = (
    "topic",
    "partition_no",
    "paused",
    "last_offset",
    "records",
    "rejected",
    "stored_events",
)

pytestmark = pytest.mark.usefixtures("few_tasks")


def records(
    topic: str, *positions: tuple[int, int], broken: tuple[int, ...] = ()
) -> list[dict]:
    """Build one record per (offset, partition) pair, with malformed JSON at the offsets in ``broken``."""
    return [
        record(topic, offset, request_id=f"{offset}/{partition}")
        | {"partition_no": partition}
        | ({"record_value": "{"} if offset in broken else {})
        for offset, partition in positions
    ]


def test_topic_pauses_independently_at_first_bad_batch_and_resumes_from_last_offsets(
    spark, deliver, target_dir
):
    views = records(
        "views",
        (0, 0),
        (0, 1),
        (5, 0),
        (5, 1),
        (70, 0),
        (70, 2),
        (900, 1),
        broken=(5, 70),
    )
    source = deliver(
        topic_records=[
            *views[::-1],
            *views[:3],
            *records("clicks", (3, 0)),
            *records("other", (0, 0)),
        ]
    )
    store = Store(spark, target_dir)
    report_df = load_topics(store, source, {"views": 1, "clicks": 0}, batch_size=3)
    assert values(report_df, *REPORT_COLUMNS) == [
        ("clicks", 0, False, 3, 1, 0, 1),
        ("views", 0, True, 5, 2, 1, 2),
        ("views", 1, True, 0, 1, 0, 2),
        ("views", 2, True, None, 0, 0, 2),
    ]
    assert values(store.read(PAUSES_TABLE), "rejection", "first_offset") == [
        ("not_object", n) for n in (5, 70, 70)
    ]
    assert values(quarantine(store).read(), "offset_no") == [5]

    deliver(topic_records=[*views, *records("views", (901, 1))])
    report_df = load_topics(store, source, {"views": 3}, batch_size=3)
    assert values(report_df, *REPORT_COLUMNS[1:]) == [
        (0, False, 70, 3, 2, 4),
        (1, False, 901, 4, 1, 4),
        (2, False, 70, 1, 1, 4),
    ]
    assert values(quarantine(store).read(), "offset_no") == [5, 5, 70, 70]


def test_crash_does_not_pause_topic_or_duplicate_records(
    spark, deliver, target_dir, monkeypatch
):
    source = deliver(
        topic_records=records("views", (0, 0), (1, 0), (2, 0), broken=(1,))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "merge_appends", lambda *_: 1 / 0)
        load_topics(Store(spark, target_dir), source, {"views": None}, batch_size=2)
    store = Store(spark, target_dir)
    assert values(read_topic_events(store), "request_id") == ["0/0"]
    assert values(
        load_topics(store, source, {"views": None}, batch_size=2), *REPORT_COLUMNS[2:]
    ) == [(False, 2, 3, 1, 2)]


def test_load_returns_report_when_no_batch_commits(spark, deliver):
    source = deliver(topic_records=records("clicks", (0, 4), broken=(0,)))
    report_df = stream_load_pause_resume(spark, source, resume=False)
    assert values(report_df, "stage_no", *REPORT_COLUMNS) == [
        (1, "clicks", 4, True, None, 0, 0, 0)
    ]
