"""Read and write event topics, either on a Kafka cluster or as folders of JSON Lines files.

The Kafka functions require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from reelwright.functions.common import page_number
from reelwright.operators.skew import max_group_rows
from reelwright.session import configure, iter_partitions

PUBLISHED_RECORD_SCHEMA = "topic STRING, request_id STRING, record_key STRING, sequence_no BIGINT, record_value STRING"


def kafka_stream(
    spark: SparkSession, servers: str, topics: Iterable[str], batch_size: int = 200_000
) -> DataFrame:
    """Stream topics from their earliest offsets, using the ``topic_records`` schema."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(batch_size),
    }
    return from_kafka_rows(
        configure(spark).readStream.format("kafka").options(**options).load()
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename and decode the Kafka connector's columns to match the ``topic_records`` schema."""
    return kafka_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS appended_at",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )


def write_kafka(records: DataFrame, servers: str) -> None:
    """Send each record to its topic, in ``sequence_no`` order within each key."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    for batch in iter_send_batches(records):
        kafka_df = batch.selectExpr(
            "topic", "record_key AS key", "record_value AS value"
        )
        kafka_df.write.format("kafka").options(**options).save()


def iter_send_batches(records: DataFrame) -> Iterator[DataFrame]:
    """Yield batches to send sequentially. Within a batch, each key's records are sorted in a single partition.

    The first batch holds nearly all records. A hot key that exceeds the per-task row limit continues in the next.
    """
    chunk_no = _sequence_chunk(records)
    yield _sort_by_key(records.filter(chunk_no == 1))
    yield from map(
        _sort_by_key, iter_partitions(records.filter(chunk_no > 1), chunk_no)
    )


def write_topic_files(records: DataFrame, folder: str) -> None:
    """Write one subfolder of JSON Lines files per topic. Records are sorted by key when read in file name order.

    Each key is written to one file, unless it exceeds the per-task row limit and continues in the next.
    """
    _sort_by_key(records).write.partitionBy("topic").json(folder)


def read_topic_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_topic_files``."""
    records = spark.read.schema(PUBLISHED_RECORD_SCHEMA).json(folder)
    return records.select(
        "topic", "request_id", "record_key", "sequence_no", "record_value"
    )


def _sequence_chunk(records: DataFrame) -> Column:
    return page_number("sequence_no", max_group_rows(records))


def _sort_by_key(records: DataFrame) -> DataFrame:
    partitioned = records.repartitionByRange(
        "topic", "record_key", _sequence_chunk(records)
    )
    return partitioned.sortWithinPartitions("topic", "record_key", "sequence_no")
