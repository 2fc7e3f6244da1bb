"""Read and publish order messages through Kafka or files.

A location is one of:

* ``kafka://host:9092[,host:9092]/topic``, which needs Spark's Kafka connector on the classpath;
* a directory containing the message log ``order_messages.parquet`` (read-only);
* any other directory, containing files with one JSON message per line.

Every reader returns ``message_id``, ``received_at`` (UTC, without time zone) and ``payload``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from bazaarlens.functions.times import to_utc_timestamp_ntz
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.sizing import repartition_for_parsing
from bazaarlens.schemas import ORDER_MESSAGES, to_ddl
from bazaarlens.streaming.events import event_json

DEFAULT_TOPIC = "orders_topic"
MESSAGE_LOG = "order_messages.parquet"

_OFFSET_BITS = 48
_RUN_HEADER = "publish-run"
_CLOCK_SKEW_TOLERANCE_SECONDS = 300


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Extra connector options come from the query string of its URL."""

    servers: str
    name: str
    options: Mapping[str, str]

    @classmethod
    def parse(cls, location: str) -> Topic | None:
        """Parse ``location`` into a topic, or return None if it is not a Kafka URL."""
        url = urlsplit(str(location))
        if url.scheme != "kafka":
            return None
        if not url.netloc:
            raise ValueError(
                f"{location} names no broker; expected kafka://host:port/topic"
            )
        return cls(
            url.netloc, url.path.strip("/") or DEFAULT_TOPIC, dict(parse_qsl(url.query))
        )

    def source_options(self, streaming: bool) -> dict[str, str]:
        """Return reader options. Offsets default to latest for new streams, earliest for batch."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if streaming else "earliest",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets repeat across partitions, so ids encode both."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        to_utc_timestamp_ntz("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def _from_lines(lines: DataFrame) -> DataFrame:
    """Convert text lines to messages, using a hash as the id and file mtime as the arrival time."""
    return lines.select(
        xxhash64("_metadata.file_path", "value").alias("message_id"),
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("received_at"),
        col("value").cast("binary").alias("payload"),
    )


def _read_source(
    spark: SparkSession, location: str, streaming: bool, options: Mapping
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    if topic := Topic.parse(location):
        kafka_options = {**topic.source_options(streaming), **options}
        return from_kafka_records(
            reader.format("kafka").options(**kafka_options).load()
        )
    reader = reader.options(**options)
    if filesystem.exists(spark, filesystem.join(location, MESSAGE_LOG)):
        # A streaming file source needs a directory or a glob. This glob also matches a single file.
        pattern = filesystem.join(location, "{" + MESSAGE_LOG + "}")
        schema = to_ddl(ORDER_MESSAGES)
        static_df = spark.read.load(pattern, "parquet", schema)
        return repartition_for_parsing(
            reader.load(pattern, "parquet", schema), static_df, "message_id"
        )
    return _from_lines(reader.text(location))


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently available at ``location`` as a batch."""
    return _read_source(spark, location, streaming=False, options={})


def subscribe(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream messages in micro-batches of at most ``batch_limit`` files or Kafka records."""
    limit_option = (
        "maxOffsetsPerTrigger" if Topic.parse(location) else "maxFilesPerTrigger"
    )
    options = {limit_option: batch_limit} if batch_limit else {}
    return _read_source(spark, location, streaming=True, options=options)


def to_kafka_records(events: DataFrame, run_id: str) -> DataFrame:
    """Convert events to unkeyed Kafka records with ``run_id`` in a header."""
    header = struct(lit(_RUN_HEADER).alias("key"), lit(run_id.encode()).alias("value"))
    return events.select(event_json().alias("value"), array(header).alias("headers"))


def filter_by_run_id(records: DataFrame, run_id: str) -> DataFrame:
    """Return the Kafka records whose headers contain ``run_id``."""
    return records.filter(array_contains("headers.value", lit(run_id.encode())))


def _publish_to_topic(events: DataFrame, topic: Topic) -> DataFrame:
    run_id = uuid.uuid4().hex
    start_ms = int(1000 * (time.time() - _CLOCK_SKEW_TOLERANCE_SECONDS))
    to_kafka_records(events, run_id).write.format("kafka").options(
        **topic.sink_options()
    ).save()
    options = topic.source_options(streaming=False) | {
        "startingTimestamp": str(start_ms),
        "startingOffsetsByTimestampStrategy": "latest",
        "includeHeaders": "true",
    }
    recent_records = events.sparkSession.read.format("kafka").options(**options).load()
    return from_kafka_records(filter_by_run_id(recent_records, run_id))


def _publish_to_folder(events: DataFrame, folder: str) -> DataFrame:
    spark = events.sparkSession
    pattern = filesystem.join(filesystem.escape_glob(folder), "part-*")
    existing_files = set(filesystem.glob(spark, pattern))
    events.select(event_json()).write.mode("append").text(folder)
    new_files = [
        file for file in filesystem.glob(spark, pattern) if file not in existing_files
    ]
    return _from_lines(
        spark.read.text([filesystem.escape_glob(file) for file in new_files])
    )


def publish(events: DataFrame, location: str) -> DataFrame:
    """Publish each event as an unkeyed UTF-8 JSON message and return only those messages.

    Messages are read back from ``location``. A directory supports only one publisher at a time.
    """
    topic = Topic.parse(location)
    return (
        _publish_to_topic(events, topic)
        if topic
        else _publish_to_folder(events, location)
    )
