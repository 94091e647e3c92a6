"""Message topics backed by Apache Kafka or by a folder.

A message has the string columns ``key`` and ``value`` and a string map ``headers``.
"""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docloom.sources.files import Folder

MESSAGE_SCHEMA = "key string, value string, headers map<string, string>"
_KAFKA_SCHEME = "kafka://"


class MessageSink(Protocol):
    def send(self, messages: DataFrame, delivery_id: str) -> DataFrame:
        """Send a batch synchronously and return it with a ``refusal`` column: the rejection reason, or null if accepted.

        An exception means the entire send failed. ``delivery_id`` is an idempotency key for detecting repeated sends.
        """


def _mark_all_accepted(messages: DataFrame) -> DataFrame:
    return messages.withColumn("refusal", F.lit(None).cast("string"))


class Topic(MessageSink, Protocol):
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that sends ``messages`` to the topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once writes. Supports a single producer, using ``writer`` or ``send``."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)

    def send(self, messages: DataFrame, delivery_id: str) -> DataFrame:
        folder = Folder(messages.sparkSession, self.path)
        temp_dir = f".draft-{uuid.uuid4().hex}"
        if not folder.exists(delivery_id):
            messages.select("key", "value", "headers").write.parquet(
                f"{self.path}/{temp_dir}"
            )
            folder.rename(temp_dir, delivery_id)
        return _mark_all_accepted(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._write_options())
        )

    def send(self, messages: DataFrame, delivery_id: str) -> DataFrame:
        to_kafka_records(messages).write.format("kafka").options(
            **self._write_options()
        ).save()
        return _mark_all_accepted(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self._read_options()).load()
        )

    def _write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


@dataclass(frozen=True)
class FilteringTopic:
    """A topic wrapper that rejects messages for which ``refusal`` evaluates to a non-null reason."""

    topic: MessageSink
    refusal: Column

    def send(self, messages: DataFrame, delivery_id: str) -> DataFrame:
        sent_df = self.topic.send(messages.filter(self.refusal.isNull()), delivery_id)
        return sent_df.unionByName(
            messages.withColumn("refusal", self.refusal).filter("refusal IS NOT NULL")
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "headers",
        F.map_entries("headers").cast("array<struct<key: string, value: binary>>"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Kafka allows duplicate header keys; only the first occurrence is kept."""
    unique_headers = F.filter(
        "headers",
        lambda header, index: F.array_position("headers.key", header.key) == index + 1,
    )
    headers = (
        F.map_from_entries(unique_headers).cast("map<string, string>").alias("headers")
    )
    return records.select(
        F.col("key").cast("string"), F.col("value").cast("string"), headers
    )


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port/name`` as a Kafka topic, or any other address as a folder topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address!r}")
    return KafkaTopic(servers, name)
