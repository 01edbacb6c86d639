"""Message topics backed by a Kafka cluster or by a directory that emulates one.

Both backends return the columns `topic, partition_no, offset_no, appended_at, payload`.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.schemas import MESSAGE_SCHEMA, TOPIC_MESSAGE_SCHEMA
from moodwire.session import cached
from moodwire.sources.result_tables import AppendTable
from moodwire.sources.tables import stream_parquet

KAFKA_SCHEME = "kafka://"
BATCH_MESSAGES_PER_CORE = 500_000


class Topics(Protocol):
    """Interface for publishing and consuming keyless messages."""

    def publish(self, topic: str, messages: DataFrame) -> int:
        """Publish messages, which must be distinct, to a topic and return the number sent."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics, starting from the earliest offsets."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream the topics, starting from the earliest offsets."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by Parquet files.

    There is no broker to assign offsets, so messages keep the partition and offset set by their
    producer. This makes publishing idempotent.
    """

    spark: SparkSession
    path: str

    def publish(self, topic: str, messages: DataFrame) -> int:
        topic_path = f"{self.path}/topic={topic}"
        keys = ["partition_no", "offset_no"]
        table = AppendTable(
            self.spark, topic_path, MESSAGE_SCHEMA, keys, time_column="appended_at"
        )
        return table.add_distinct(messages)

    def read(self, *topics: str) -> DataFrame:
        messages = self.spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(self.path)
        return messages.filter(col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        return stream_parquet(self.spark, self.path, TOPIC_MESSAGE_SCHEMA).filter(
            col("topic").isin(*topics)
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics backed by Kafka. Requires Spark's Kafka connector; delivery is at-least-once."""

    spark: SparkSession
    servers: str

    def publish(self, topic: str, messages: DataFrame) -> int:
        with cached(messages.select(col("payload").alias("value"))) as records:
            writer = records.write.format("kafka").option(
                "kafka.bootstrap.servers", self.servers
            )
            writer.save(topic=topic)
            return records.count()

    def read(self, *topics: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(*topics))
        return from_kafka_records(reader.load())

    def stream(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(*topics)
        )
        batch_size = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", batch_size).load()
        )

    def read_options(self, *topics: str) -> dict[str, str]:
        """Return Kafka source options. `minPartitions` splits skewed partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Return `KafkaTopics` for `kafka://host:port[,host:port]`, otherwise `FolderTopics`."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, location)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )
