"""The raw zone: deduplicated, unmodified messages from both feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from moodwire.functions.objects import raw_bucket
from moodwire.functions.text import decode_utf8
from moodwire.operators.messages import with_object_key
from moodwire.schemas import (
    FEED_TOPICS,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    TOPIC_MESSAGE_SCHEMA,
)
from moodwire.session import run_concurrently
from moodwire.sources.result_tables import AppendTable

QUARANTINE_DESTINATION = "quarantine"


class RawZone:
    """Raw messages in Parquet, partitioned by topic, with non-text payloads quarantined.

    Objects are stored as rows rather than files, because listing billions of small files would
    cost more than reading them. Each topic is written directly to its own partition directory, so
    consumers of different topics can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TOPIC_MESSAGE_SCHEMA}, destination string"
        partition_cols = ["topic", "destination"]
        self._table = AppendTable(
            spark, path, schema, MESSAGE_KEY, "appended_at", partition_cols
        )

    def land(self, messages: DataFrame) -> int:
        """Append feed messages that are not already stored and return the number written.

        Partitions of topics with no incoming messages are left untouched.
        """
        is_text = decode_utf8(col("payload")).isNotNull()
        destination = when(is_text, raw_bucket(col("topic"))).otherwise(
            QUARANTINE_DESTINATION
        )
        routed_df = messages.withColumn("destination", destination)
        root_table = self._table

        def ingest_topic(topic: str) -> int:
            topic_df = routed_df.filter(col("topic") == topic)
            schema = f"{MESSAGE_SCHEMA}, destination string"
            topic_path = f"{root_table.path}/topic={topic}"
            keys = MESSAGE_KEY[1:]
            table = AppendTable(
                root_table.spark,
                topic_path,
                schema,
                keys,
                "appended_at",
                ["destination"],
            )
            return 0 if topic_df.isEmpty() else table.add(topic_df)

        ingest_tasks = (partial(ingest_topic, topic) for topic in FEED_TOPICS)
        return sum(run_concurrently(messages.sparkSession, *ingest_tasks))

    def messages(self) -> DataFrame:
        """Return the deduplicated messages, excluding quarantined ones."""
        return _exclude_quarantined(self._table.read())

    def stream(self) -> DataFrame:
        """Stream the deduplicated messages, excluding quarantined ones."""
        return _exclude_quarantined(self._table.stream())

    def objects(self) -> DataFrame:
        """Return messages keyed by `bucket` and `object_key`, with `body` and `size_bytes`."""
        return with_object_key(self.messages()).select(
            "bucket",
            "object_key",
            col("payload").cast("string").alias("body"),
            length("payload").cast("bigint").alias("size_bytes"),
        )

    def quarantined(self) -> DataFrame:
        """Return the messages whose payload is NULL or not valid UTF-8."""
        return (
            self._table.read()
            .filter(col("destination") == QUARANTINE_DESTINATION)
            .drop("destination")
        )


def _exclude_quarantined(df: DataFrame) -> DataFrame:
    return df.filter(col("destination") != QUARANTINE_DESTINATION).drop("destination")
