"""Utilities for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.session import SHUFFLE_PARTITIONS, get_parallelism
from moodwire.sources.result_tables import VersionedTable

log = logging.getLogger(__name__)

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# Defaults for queries whose state grows with the data. Explicit session settings take precedence.
LARGE_STATE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_FAILURE_CHECK_SECONDS = 1


@dataclass(frozen=True)
class StreamStage:
    """A streaming query that is ready to start. `name` determines its checkpoint directory."""

    name: str
    writer: DataStreamWriter
    large_state: bool = False


class StreamJob:
    """Base class for streaming jobs whose tables and checkpoints share one output directory.

    If `every` is unset, a run processes all available data and returns; the next run resumes from
    the checkpoints. With a trigger interval such as "30 seconds", it runs until stopped. A failed
    micro-batch fails the run and is retried on the next run.
    """

    def __init__(self, spark: SparkSession, out: str, every: str | None = None) -> None:
        self.spark = spark
        self.out = out
        self.every = every

    def _run(self, *steps: list[StreamStage]) -> None:
        """Run `steps`, given in dependency order. The stages within a step are independent."""
        if self.every:
            steps = ([stage for step in steps for stage in step],)
        for step in steps:
            queries: list[StreamingQuery] = []
            try:
                queries.extend(self._start(stage) for stage in step)
                _await_all(queries)
            finally:
                for query in queries:
                    query.stop()
            log.info(
                "finished %s in %s",
                " and ".join(stage.name for stage in step),
                self.out,
            )

    def _start(self, stage: StreamStage) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stage.writer.trigger(**trigger)
        defaults = {SHUFFLE_PARTITIONS: str(get_parallelism(self.spark))}
        with _temporary_session_defaults(
            self.spark, defaults | (LARGE_STATE_CONF if stage.large_state else {})
        ):
            return writer.start(
                checkpointLocation=f"{self.out}/checkpoints/{stage.name}"
            )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to `handler`, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)

    return stream_df.writeStream.foreachBatch(process_batch)


def create_refresh_writer(
    aggregated_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Create a writer that overwrites `table` with the full aggregate after each micro-batch."""
    return for_each_batch(aggregated_df, table.full_refresh).outputMode("complete")


def create_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to Parquet exactly once, using the file sink's commit log."""
    return stream_df.writeStream.format("parquet").option("path", path)


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, polling each in turn so failures are raised promptly."""
    while queries:
        queries = [
            query
            for query in queries
            if not query.awaitTermination(_FAILURE_CHECK_SECONDS)
        ]


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to session config keys that are not already set.

    A query copies the session config when it starts, so they can be reverted right afterwards.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
