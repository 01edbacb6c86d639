"""Streaming jobs that ingest, combine and score topic messages and aggregate daily counts."""

from functools import cached_property

from pyspark.sql import DataFrame

from moodwire.models import Scorer
from moodwire.operators.cleaning import combine_messages
from moodwire.operators.messages import RECORD_KEY, find_message_errors
from moodwire.operators.reports import daily_counts
from moodwire.operators.scoring import enrich_sentiment
from moodwire.schemas import LABEL_COLUMN
from moodwire.sources.filesystem import HadoopPath
from moodwire.sources.raw_zone import RawZone
from moodwire.sources.result_tables import AppendTable, VersionedTable
from moodwire.sources.tables import stream_parquet
from moodwire.streaming.runner import (
    StreamStage,
    StreamJob,
    create_append_writer,
    for_each_batch,
    create_refresh_writer,
)

_COMBINED_SCHEMA = """topic string, partition_no bigint, offset_no bigint, record_no int,
    appended_at timestamp, url string, public_post_comments string, published_date string"""
_DAILY_COUNTS_SCHEMA = "published_date string, sentiments string, n_items bigint"


class Drain(StreamJob):
    """Ingests feed messages into the raw zone, deduplicating arbitrarily late redeliveries."""

    @property
    def raw_zone(self) -> RawZone:
        return RawZone(self.spark, f"{self.out}/raw")

    def stage(self, messages: DataFrame, name: str = "land") -> StreamStage:
        return StreamStage(name, for_each_batch(messages, self.raw_zone.land))

    def run(self, messages: DataFrame, name: str = "land") -> None:
        """Ingest a stream. Each subscription writing to the same raw zone needs a unique `name`."""
        self._run([self.stage(messages, name)])


class CleanCombine(StreamJob):
    """Appends the articles and posts in new messages to the combined table."""

    @property
    def combined(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.out}/combined",
            _COMBINED_SCHEMA,
            RECORD_KEY,
            "appended_at",
        )

    def run(self, messages: DataFrame) -> None:
        self._run(
            [
                StreamStage(
                    "combine",
                    for_each_batch(combine_messages(messages), self.combined.add),
                )
            ]
        )


class Score(StreamJob):
    """Adds sentiment labels to incoming combined rows. Stateless; each row is scored only once."""

    @property
    def path(self) -> str:
        return f"{self.out}/enriched"

    def enriched(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def run(self, combined_df: DataFrame, model: Scorer) -> None:
        self._run(
            [
                StreamStage(
                    "score",
                    create_append_writer(
                        enrich_sentiment(combined_df, model), self.path
                    ),
                )
            ]
        )


class IncrementalPipelineJob(StreamJob):
    """Ingests, cleans and scores only the messages received since the last run."""

    def enriched(self) -> DataFrame:
        """Return the labelled rows with their record keys."""
        schema = f"{_COMBINED_SCHEMA}, {LABEL_COLUMN} string"
        return self.spark.read.schema(schema).parquet(f"{self.out}/enriched")

    def run(self, messages: DataFrame, model: Scorer) -> None:
        ingestion_job = Drain(self.spark, self.out)
        labelled_df = enrich_sentiment(
            combine_messages(ingestion_job.raw_zone.stream()), model
        )
        scoring_stage = StreamStage(
            "score", create_append_writer(labelled_df, f"{self.out}/enriched")
        )
        self._run([ingestion_job.stage(messages)], [scoring_stage])


class RefreshDailyCounts(StreamJob):
    """Overwrites the dashboard table after each micro-batch. State is one row per day and label."""

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.out}/daily_counts", _DAILY_COUNTS_SCHEMA
        )

    def run(self, enriched_df: DataFrame) -> None:
        self._run(
            [
                StreamStage(
                    "refresh",
                    create_refresh_writer(daily_counts(enriched_df), self.table),
                )
            ]
        )


class LiveChain(StreamJob):
    """Ingests, cleans, scores and aggregates both feeds; each step reads the previous one's output.

    Ingestion deduplicates redeliveries, so downstream steps are exactly-once without tracking keys.
    """

    @cached_property
    def dashboard(self) -> VersionedTable:
        schema = f"topic string, {_DAILY_COUNTS_SCHEMA}"
        return VersionedTable(self.spark, f"{self.out}/daily_counts", schema)

    def quarantine(self) -> DataFrame:
        """Return the errors found in ingested messages. Non-text payloads stay in the raw zone."""
        return self.spark.read.parquet(f"{self.out}/quarantine")

    def run(self, messages: DataFrame, model: Scorer) -> None:
        ingestion_job = Drain(self.spark, self.out)
        raw_df = ingestion_job.raw_zone.stream()
        labelled_df = enrich_sentiment(combine_messages(raw_df), model)
        enriched_path = Score(self.spark, self.out).path
        # Create the sink's commit log directory up front so the reader only sees committed files.
        HadoopPath(self.spark, f"{enriched_path}/_spark_metadata").make_folder()
        enriched_df = stream_parquet(self.spark, enriched_path, labelled_df.schema)

        self._run(
            [ingestion_job.stage(messages)],
            [
                StreamStage("score", create_append_writer(labelled_df, enriched_path)),
                StreamStage(
                    "quarantine",
                    create_append_writer(
                        find_message_errors(raw_df), f"{self.out}/quarantine"
                    ),
                ),
            ],
            [
                StreamStage(
                    "refresh",
                    create_refresh_writer(
                        daily_counts(enriched_df, per=["topic"]), self.dashboard
                    ),
                )
            ],
        )
