"""End-to-end pipeline from search responses and forum fetches to the dashboard table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs.producers import (
    SnapshotRevisionTracker,
    Study,
    publish_forum,
    publish_news,
)
from moodwire.models import Scorer
from moodwire.operators.grouping import broadcast_if_small
from moodwire.operators.reports import daily_counts
from moodwire.schemas import ENRICHED_COLUMNS, FEED_TOPICS, MESSAGE_KEY
from moodwire.session import run_concurrently
from moodwire.sources.result_tables import VersionedTable
from moodwire.sources.topics import FolderTopics
from moodwire.streaming.messages import IncrementalPipelineJob

log = logging.getLogger(__name__)


def run_pipeline(
    responses: DataFrame,
    fetches: DataFrame,
    model: Scorer,
    out: str,
    study: Study = Study(),
) -> VersionedTable:
    """Publish, ingest, clean, combine and score both feeds, and return the `daily_counts` table.

    Only messages added since the last run in `out` are ingested and scored, so changing the model
    requires a new output directory. Rerunning after an interruption produces the same tables. If
    the result is empty, an existing dashboard table is left unchanged.
    """
    spark = responses.sparkSession
    topics = FolderTopics(spark, f"{out}/topics")
    run_concurrently(
        spark,
        lambda: publish_news(responses, topics, out, study),
        lambda: publish_forum(fetches, topics, out, study=study),
    )
    IncrementalPipelineJob(spark, out).run(topics.stream(*FEED_TOPICS), model)

    dashboard = VersionedTable(spark, f"{out}/daily_counts")
    counts = daily_counts(read_enriched_rows(spark, out))
    if refresh := dashboard.full_refresh(
        counts, skip_if_empty=dashboard.current() is not None
    ):
        log.info("dashboard refresh %s has %d rows", refresh.refresh_id, refresh.n_rows)
    return dashboard


def read_enriched_rows(spark: SparkSession, out: str) -> DataFrame:
    """Read the pipeline's scored rows, excluding those from superseded top post snapshots."""
    superseded = broadcast_if_small(SnapshotRevisionTracker(spark, out).superseded())
    current = (
        IncrementalPipelineJob(spark, out)
        .enriched()
        .join(superseded, list(MESSAGE_KEY), "left_anti")
    )
    return current.select(*ENRICHED_COLUMNS)
