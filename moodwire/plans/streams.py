"""Queries that stream their input tables to completion and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.scoring import with_sentiment
from moodwire.plans.inputs import load_scorer
from moodwire.schemas import COMBINED_COLUMNS, HOSTED_LOGITS_COLUMN
from moodwire.session import create_scratch_folder
from moodwire.sources.tables import read_table, stream_table
from moodwire.sources.topics import FolderTopics
from moodwire.streaming.arrivals import ArrivalBursts, LandingDelays
from moodwire.streaming.feeds import NewArticles, PollProducer, TopPosts
from moodwire.streaming.messages import (
    CleanCombine,
    Drain,
    LiveChain,
    RefreshDailyCounts,
    Score,
)


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics into the raw zone, storing each message unmodified as one object."""
    job = Drain(spark, create_scratch_folder(spark, "land"))
    job.run(stream_table(spark, data_dir, "topic_messages"))
    return job.raw_zone.objects()


def stream_clean_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the combined table with messages from both feeds."""
    job = CleanCombine(spark, create_scratch_folder(spark, "stream-combine"))
    job.run(stream_table(spark, data_dir, "topic_messages"))
    return job.combined.read().select(*COMBINED_COLUMNS)


def stream_score_items(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Label new rows of the combined table and append them to the enriched table."""
    job = Score(spark, create_scratch_folder(spark, "stream-score"))
    combined = stream_table(spark, data_dir, "feed_items").select(
        "item_id", *COMBINED_COLUMNS
    )
    job.run(combined, load_scorer(spark, data_dir, model))
    return job.enriched()


def stream_refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's daily label counts as new results arrive."""
    job = RefreshDailyCounts(spark, create_scratch_folder(spark, "stream-counts"))
    job.run(
        with_sentiment(
            stream_table(spark, data_dir, "feed_items"), HOSTED_LOGITS_COLUMN
        )
    )
    return job.table.read()


def stream_end_to_end(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Run the full streaming pipeline, from topic messages to daily label counts per feed."""
    job = LiveChain(spark, create_scratch_folder(spark, "live-chain"))
    job.run(
        stream_table(spark, data_dir, "topic_messages"),
        load_scorer(spark, data_dir, model),
    )
    return job.dashboard.read()


def stream_poll_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all articles with the streaming news producer and return each poller's cursor."""
    job = PollProducer(spark, create_scratch_folder(spark, "stream-polls"))
    topics = FolderTopics(spark, f"{job.out}/topics")
    job.run(stream_table(spark, data_dir, "news_responses"), topics)
    return job.cursors.read()


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles returned by overlapping polls."""
    job = NewArticles(spark, create_scratch_folder(spark, "stream-articles"))
    job.run(stream_table(spark, data_dir, "news_responses"))
    return job.articles()


def stream_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each community's top posts as newly fetched posts arrive."""
    job = TopPosts(spark, create_scratch_folder(spark, "stream-top-posts"))
    job.run(stream_table(spark, data_dir, "forum_posts"))
    return job.lists.read()


def stream_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize arrivals into bursts so one cleaning run can cover an entire ingestion run."""
    job = ArrivalBursts(spark, create_scratch_folder(spark, "stream-bursts"))
    routes = read_table(spark, data_dir, "bucket_routes")
    job.run(stream_table(spark, data_dir, "arrival_notices"), routes)
    return job.bursts.read()


def stream_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency between each message's enqueue time and its arrival notice."""
    job = LandingDelays(spark, create_scratch_folder(spark, "stream-delays"))
    messages = stream_table(spark, data_dir, "topic_messages")
    job.run(messages, stream_table(spark, data_dir, "arrival_notices"))
    return job.matches.read()
