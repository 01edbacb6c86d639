"""Queries over stored news search API responses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.arguments import parse_compact_date, parse_iso_timestamp
from moodwire.functions.text import decode_utf8
from moodwire.functions.times import format_iso_timestamp
from moodwire.jobs.producers import publish_news
from moodwire.jobs.revisions import ArticleHistory
from moodwire.operators import news
from moodwire.operators.grouping import split_by_range
from moodwire.operators.messages import parse_json_messages
from moodwire.plans.inputs import load_scorer
from moodwire.schemas import NEWS_TOPIC
from moodwire.session import create_scratch_folder
from moodwire.sources.tables import read_table
from moodwire.sources.topics import FolderTopics


def filter_articles_by_phrase(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = news.SUBJECT_PHRASES
) -> DataFrame:
    """Return articles whose title or description contains any of `phrases`."""
    matching_articles = news.filter_phrases(
        _read_articles(spark, data_dir), ["title", "description"], phrases
    )
    return matching_articles.select(
        "response_id", "article_no", "url", "title", "description"
    )


def filter_articles_by_time(
    spark: SparkSession,
    data_dir: str,
    start: str = "20240201",
    end: str = "2024-03-01T00:00:00Z",
) -> DataFrame:
    """Return articles published in the backfill range from date `start` to timestamp `end`."""
    time_range = parse_compact_date(start), parse_iso_timestamp(end)
    articles = news.with_published_at(_read_articles(spark, data_dir))
    return news.filter_time_range(articles, "published_at", *time_range).select(
        "response_id",
        "article_no",
        "url",
        "published_at",
        format_iso_timestamp(col("published_at")).alias("published_iso"),
    )


def latest_articles(
    spark: SparkSession, data_dir: str, n: int = news.PAGE_SIZE
) -> DataFrame:
    """Return the `n` latest articles, deduplicated by URL."""
    return news.get_latest_articles(_read_articles(spark, data_dir), n)


def assign_poll_windows(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01T00:00:00Z",
    first_poll: str = "2024-01-15T09:20:00Z",
    period_seconds: int = 3_600,
) -> DataFrame:
    """Count the articles that the initial backfill and each subsequent poll would fetch."""
    schedule = (
        parse_iso_timestamp(start),
        parse_iso_timestamp(first_poll),
        timedelta(seconds=period_seconds),
    )
    articles = news.with_published_at(_read_articles(spark, data_dir))
    windowed_articles = news.poll_windows(articles, "published_at", *schedule)
    return news.count_articles_per_batch(
        windowed_articles, ["batch_no", "window_start", "window_end"]
    )


def poll_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status, article count and publication-time high-water mark."""
    polls = news.parse_polls(read_table(spark, data_dir, "news_responses"))
    return news.summarize_polls(polls).select(
        "response_id",
        "poller_id",
        "succeeded",
        "n_articles",
        "high_water_mark",
        "error_message",
    )


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publication time ranges that need a backfill after failed or truncated polls."""
    return news.find_coverage_gaps(read_table(spark, data_dir, "news_responses"))


def publish_news_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news producer and read its messages back from the topic."""
    output_dir = create_scratch_folder(spark, "publish-news")
    topics = FolderTopics(spark, f"{output_dir}/topics")
    publish_news(read_table(spark, data_dir, "news_responses"), topics, output_dir)
    return parse_json_messages(topics.read(NEWS_TOPIC)).select(
        col("offset_no").alias("response_id"),
        col("partition_no").cast("int").alias("article_no"),
        "topic",
        decode_utf8(col("payload")).alias("message"),
        "title",
        "description",
        "url",
        col("publishedAt").alias("published_at"),
    )


def track_article_revisions(
    spark: SparkSession, data_dir: str, model: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Merge article revisions incrementally and return each version's validity period and label."""
    history = ArticleHistory(spark, create_scratch_folder(spark, "article-history"))
    scorer = load_scorer(spark, data_dir, model)
    for batch in split_by_range(
        read_table(spark, data_dir, "news_responses"), "window_to", n_runs
    ):
        history.merge(batch, scorer)
    return history.versions.read()


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.extract_articles(read_table(spark, data_dir, "news_responses"))
