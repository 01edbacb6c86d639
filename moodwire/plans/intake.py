"""Ingestion queries over topic messages and object arrival notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.functions.objects import object_uri
from moodwire.jobs.arrivals import plan_stages
from moodwire.jobs.intake import crawl_tables, export_news_topic, validate_messages
from moodwire.operators import audits
from moodwire.operators.arrivals import extract_arrivals
from moodwire.schemas import ARTICLE_FIELDS, COMBINED_FILE, OBJECT_KEY
from moodwire.session import create_scratch_folder
from moodwire.sources.csv_files import read_csv_tree
from moodwire.sources.tables import read_table, get_table_path
from moodwire.sources.topics import FolderTopics


def validate_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from both feeds and return each error's location and reason."""
    output_dir = create_scratch_folder(spark, "validate")
    return validate_messages(_read_messages(spark, data_dir), output_dir).drop("raw")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resume offset, redeliveries and offset gaps for each topic partition."""
    return audits.audit_offsets(_read_messages(spark, data_dir))


def reconcile_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages with raw objects to find missing uploads and orphaned objects."""
    arrivals = extract_arrivals(_read_notices(spark, data_dir))
    return audits.reconcile_objects(_read_messages(spark, data_dir), arrivals)


def publication_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from publication to topic ingestion for each feed."""
    return audits.profile_ingestion_lag(_read_messages(spark, data_dir))


def crawl_raw_zone(
    spark: SparkSession, data_dir: str, database: str = "crawled_feeds"
) -> DataFrame:
    """Infer the format and schema of each feed's raw objects and register a catalog table."""
    return crawl_tables(
        _read_messages(spark, data_dir), database, create_scratch_folder(spark, "crawl")
    )


def export_news_topic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the news topic, export its articles to CSV, and read them back."""
    topics = FolderTopics(spark, get_table_path(data_dir, "topic_messages"))
    export_dir = export_news_topic(topics, create_scratch_folder(spark, "export-news"))
    articles = read_csv_tree(spark, export_dir, ARTICLE_FIELDS)
    return articles.withColumnRenamed("publishedAt", "published_at")


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each object arrival to its ordered pipeline stages, flagging unknown buckets."""
    routes = read_table(spark, data_dir, "bucket_routes")
    stages = plan_stages(
        _read_notices(spark, data_dir), routes, create_scratch_folder(spark, "route")
    )
    return stages.select(
        "notice_id", "record_no", "stage_no", *OBJECT_KEY, "stage", "status"
    )


def scoring_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival events for the combined file, each of which triggers a scoring run."""
    arrivals = extract_arrivals(
        _read_notices(spark, data_dir), COMBINED_FILE
    ).distinct()
    uri = object_uri(col("bucket"), col("object_key"))
    return arrivals.select(
        "notice_id", "record_no", "raised_at", "bucket", uri.alias("uri")
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_notices")
