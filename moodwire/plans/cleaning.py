"""Queries for cleaning and combining the feeds, and for reading and writing their CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.jobs.arrivals import IncrementalCleaner
from moodwire.jobs.cleaning import clean_feed, combine_cleaned
from moodwire.jobs.intake import register_feed
from moodwire.operators.cleaning import TYPED_POSTS_MAPPING
from moodwire.operators.columns import FieldMapping, apply_mapping
from moodwire.operators.documents import explode_csv_payload
from moodwire.operators.grouping import split_by_range
from moodwire.operators.messages import deduplicate_messages, parse_csv_messages
from moodwire.operators.profiling import profile_csv_columns
from moodwire.schemas import COMBINED_COLUMNS, COMBINED_FILE, FORUM_TOPIC, NEWS_TOPIC
from moodwire.session import create_scratch_folder
from moodwire.sources import csv_exports, csv_files
from moodwire.sources.tables import read_table

RAW_DATABASE = "raw_feeds"


def clean_news_feed(
    spark: SparkSession, data_dir: str, database: str = RAW_DATABASE
) -> DataFrame:
    """Map the raw news table to the three common columns and read back the exported CSV."""
    return _clean_feed(spark, data_dir, NEWS_TOPIC, database)


def clean_forum_feed(
    spark: SparkSession, data_dir: str, database: str = RAW_DATABASE
) -> DataFrame:
    """Map the raw forum table to the three common columns and read back the exported CSV."""
    return _clean_feed(spark, data_dir, FORUM_TOPIC, database)


def combine_clean_files(
    spark: SparkSession, data_dir: str, bucket: str = "feeds-mapped"
) -> DataFrame:
    """Union both feeds' cleaned files, truncate timestamps to dates and read back the export."""
    records = explode_csv_payload(
        _read_bucket_files(spark, data_dir, bucket), "body", COMBINED_COLUMNS
    )
    cleaned = records.select(*COMBINED_COLUMNS)
    output_path = combine_cleaned(cleaned, create_scratch_folder(spark, "combine"))
    return (
        csv_files.read_csv_tree(spark, output_path, COMBINED_COLUMNS)
        if output_path
        else cleaned
    )


def clean_announced_objects(
    spark: SparkSession, data_dir: str, n_runs: int = 2
) -> DataFrame:
    """Build the combined table incrementally from the objects listed in arrival notifications."""
    messages = read_table(spark, data_dir, "topic_messages")
    cleaner = IncrementalCleaner(spark, create_scratch_folder(spark, "clean-announced"))
    notifications = read_table(spark, data_dir, "arrival_notices")
    for batch in split_by_range(notifications, "raised_at", n_runs):
        cleaner.run(batch, messages)
    return cleaner.combined.read().select("object_key", "record_no", *COMBINED_COLUMNS)


def map_typed_posts(
    spark: SparkSession,
    data_dir: str,
    mapping: Sequence[FieldMapping] = TYPED_POSTS_MAPPING,
) -> DataFrame:
    """Parse forum messages into a typed table of posts using a declarative field mapping."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "topic_messages"), FORUM_TOPIC
    )
    records = parse_csv_messages(
        messages, list(dict.fromkeys(field.source for field in mapping))
    )
    return apply_mapping(
        records, mapping, keep=["partition_no", "offset_no", "record_no"]
    )


def infer_csv_column_types(
    spark: SparkSession, data_dir: str, bucket: str = "posts-snapshots"
) -> DataFrame:
    """Infer the type and count missing values for each column of every CSV file in a bucket."""
    return profile_csv_columns(
        _read_bucket_files(spark, data_dir, bucket), ["object_key"]
    )


def export_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the combined items as one standard CSV file and read it back."""
    columns = ["item_id", *COMBINED_COLUMNS]
    output_path = f"{create_scratch_folder(spark, 'single-csv')}/{COMBINED_FILE}"
    csv_exports.export_single_csv(
        read_table(spark, data_dir, "feed_items").select(columns), output_path
    )
    exported = csv_files.read_csv_tree(spark, output_path, columns)
    return exported.withColumn("item_id", col("item_id").cast("bigint"))


def _clean_feed(
    spark: SparkSession, data_dir: str, topic: str, database: str
) -> DataFrame:
    output_dir = create_scratch_folder(spark, "clean")
    register_feed(
        read_table(spark, data_dir, "topic_messages"),
        topic,
        database,
        f"{output_dir}/raw",
    )
    output_path = clean_feed(spark, topic, database, f"{output_dir}/mapped")
    return csv_files.read_csv_tree(spark, output_path, COMBINED_COLUMNS)


def _read_bucket_files(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files").filter(col("bucket") == bucket)
