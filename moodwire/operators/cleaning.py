"""Map both feeds to a common three-column schema, without altering text or deduplicating."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.functions.times import (
    format_date,
    format_timestamp,
    parse_iso_timestamp,
    utc_date,
)
from moodwire.operators.columns import FieldMapping, apply_mapping, find_column, quoted
from moodwire.operators.messages import ITEM_SOURCE_FIELDS, feed_items
from moodwire.schemas import DATE_COLUMN

DAY_PATTERN = "yyyy/MM/dd"

NEWS_MAPPING = tuple(
    FieldMapping(key, column) for column, (key, _) in ITEM_SOURCE_FIELDS.items()
)
POSTS_MAPPING = tuple(
    FieldMapping(name, column) for column, (_, name) in ITEM_SOURCE_FIELDS.items()
)
TYPED_POSTS_MAPPING = (
    FieldMapping("id", "post_id"),
    FieldMapping("title", "title"),
    FieldMapping("author", "author"),
    FieldMapping("score", "score", "bigint"),
    FieldMapping("number_of_comments", "n_comments", "bigint"),
    FieldMapping("upvote_ratio", "upvote_ratio", "double"),
    FieldMapping("time", "posted_at", "timestamp"),
    FieldMapping("subreddit_id", "community"),
)


def clean_news(articles: DataFrame) -> DataFrame:
    """Map each article's link, description and publication time to the common schema."""
    return apply_mapping(articles, NEWS_MAPPING)


def clean_posts(posts: DataFrame) -> DataFrame:
    """Map each post's link, title and time to the common schema."""
    return apply_mapping(posts, POSTS_MAPPING)


def combine_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the cleaned feeds by column name and format their timestamps as dates."""
    return format_dates(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    )


def combine_messages(messages: DataFrame) -> DataFrame:
    """Build the combined rows directly from both feeds' raw messages, keeping each record's key."""
    return format_dates(feed_items(messages))


def format_dates(
    df: DataFrame, column: str = DATE_COLUMN, pattern: str = DAY_PATTERN
) -> DataFrame:
    """Reformat ISO 8601 strings in UTC (NULL if unparseable). No-op if the column is missing."""
    name = find_column(df, column)
    if name is None:
        return df
    timestamp = parse_iso_timestamp(col(quoted(name)))
    if pattern == DAY_PATTERN:
        return df.withColumn(name, format_date(utc_date(timestamp)))
    return df.withColumn(name, format_timestamp(timestamp, pattern))
