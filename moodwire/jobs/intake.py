"""Jobs that validate, crawl and export raw topic messages."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, max_by

from moodwire.functions.text import decode_utf8
from moodwire.operators.grouping import top_k
from moodwire.operators.messages import (
    RECORD_KEY,
    deduplicate_messages,
    find_message_errors,
    parse_json_messages,
    raw_articles,
    raw_posts,
)
from moodwire.operators.profiling import (
    TYPES,
    profile_records,
    sniff_records,
    cast_records,
)
from moodwire.schemas import (
    ARTICLE_FIELDS,
    FEED_TOPICS,
    FORUM_TOPIC,
    NEWS_ARTICLES_FILE,
    NEWS_TOPIC,
)
from moodwire.session import materialize, run_concurrently
from moodwire.sources.catalog import register_table
from moodwire.sources.csv_exports import Layout, export_csv
from moodwire.sources.result_tables import VersionedTable
from moodwire.sources.topics import Topics

log = logging.getLogger(__name__)

# Only this many of a feed's most frequent fields become columns. The rest go into one map column.
MAX_TABLE_COLUMNS = 200


def validate_messages(messages: DataFrame, out: str) -> DataFrame:
    """Write both feeds' validation errors to `quarantine`, log the counts and return that table."""
    quarantine = VersionedTable(messages.sparkSession, f"{out}/quarantine")
    quarantine.full_refresh(
        find_message_errors(messages).dropDuplicates([*RECORD_KEY, "problem"])
    )
    errors = quarantine.read()
    for topic, error, count in sorted(
        errors.groupBy("topic", "problem").count().collect()
    ):
        log.info("%s: %d times %s", topic, count, error)
    return errors


def export_news_topic(topics: Topics, out: str, layout: Layout = Layout.FOLDER) -> str:
    """Replay the news topic into a CSV export of articles and return the export path.

    Unparseable messages go to the `unreadable_messages` table with their partition and offset.
    """
    messages = topics.read(NEWS_TOPIC)
    malformed = (
        parse_json_messages(messages).dropna(subset="problem").drop(*ARTICLE_FIELDS)
    )
    quarantine = VersionedTable(messages.sparkSession, f"{out}/unreadable_messages")
    path, quarantine_version = run_concurrently(
        messages.sparkSession,
        lambda: export_csv(
            raw_articles(messages), f"{out}/{NEWS_ARTICLES_FILE}", layout
        ),
        lambda: quarantine.full_refresh(deduplicate_messages(malformed, NEWS_TOPIC)),
    )
    log.info(
        "wrote %s; %d unreadable messages are in %s",
        path,
        quarantine_version.n_rows,
        quarantine.path,
    )
    return path


def register_feed(messages: DataFrame, topic: str, database: str, out: str) -> None:
    """Register one feed's parseable records as `database.topic`, using the feed's known columns.

    Unlike a crawl, this skips schema inference and keeps every value as its raw string.
    """
    parse_records = {NEWS_TOPIC: raw_articles, FORUM_TOPIC: raw_posts}[topic]
    register_table(parse_records(messages), database, topic, out)


def crawl_tables(messages: DataFrame, database: str, out: str) -> DataFrame:
    """Infer each feed's schema from its raw payloads and register it as `database.topic`.

    Returns the profile per topic, format and column. A later crawl overwrites the same tables.
    """
    payloads = deduplicate_messages(messages, *FEED_TOPICS).select(
        "topic", decode_utf8(col("payload")).alias("body")
    )
    records = materialize(sniff_records(payloads, ["topic"]), "raw-records")
    profile_table = VersionedTable(messages.sparkSession, f"{out}/crawled_columns")
    profile_table.full_refresh(profile_records(records, ["topic"]))
    profile = profile_table.read()

    def register_topic(topic: str, column_types: dict[str, str]) -> None:
        topic_records = records.filter(col("topic") == topic)
        typed_records = cast_records(
            topic_records,
            column_types,
            keep_others=len(column_types) == MAX_TABLE_COLUMNS,
        )
        register_table(typed_records, database, topic, out)
        log.info("registered %s.%s with %d columns", database, topic, len(column_types))

    schemas = _table_schemas(profile)
    run_concurrently(
        messages.sparkSession,
        *(partial(register_topic, *entry) for entry in schemas.items()),
    )
    return profile.drop("usual_position")


def _table_schemas(profile: DataFrame) -> dict[str, dict[str, str]]:
    """Return each topic's column types in their usual order, widened to fit both formats."""
    type_rank = array_position(lit(list(TYPES)), col("data_type"))
    columns = profile.groupBy("topic", "column_name").agg(
        max_by("data_type", type_rank).alias("type"),
        max_by("usual_position", "n_objects").alias("position"),
        F.sum("n_objects").alias("n_objects"),
    )
    top_columns = top_k(
        columns, MAX_TABLE_COLUMNS, [desc("n_objects"), "column_name"], ["topic"]
    )
    schemas: dict[str, dict[str, str]] = {}
    for row in sorted(
        top_columns.collect(), key=lambda row: (row.position, row.column_name)
    ):
        schemas.setdefault(row.topic, {})[row.column_name] = row.type
    return schemas
