"""Serialization, parsing and validation of queue messages for the news and forum feeds.

A news message is a JSON object containing one article. A forum message is a CSV document
containing a snapshot of one community's top posts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from moodwire.functions.csv_text import (
    csv_fields,
    parse_csv_header,
    format_csv_line,
    split_csv_records,
)
from moodwire.functions.json_text import json_object, read_json
from moodwire.functions.numbers import decimal_text, floor_divide
from moodwire.functions.objects import build_object_key, raw_bucket
from moodwire.functions.text import null_if_empty, encode_utf8, decode_utf8
from moodwire.functions.times import (
    format_iso_timestamp,
    parse_compact_date,
    parse_iso_timestamp,
)
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.documents import (
    explode_csv_payload,
    field,
    matches_header_field_count,
)
from moodwire.operators.grouping import concat_ordered_by_key
from moodwire.operators.posts import SNAPSHOT_KEY
from moodwire.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_FIELDS,
    DATE_COLUMN,
    FEED_TOPICS,
    FORUM_TOPIC,
    MESSAGE_KEY,
    NEWS_TOPIC,
    POST_FIELDS,
    TEXT_COLUMN,
)

RECORD_KEY = (*MESSAGE_KEY, "record_no")

# A forum message's offset is its run date followed by a six-digit snapshot revision.
_REVISIONS_PER_RUN = 1_000_000

# Maps each common column to its source fields: (news JSON key, forum CSV header name).
ITEM_SOURCE_FIELDS = {
    "url": ("url", "url"),
    TEXT_COLUMN: ("description", "title"),
    DATE_COLUMN: ("publishedAt", "time"),
}


def to_json_messages(articles: DataFrame) -> DataFrame:
    """Build one message per article, with `article_no` as partition and `response_id` as offset."""
    return articles.select(
        col("article_no").cast("bigint").alias("partition_no"),
        col("response_id").alias("offset_no"),
        col("polled_at").alias("appended_at"),
        encode_utf8(json_object(*ARTICLE_FIELDS)).alias("payload"),
    )


def encode_snapshots_as_csv(snapshots: DataFrame) -> DataFrame:
    """Serialize each snapshot in rank order as a CSV `message` with a header, and add `n_posts`."""
    values = {name: col(name) for name in POST_FIELDS} | {
        "upvote_ratio": decimal_text(col("upvote_ratio")),
        "time": format_iso_timestamp(col("time"), separator=" "),
    }
    n_posts = count("*").alias("n_posts")
    csv_bodies = concat_ordered_by_key(
        snapshots,
        SNAPSHOT_KEY,
        ["place"],
        format_csv_line(*values.values()),
        also=[n_posts],
    )
    message = concat(lit(",".join(POST_FIELDS) + "\n"), "joined")
    return csv_bodies.select(*SNAPSHOT_KEY, "n_posts", message.alias("message"))


def snapshot_partition_and_offset() -> list[Column]:
    """Return a snapshot's partition (community ID hash) and offset (run date and `revision`)."""
    run_date = col("run_date").cast("bigint")
    return [
        shiftrightunsigned(xxhash64("subreddit_id"), 1).alias("partition_no"),
        (run_date * _REVISIONS_PER_RUN + col("revision")).alias("offset_no"),
    ]


def to_csv_messages(documents: DataFrame) -> DataFrame:
    """Build one message per snapshot `revision`."""
    run_date = parse_compact_date(col("run_date"))
    return documents.select(
        *snapshot_partition_and_offset(),
        parse_iso_timestamp(run_date.cast("string")).alias("appended_at"),
        encode_utf8(col("message")).alias("payload"),
    )


def from_csv_messages(messages: DataFrame) -> DataFrame:
    """Invert `to_csv_messages`, returning each snapshot's run date, community, size and CSV text."""
    documents = messages.withColumn("message", decode_utf8(col("payload")))
    first_post = csv_fields(get("records", 1))
    run_date = floor_divide(col("offset_no"), _REVISIONS_PER_RUN)
    return documents.withColumn("records", split_csv_records(col("message"))).select(
        format_string("%08d", run_date).alias("run_date"),
        get(first_post, POST_FIELDS.index("subreddit_id")).alias("subreddit_id"),
        "topic",
        (size("records") - 1).cast("bigint").alias("n_posts"),
        "message",
    )


def deduplicate_messages(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics and drop duplicate deliveries."""
    return messages.filter(col("topic").isin(*topics)).dropDuplicates(list(MESSAGE_KEY))


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered records, returning the topic and the given columns.

    Reports deduplicate after parsing so that only a few small columns are shuffled, not payloads.
    """
    return records.select(*RECORD_KEY, *columns).distinct().drop(*RECORD_KEY[1:])


def with_object_key(messages: DataFrame) -> DataFrame:
    """Filter to feed messages and add their destination `bucket` and `object_key`."""
    return messages.filter(col("topic").isin(*FEED_TOPICS)).withColumns(
        {
            "bucket": raw_bucket(col("topic")),
            "object_key": build_object_key(*map(col, MESSAGE_KEY)),
        }
    )


def parse_json_messages(messages: DataFrame, schema: str = ARTICLE_SCHEMA) -> DataFrame:
    """Parse JSON payloads into one column per schema field, with any parse error in `problem`."""
    text = decode_utf8(col("payload"))
    parsed = with_column_no_pushdown(messages, "parsed", read_json(text, schema))
    error = _payload_error(text).when(col("parsed").isNull(), "not_json_object")
    return parsed.select(*messages.columns, "parsed.*", error.alias("problem"))


def parse_csv_messages(
    messages: DataFrame, columns: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Return one row per well-formed CSV record, with `record_no` and `columns` as strings."""
    documents = messages.withColumn("payload", decode_utf8(col("payload")))
    return explode_csv_payload(documents, "payload", columns)


def raw_articles(messages: DataFrame) -> DataFrame:
    """Return the four article fields of each deduplicated news message that is a JSON object."""
    parsed = parse_json_messages(deduplicate_messages(messages, NEWS_TOPIC))
    return parsed.filter(col("problem").isNull()).select(*ARTICLE_FIELDS)


def raw_posts(messages: DataFrame) -> DataFrame:
    """Return the ten string fields of each well-formed record in the deduplicated forum messages."""
    return parse_csv_messages(deduplicate_messages(messages, FORUM_TOPIC)).select(
        *POST_FIELDS
    )


def parse_feed_records(messages: DataFrame, strict_header: bool = False) -> DataFrame:
    """Parse both feeds in one pass, returning one row per record or unparseable message.

    A parsed record has its URL, text and timestamp string in the three common columns and a NULL
    `problem`. `raw` holds the CSV record's bytes, or otherwise the full payload. A CSV header
    missing one of the three columns is an error only with `strict_header`; without it, that column
    is NULL.

    This is stateless and does not shuffle, so redelivered messages produce duplicate rows.
    """
    is_news = col("topic") == NEWS_TOPIC
    text = col("text")
    feed_messages = messages.filter(col("topic").isin(*FEED_TOPICS))
    decoded = feed_messages.withColumn("text", decode_utf8(col("payload"))).withColumns(
        {
            "article": when(is_news, read_json(text, ARTICLE_SCHEMA)),
            "header": when(~is_news, parse_csv_header(text)),
        }
    )
    error = _payload_error(text).when(
        is_news & col("article").isNull(), "not_json_object"
    )
    if strict_header:
        required_columns = lit(
            [csv_name for _, csv_name in ITEM_SOURCE_FIELDS.values()]
        )
        has_required_columns = array_size(
            array_except(required_columns, "header")
        ).eqNullSafe(0)
        error = error.when(~is_news & ~has_required_columns, "bad_header")

    is_valid_csv = ~is_news & col("problem").isNull()
    lines = posexplode_outer(when(is_valid_csv, split_csv_records(text))).alias(
        "line_no", "record"
    )
    records = (
        decoded.withColumn("problem", error)
        .withColumn("whole", when(~is_valid_csv, col("payload")))
        .select("*", lines)
        .filter(~is_valid_csv | (col("line_no") > 0))
    )
    values = (
        when(is_news, null_if_empty(col("article")[json_key]))
        .otherwise(field(csv_name))
        .alias(column)
        for column, (json_key, csv_name) in ITEM_SOURCE_FIELDS.items()
    )
    field_count_error = when(
        col("record").isNotNull() & ~matches_header_field_count(), "wrong_field_count"
    )
    return with_column_no_pushdown(records, "fields", csv_fields(col("record"))).select(
        *MESSAGE_KEY,
        coalesce(col("line_no") - 1, lit(0)).alias("record_no"),
        "appended_at",
        *values,
        coalesce("problem", field_count_error).alias("problem"),
        coalesce(encode_utf8(col("record")), "whole").alias("raw"),
    )


def feed_items(messages: DataFrame) -> DataFrame:
    """Return the articles and posts that `parse_feed_records` parses without errors."""
    return (
        parse_feed_records(messages)
        .filter(col("problem").isNull())
        .drop("problem", "raw")
    )


def find_message_errors(messages: DataFrame) -> DataFrame:
    """Return one row per error, with the record key, error code in `problem` and bytes in `raw`.

    An unparseable message or record produces one error. A parsed record produces one each for a
    missing URL, missing text, and a missing or invalid timestamp.
    """
    field_errors = array(
        when(col("url").isNull(), "missing_url"),
        when(col(TEXT_COLUMN).isNull(), "missing_text"),
        when(parse_iso_timestamp(col(DATE_COLUMN)).isNull(), "unreadable_time"),
    )
    errors = when(col("problem").isNull(), field_errors).otherwise(array("problem"))
    records = parse_feed_records(messages, strict_header=True)
    exploded = records.select(*RECORD_KEY, explode(errors).alias("problem"), "raw")
    return exploded.filter(col("problem").isNotNull())


def _payload_error(text: Column) -> Column:
    return when(col("payload").isNull(), "null_payload").when(text.isNull(), "bad_utf8")
