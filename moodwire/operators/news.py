"""News feed operators: parse stored search responses, extract articles and track polling."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    posexplode,
    stack,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from moodwire.functions.json_text import json_string, read_json
from moodwire.functions.numbers import floor_divide
from moodwire.functions.text import has_text, contains_any_phrase
from moodwire.functions.times import parse_iso_timestamp, epoch_hour
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.grouping import get_latest_rows, with_running_aggregates, top_k
from moodwire.schemas import SEARCH_RESPONSE_SCHEMA
from moodwire.session import materialize

# Search phrases that define the monitored subject.
SUBJECT_PHRASES = ("covid vaccine", "coronavirus vaccine")

HTTP_OK = 200
PAGE_SIZE = 100
UNKNOWN_ERROR = "Unknown error"


def parse_polls(responses: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `succeeded`, `articles`, `total_results` and `error_message`.

    A poll succeeded if its status is 200 and its body is a JSON object with an articles array. A
    failed poll has NULL `articles` regardless of its body. Non-object array elements become NULL.
    """
    pages = with_column_no_pushdown(
        responses, "page", read_json(col("body"), SEARCH_RESPONSE_SCHEMA)
    )
    succeeded = (
        col("status_code").eqNullSafe(HTTP_OK) & col("page.articles").isNotNull()
    )
    error_message = coalesce(json_string(col("page.message")), lit(UNKNOWN_ERROR))
    return pages.withColumns(
        {
            "succeeded": succeeded,
            "articles": when(succeeded, col("page.articles")),
            "total_results": col("page.totalResults"),
            "error_message": when(~succeeded, error_message),
        }
    ).drop("body", "page")


def explode_poll_articles(polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per article, with its array index in `article_no`."""
    exploded = polls.select(
        "response_id",
        col("window_to").alias("polled_at"),
        posexplode("articles").alias("article_no", "article"),
    )
    articles = exploded.filter(col("article").isNotNull())
    return articles.select("response_id", "polled_at", "article_no", "article.*")


def extract_articles(responses: DataFrame) -> DataFrame:
    """Extract articles from successful responses. Duplicates are kept; missing fields are NULL."""
    return explode_poll_articles(
        parse_polls(responses.filter(col("status_code") == HTTP_OK))
    )


def with_published_at(articles: DataFrame) -> DataFrame:
    """Parse `publishedAt` into a `published_at` timestamp, which is NULL for invalid input."""
    return with_column_no_pushdown(
        articles, "published_at", parse_iso_timestamp(col("publishedAt"))
    )


def filter_phrases(
    df: DataFrame, columns: Sequence[str], phrases: Sequence[str]
) -> DataFrame:
    """Keep rows where any of `columns` contains any of `phrases`, ignoring ASCII case."""
    return df.filter(
        reduce(or_, (contains_any_phrase(col(column), phrases) for column in columns))
    )


def filter_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows whose timestamp is between `start` and `end`, inclusive."""
    return df.filter(
        col(column).between(_timestamp_literal(start), _timestamp_literal(end))
    )


def get_latest_articles(articles: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Keep the latest article per URL and return the `n` most recent, ranked in `place`."""
    valid_articles = with_published_at(articles.filter(has_text(col("url")))).dropna(
        subset="published_at"
    )
    occurrences = valid_articles.select(
        "url", "published_at", "title", "response_id", "article_no"
    )
    latest = get_latest_rows(
        occurrences, ["url"], "published_at", "response_id", -col("article_no")
    )
    ranked = top_k(latest, n, [desc("published_at"), "url"])
    return ranked.select("place", "url", "published_at", "title")


def poll_windows(
    df: DataFrame,
    column: str,
    start: datetime,
    first_poll: datetime,
    interval: timedelta,
) -> DataFrame:
    """Add the `batch_no`, `window_start` and `window_end` of the poll that covers each timestamp.

    Batch 0 is the backfill from `start` to `first_poll`, and each later batch spans one `interval`.
    Windows are start-inclusive and end-exclusive. Rows before `start` are dropped.
    """
    interval_micros = interval // timedelta(microseconds=1)
    if interval_micros <= 0:
        raise ValueError("the poll period must be positive")
    first_poll_micros = unix_micros(_timestamp_literal(first_poll))
    batch_no = greatest(
        floor_divide(unix_micros(column) - first_poll_micros, interval_micros) + 1,
        lit(0),
    )
    end_micros = first_poll_micros + col("batch_no") * interval_micros
    window_start = when(
        col("batch_no") > 0, timestamp_micros(end_micros - interval_micros)
    )
    return (
        df.filter(col(column) >= _timestamp_literal(start))
        .withColumn("batch_no", batch_no)
        .withColumn("window_start", window_start.otherwise(_timestamp_literal(start)))
        .withColumn("window_end", timestamp_micros(end_micros))
    )


def count_articles_per_batch(
    articles: DataFrame, batch_columns: Sequence[str]
) -> DataFrame:
    """Count articles and distinct URLs per batch."""
    return articles.groupBy(*batch_columns).agg(
        count("*").alias("n_articles"), count_distinct("url").alias("n_urls")
    )


def high_water_mark(articles: Column) -> Column:
    """Return the latest valid publication timestamp in an array of articles."""
    return array_max(transform(articles["publishedAt"], parse_iso_timestamp))


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Add `n_articles` and `high_water_mark` to parsed polls, without a shuffle."""
    n_articles = coalesce(array_size(array_compact("articles")), lit(0)).cast("bigint")
    return polls.withColumns(
        {"n_articles": n_articles, "high_water_mark": high_water_mark(col("articles"))}
    )


def advance_cursors(polls: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Aggregate parsed polls into one cursor per poller. Cursor timestamps never decrease."""
    updates = summarize_polls(polls).select(
        "poller_id",
        lit(1).alias("n_polls"),
        (~col("succeeded")).cast("int").alias("n_failed"),
        "n_articles",
        col("window_to").alias("last_checked"),
        "high_water_mark",
    )
    if cursors is not None:
        updates = updates.unionByName(cursors)
    return updates.groupBy("poller_id").agg(
        *(F.sum(name).alias(name) for name in ("n_polls", "n_failed", "n_articles")),
        *(F.max(name).alias(name) for name in ("last_checked", "high_water_mark")),
    )


def find_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Find each poller's maximal intervals that were requested but not covered by a complete poll.

    A poll is complete if it succeeded and its page contains all reported results. A sweep-line
    algorithm keeps running counts of active polls at each window boundary, which avoids a
    self-join on overlapping windows.
    """
    polls = parse_polls(responses.filter(col("window_from") < col("window_to")))
    total_results = col("total_results")
    has_all_results = total_results.isNull() | (
        total_results.try_cast("double") <= array_size("articles")
    )
    complete_flag = when(col("succeeded") & has_all_results, 1).otherwise(0)
    boundaries = polls.select(
        "poller_id",
        complete_flag.alias("complete"),
        stack(lit(2), "window_from", lit(1), "window_to", lit(-1)).alias("at", "step"),
    )
    deltas = boundaries.groupBy("poller_id", "at").agg(
        F.sum("step").alias("asked_step"),
        F.sum(col("step") * col("complete")).alias("covered_step"),
    )
    window_args = (["poller_id"], epoch_hour(col("at")), ["at"])
    counts = with_running_aggregates(
        materialize(deltas, "poll-borders"),
        *window_args,
        asked=(F.sum, col("asked_step")),
        covered=(F.sum, col("covered_step")),
    )
    n_requested = col("asked")
    n_covered = col("covered")
    in_gap = (n_requested > 0) & (n_covered == 0)
    was_in_gap = (n_requested - col("asked_step") > 0) & (
        n_covered - col("covered_step") == 0
    )
    transitions = counts.filter(in_gap != was_in_gap).select(
        "poller_id", "at", in_gap.alias("opens")
    )
    paired = with_running_aggregates(
        transitions, *window_args, gap_start=(F.max, when(col("opens"), col("at")))
    )
    gap_ends = paired.filter(~col("opens"))
    return gap_ends.select("poller_id", "gap_start", col("at").alias("gap_end"))


def _timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
