"""Forum feed operators: extract posts, track their latest state and rank them per community."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    create_map,
    desc_nulls_last,
    lag,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    size,
    struct,
)

from moodwire.functions.text import author_name
from moodwire.functions.times import epoch_to_timestamp, parse_compact_date
from moodwire.operators.grouping import get_latest_rows, top_k

# Maximum number of posts in a community's top list.
TOP_POSTS = 300

SNAPSHOT_KEY = ("run_date", "subreddit_id")

_CURRENT_VALUE_COLUMNS = ("title", "author", "score", "num_comments", "subreddit_id")


def extract_posts(fetches: DataFrame) -> DataFrame:
    """Derive the snapshot columns `time`, `number_of_comments` and `author` for fetched posts."""
    return fetches.withColumns(
        {
            "author": author_name(col("author")),
            "time": epoch_to_timestamp(col("created_utc")),
        }
    ).withColumnRenamed("num_comments", "number_of_comments")


def get_latest_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return the latest fetch of each post, with `id`, `fetched_at` and `columns` (default: all)."""
    if columns:
        fetches = fetches.select("id", "fetched_at", *columns)
    return get_latest_rows(fetches, ["id"], "fetched_at")


def filter_community(fetches: DataFrame, subreddit_id: str) -> DataFrame:
    """Return the latest fetch of each post that currently belongs to the given community.

    Full rows are read only for that community. Other rows contribute just `id` and `fetched_at`,
    which are used to exclude posts later fetched under a different community.
    """
    latest = get_latest_fetches(fetches.filter(col("subreddit_id") == subreddit_id))
    other_fetches = fetches.filter(col("subreddit_id") != subreddit_id)
    other_fetch_times = other_fetches.groupBy("id").agg(
        F.max("fetched_at").alias("elsewhere_at")
    )
    is_current = col("elsewhere_at").isNull() | (
        col("elsewhere_at") < col("fetched_at")
    )
    return (
        latest.join(other_fetch_times, "id", "left")
        .filter(is_current)
        .drop("elsewhere_at")
    )


def score_sort_order() -> list[Column]:
    """Return the top list sort order: score descending with NULLs last, then `id` ascending."""
    return [desc_nulls_last("score"), asc("id")]


def top_posts(
    posts: DataFrame, k: int = TOP_POSTS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` posts by score (NULLs last, ties by `id`), ranked from 1 in `place`."""
    return top_k(posts, k, score_sort_order(), per)


def has_valid_run_date() -> Column:
    """Return whether `run_date` is a valid eight-digit date. Never NULL."""
    return parse_compact_date(col("run_date")).isNotNull()


def build_top_lists(fetches: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """Return the top `k` posts per community and valid run date, by their latest fetch in the run."""
    latest_per_run = get_latest_rows(
        fetches.filter(has_valid_run_date()), ["run_date", "id"], "fetched_at"
    )
    return top_posts(latest_per_run, k, SNAPSHOT_KEY)


def compute_top_list_churn(top_lists: DataFrame) -> DataFrame:
    """Compare each top list with the same community's previous one.

    Top lists are bounded in size, so each is collected into a map of post ID to score. This allows
    the comparison to use `lag` instead of a self-join.
    """
    scores = map_from_entries(collect_list(struct("id", "score")))
    community_window = Window.partitionBy("subreddit_id").orderBy("run_date")
    with_previous = (
        top_lists.groupBy(*SNAPSHOT_KEY)
        .agg(scores.alias("now"))
        .withColumns(
            {
                "previous_run_date": lag("run_date").over(community_window),
                "before": coalesce(lag("now").over(community_window), create_map()),
            }
        )
    )
    n_retained = size(array_intersect(map_keys("now"), map_keys("before"))).cast(
        "bigint"
    )
    score_deltas = map_values(
        map_zip_with("now", "before", lambda _, current, previous: current - previous)
    )
    score_gain = aggregate(
        array_compact(score_deltas), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return with_previous.withColumn("n_kept", n_retained).select(
        "subreddit_id",
        "run_date",
        "previous_run_date",
        (size("now") - col("n_kept")).alias("n_entered"),
        "n_kept",
        (size("before") - col("n_kept")).alias("n_left"),
        score_gain.alias("score_gain"),
    )


def current_posts(fetches: DataFrame) -> DataFrame:
    """Return one row per post with its latest values and its first and last fetch timestamps."""
    fetch_times = (
        col("fetched_at").alias(name)
        for name in ("first_fetched_at", "last_fetched_at")
    )
    return merge_states(fetches.select("id", *_CURRENT_VALUE_COLUMNS, *fetch_times))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge `current_posts` rows into one per post, regardless of row order or duplicates."""
    merged = states.groupBy("id").agg(
        max_by(struct(*_CURRENT_VALUE_COLUMNS), "last_fetched_at").alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return merged.select("id", "latest.*", "first_fetched_at", "last_fetched_at")
