"""Queries over the fetched forum posts."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs.producers import PostSnapshots, publish_forum
from moodwire.jobs.serving import upsert_posts
from moodwire.operators import posts
from moodwire.operators.grouping import split_by_range
from moodwire.operators.messages import from_csv_messages
from moodwire.operators.words import find_frequent_words
from moodwire.schemas import FORUM_TOPIC, POST_FIELDS
from moodwire.session import create_scratch_folder
from moodwire.sources.tables import read_table
from moodwire.sources.topics import FolderTopics


def community_top_posts(
    spark: SparkSession,
    data_dir: str,
    community: str = "t5_hub00",
    k: int = posts.TOP_POSTS,
) -> DataFrame:
    """Return a community's all-time top `k` posts, ranked by latest score."""
    community_posts = posts.filter_community(_read_fetches(spark, data_dir), community)
    top_posts = posts.extract_posts(posts.top_posts(community_posts, k))
    return top_posts.select("place", *POST_FIELDS).drop("subreddit_id")


def write_post_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a top-posts snapshot per run date, rerun the latest date, and read the table back."""
    fetches = _read_fetches(spark, data_dir)
    snapshots = PostSnapshots(spark, create_scratch_folder(spark, "post-snapshots"))
    run_dates, _ = snapshots.save(fetches)
    if run_dates:
        snapshots.write_snapshot(fetches, run_date=run_dates[-1])
    return snapshots.read().select("run_date", *POST_FIELDS)


def publish_forum_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forum producer for all run dates and read its messages back from the topic."""
    output_dir = create_scratch_folder(spark, "publish-forum")
    topics = FolderTopics(spark, f"{output_dir}/topics")
    publish_forum(_read_fetches(spark, data_dir), topics, output_dir)
    return from_csv_messages(topics.read(FORUM_TOPIC))


def upsert_latest_posts(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert fetched posts in batches and return the latest state of each post."""
    output_dir = create_scratch_folder(spark, "current-posts")
    for batch in split_by_range(
        _read_fetches(spark, data_dir), "fetched_at", n_batches
    ):
        table = upsert_posts(batch, output_dir)
    return table.read()


def top_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts added, retained and dropped between runs in each community's top list."""
    scores = _read_fetches(spark, data_dir).select(
        *posts.SNAPSHOT_KEY, "id", "score", "fetched_at"
    )
    return posts.compute_top_list_churn(posts.build_top_lists(scores))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return words that appear in at least `min_share` of post titles, for the word cloud."""
    titles = posts.get_latest_fetches(_read_fetches(spark, data_dir), "title")
    return find_frequent_words(titles, "title", min_share).toDF(
        "word", "approx_titles", "n_titles"
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")
