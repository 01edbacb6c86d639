"""Streaming jobs for the data fetched by the producers: search responses and forum posts."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from moodwire.functions.text import has_text
from moodwire.jobs.producers import Study
from moodwire.operators.grouping import get_latest_rows, filter_by_keys, top_k
from moodwire.operators.messages import to_json_messages
from moodwire.operators.news import (
    advance_cursors,
    explode_poll_articles,
    extract_articles,
    parse_polls,
)
from moodwire.operators.posts import TOP_POSTS, score_sort_order
from moodwire.schemas import NEWS_TOPIC
from moodwire.session import cached
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.result_tables import VersionedTable
from moodwire.sources.topics import Topics
from moodwire.streaming.runner import (
    StreamStage,
    StreamJob,
    create_append_writer,
    for_each_batch,
)

# The salt is part of the state key, so changing this value requires a new checkpoint.
_URL_SALT_BUCKETS = 1_024

_MEMBER_SCHEMA = """subreddit_id string, id string, fetched_at timestamp, score bigint, title string,
    is_member boolean"""
_TOP_LIST_SCHEMA = """subreddit_id string, version bigint,
    entries array<struct<place: int, id: string, score: bigint, title: string>>"""


class PollProducer(StreamJob):
    """Publishes the articles from each incoming poll and tracks each poller's cursor."""

    @cached_property
    def cursors(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out}/cursors")

    def run(self, responses: DataFrame, topics: Topics, study: Study = Study()) -> None:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_commit = self.cursors.current()
            if last_commit and last_commit.batch_id == batch_id:
                return
            with cached(batch_df) as polls:
                articles = study.articles(explode_poll_articles(polls))
                topics.publish(NEWS_TOPIC, to_json_messages(articles))
                cursors = advance_cursors(
                    polls, self.cursors.read() if last_commit else None
                )
                self.cursors.full_refresh(cursors, batch_id=batch_id)

        self._run(
            [
                StreamStage(
                    "polls",
                    parse_polls(responses).writeStream.foreachBatch(publish_batch),
                )
            ]
        )


class NewArticles(StreamJob):
    """Deduplicates articles by URL, keeping the first occurrence processed."""

    @property
    def path(self) -> str:
        return f"{self.out}/new_articles"

    def articles(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def run(self, responses: DataFrame) -> None:
        articles_with_url = extract_articles(responses).filter(has_text(col("url")))
        # Streaming deduplication has no map-side combine, and all removed articles share one URL.
        # Deduplicate on a salted key first so this hot key does not overload a single task.
        deduplicated_df = (
            articles_with_url.withColumn(
                "salt", pmod(xxhash64("response_id"), lit(_URL_SALT_BUCKETS))
            )
            .dropDuplicates(["url", "salt"])
            .dropDuplicates(["url"])
            .select("url", "response_id", "title", "description", "publishedAt")
            .withColumnRenamed("publishedAt", "published_at")
        )
        self._run(
            [
                StreamStage(
                    "new-articles",
                    create_append_writer(deduplicated_df, self.path),
                    large_state=True,
                )
            ]
        )


class TopPosts(StreamJob):
    """Incrementally maintains the top posts of each subreddit.

    Each micro-batch emits only the updated posts. These are written to a table sorted by
    subreddit, and only the affected subreddits are re-ranked. The table retains all posts, because
    a post can re-enter the top k when another post's score drops.
    """

    @cached_property
    def lists(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.out}/top_posts",
            _TOP_LIST_SCHEMA,
            lambda changes: get_latest_rows(changes, ["subreddit_id"], "version"),
            lambda rankings: rankings.select("subreddit_id", inline("entries")),
        )

    @cached_property
    def posts(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.out}/community_posts",
            _MEMBER_SCHEMA,
            _get_latest_members,
        )

    def run(self, fetches: DataFrame, k: int = TOP_POSTS) -> None:
        latest = max_by(
            struct("fetched_at", "subreddit_id", "score", "title"), "fetched_at"
        )
        post_states = fetches.groupBy("id").agg(
            latest.alias("latest"), collect_set("subreddit_id").alias("seen_in")
        )
        # When a post moves, its previous subreddit must be updated too.
        memberships = post_states.withColumn("subreddit_id", explode("seen_in")).select(
            "subreddit_id",
            "id",
            *(f"latest.{name}" for name in ("fetched_at", "score", "title")),
            (col("subreddit_id") == col("latest.subreddit_id")).alias("is_member"),
        )
        writer = for_each_batch(memberships, partial(self._update, k=k)).outputMode(
            "update"
        )
        self._run([StreamStage("top-posts", writer, large_state=True)])

    def _update(self, batch_df: DataFrame, k: int) -> None:
        with cached(batch_df):
            if not self.posts.add(batch_df.sortWithinPartitions("subreddit_id")):
                return
            post_changes = filter_by_keys(
                self.posts.changes(), batch_df.select("subreddit_id"), "communities"
            )
        # Moved posts rank last and produce no entry, so a now-empty ranking is still overwritten.
        ranked_df = top_k(
            _get_latest_members(post_changes),
            k,
            [desc("is_member"), *score_sort_order()],
            ["subreddit_id"],
        )
        entry = when(col("is_member"), struct("place", "id", "score", "title"))
        rankings = ranked_df.groupBy("subreddit_id").agg(
            collect_list(entry).alias("entries")
        )
        self.lists.add(
            rankings.withColumn("version", lit(self.lists.version()).cast("bigint"))
        )


def _get_latest_members(changes: DataFrame) -> DataFrame:
    return get_latest_rows(changes, ["subreddit_id", "id"], "fetched_at")
