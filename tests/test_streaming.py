"""Streaming output matches batch output across restarts, late data, failed writes and replays.

Each table is shuffled and split into input batches, with a new job instance for each batch.
The last checkpoint commit is deleted before each restart, so Spark replays that micro-batch as
it would after a crash.
"""

import random
import threading
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.operators.scoring import with_sentiment
from moodwire.plans import streams_sql
from moodwire.plans.inputs import load_scorer
from moodwire.schemas import COMBINED_COLUMNS, FEED_TOPICS
from moodwire.session import run_concurrently
from moodwire.sources import result_tables
from moodwire.sources.result_tables import AppendTable, VersionedTable
from moodwire.sources.tables import read_table, stream_table, get_table_path
from moodwire.sources.topics import FolderTopics
from moodwire.streaming.arrivals import ArrivalBursts, LandingDelays
from moodwire.streaming.feeds import NewArticles, PollProducer, TopPosts
from moodwire.streaming.messages import (
    CleanCombine,
    Drain,
    LiveChain,
    RefreshDailyCounts,
    Score,
)
from tests.support import expected, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import inject_failure
from tests.support.odd_rows import make_timestamp, make_s3_notification
from tests.support.settings import session_settings
from tests.support.tables import add_file

N_INPUT_BATCHES = 2


class StreamHarness:
    """Manage the incremental input tables and output directory of a streaming job under test."""

    def __init__(self, spark, tables, base_dir):
        self.spark, self.tables = spark, tables
        self.data = base_dir / "data"
        self.out = base_dir / "out"

    def stream(self, table_name):
        return stream_table(self.spark, str(self.data), table_name)

    def jobs(self, job_class, *table_names):
        """Yield a new job instance after appending each input batch to the given tables."""
        for batch_index in range(N_INPUT_BATCHES):
            for table_name in table_names:
                rows = self.tables.rows(table_name)
                shuffled = random.Random(table_name).sample(rows, len(rows))
                add_file(self.data, table_name, shuffled[batch_index::N_INPUT_BATCHES])
            yield job_class(self.spark, str(self.out))
            for commits_dir in self.out.glob("checkpoints/*/commits"):
                last_commit = max(
                    commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
                )
                last_commit.unlink()
                last_commit.with_name(f".{last_commit.name}.crc").unlink(
                    missing_ok=True
                )


@pytest.fixture
def feed(spark, handmade, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, handmade, tmp_path)


@pytest.fixture(scope="module")
def model(spark, handmade):
    return load_scorer(spark, handmade.path)


def test_raw_ingestion_fails_on_write_error_and_recovers(feed, handmade):
    for job in feed.jobs(Drain, "topic_messages"):
        with inject_failure(AppendTable, "append", at="news_topic"):
            with pytest.raises(StreamingQueryException):
                job.run(feed.stream("topic_messages"))
        job.run(feed.stream("topic_messages"))
    assert_same_rows(job.raw_zone.objects(), handmade.sql(streams_sql.LANDED_OBJECTS))
    assert job.raw_zone.quarantined().count() == 4
    destinations = {
        path.name.partition("=")[2]
        for path in feed.out.glob("raw/topic=*/destination=*")
    }
    assert destinations == {"news-raw", "posts-raw", "quarantine"}


def test_two_consumers_ingest_concurrently(spark, feed, handmade, monkeypatch):
    def write_with_barrier(df, path, *args, original=result_tables.write_counted):
        write_roots.append(path)
        write_barrier.wait(timeout=120)
        return original(df, path, *args)

    write_roots = []
    write_barrier = threading.Barrier(2)
    monkeypatch.setattr(result_tables, "write_counted", write_with_barrier)
    topics = FolderTopics(spark, get_table_path(handmade.path, "topic_messages"))
    job = Drain(spark, str(feed.out))
    run_concurrently(
        spark, *(partial(job.run, topics.stream(topic), topic) for topic in FEED_TOPICS)
    )
    assert len(set(write_roots)) == 2
    assert_same_rows(job.raw_zone.objects(), handmade.sql(streams_sql.LANDED_OBJECTS))


def test_combined_table_matches_batch_result(feed, handmade):
    for job in feed.jobs(CleanCombine, "topic_messages"):
        job.run(feed.stream("topic_messages"))
    combined_df = job.combined.read().select(*COMBINED_COLUMNS)
    assert_same_rows(combined_df, expected.stream_clean_combine(handmade))


def test_scored_items_match_batch_result(feed, handmade, model):
    for job in feed.jobs(Score, "feed_items"):
        job.run(feed.stream("feed_items").select("item_id", *COMBINED_COLUMNS), model)
    assert_same_rows(job.enriched(), expected.stream_score_items(handmade))


def test_daily_counts_are_refreshed_after_every_batch(feed, handmade):
    for job in feed.jobs(RefreshDailyCounts, "feed_items"):
        job.run(with_sentiment(feed.stream("feed_items"), "hosted_logits"))
    assert_same_rows(job.table.read(), handmade.sql(streams_sql.DAILY_LABEL_COUNTS))
    assert (
        job.table.history().select("refresh_id").distinct().count()
        == 2 * N_INPUT_BATCHES - 1
    )


def test_streaming_pipeline_end_to_end(feed, handmade, model):
    for job in feed.jobs(LiveChain, "topic_messages"):
        job.run(feed.stream("topic_messages"), model)
    assert_same_rows(job.dashboard.read(), expected.stream_end_to_end(handmade))
    errors = expected.validate_topic_messages(handmade)
    text_errors = [
        error for error in errors if error[-1] not in ("null_payload", "bad_utf8")
    ]
    assert_same_rows(job.quarantine().drop("raw"), text_errors)


def test_streaming_pipeline_keeps_running_with_processing_time_trigger(
    spark, feed, handmade, model
):
    messages = handmade.rows("topic_messages")
    expected_counts = expected.stream_end_to_end(handmade)
    add_file(feed.data, "topic_messages", messages[:30])
    job = LiveChain(spark, str(feed.out), every="200 milliseconds")
    job_thread = threading.Thread(
        target=job.run, args=(feed.stream("topic_messages"), model)
    )
    job_thread.start()
    try:
        wait_until(job.dashboard.current)
        add_file(feed.data, "topic_messages", messages[20:])
        wait_until(
            lambda: set(collect_rows(job.dashboard.read())) == set(expected_counts)
        )
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()


def test_poll_producer_recovers_from_cursor_write_failure_without_duplicates(
    spark, feed, handmade
):
    topics = FolderTopics(spark, str(feed.out / "topics"))
    for job in feed.jobs(PollProducer, "news_responses"):
        with inject_failure(VersionedTable, "full_refresh", at="cursors"):
            with pytest.raises(StreamingQueryException):
                job.run(feed.stream("news_responses"), topics)
        job.run(feed.stream("news_responses"), topics)
    assert_same_rows(job.cursors.read(), handmade.sql(streams_sql.POLLER_CURSORS))
    assert topics.read("news_topic").count() == len(list(plain.articles(handmade)))


def test_emitted_articles_are_immutable_and_deduplicated(feed, handmade):
    emitted = set()
    for job in feed.jobs(NewArticles, "news_responses"):
        job.run(feed.stream("news_responses"))
        rows = collect_rows(job.articles())
        assert emitted <= set(rows)
        emitted = set(rows)
    urls = {article.get("url") for *_, article in plain.articles(handmade)} - {None, ""}
    assert sorted(row[0] for row in rows) == sorted(urls)


def test_top_lists_match_batch_result(feed, handmade):
    for job in feed.jobs(TopPosts, "forum_posts"):
        job.run(feed.stream("forum_posts"))
    assert_same_rows(job.lists.read(), handmade.sql(streams_sql.CURRENT_TOP_LISTS))


def test_post_enters_top_list_when_top_post_score_drops(spark, feed):
    def make_post(post_id, score, seconds):
        return (
            post_id,
            "title",
            None,
            score,
            None,
            None,
            None,
            None,
            None,
            "c",
            None,
            make_timestamp(seconds),
        )

    job = TopPosts(spark, str(feed.out))
    batches = [
        [make_post("a", 9, 5), make_post("b", 5, 5)],
        [make_post("a", 1, 9), make_post("b", 0, 1)],
    ]
    for batch, expected_top_post in zip(batches, [("a", 9), ("b", 5)]):
        add_file(feed.data, "forum_posts", batch)
        job.run(feed.stream("forum_posts"), k=1)
        assert collect_rows(job.lists.read().select("id", "score")) == [
            expected_top_post
        ]


def test_moved_post_rewrites_only_affected_top_lists(spark, feed):
    def make_post(post_id, subreddit_id, seconds):
        return (
            post_id,
            "title",
            None,
            1,
            None,
            None,
            None,
            None,
            None,
            subreddit_id,
            None,
            make_timestamp(seconds),
        )

    job = TopPosts(spark, str(feed.out))
    for batch in (
        [make_post(post_id, post_id.upper(), 0) for post_id in "abc"],
        [make_post("a", "B", 1)],
    ):
        add_file(feed.data, "forum_posts", batch)
        job.run(feed.stream("forum_posts"))
    top_lists_df = job.lists.read().select("subreddit_id", "place", "id")
    assert_same_rows(top_lists_df, [("B", 1, "a"), ("B", 2, "b"), ("C", 1, "c")])
    assert_same_rows(job.lists.changes().select("subreddit_id"), "ABCAB")


def test_late_and_new_notifications_reprocess_only_affected_days(
    spark, feed, handmade, monkeypatch
):
    def make_notifications(base_id, days):
        return [
            (
                base_id + d,
                make_timestamp(86_400 * d + 3_600),
                make_s3_notification(("news-raw", "key")),
            )
            for d in days
        ]

    def on_days_spy(table, days, original=AppendTable.on_days):
        read_days.update(days)
        return original(table, days)

    job = ArrivalBursts(spark, str(feed.out))
    monkeypatch.setattr(AppendTable, "on_days", on_days_spy)
    for batch in (make_notifications(0, range(90)), make_notifications(1_000, [0, 90])):
        read_days = set()
        add_file(feed.data, "arrival_notices", batch)
        job.run(
            feed.stream("arrival_notices"),
            read_table(spark, handmade.path, "bucket_routes"),
        )
    written_days = {
        day
        for (day,) in collect_rows(
            job.bursts.changes().filter("version > 0")[["last_day"]]
        )
    }
    assert (
        read_days
        == written_days
        == {make_timestamp(0).date(), make_timestamp(90 * 86_400).date()}
    )
    assert sorted(
        n for (n,) in collect_rows(job.bursts.read().select("n_arrivals"))
    ) == [1] * 90 + [2]


def test_arrival_bursts_match_batch_result(spark, feed, handmade):
    for job in feed.jobs(ArrivalBursts, "arrival_notices"):
        job.run(
            feed.stream("arrival_notices"),
            read_table(spark, handmade.path, "bucket_routes"),
        )
    assert_same_rows(job.bursts.read(), handmade.sql(streams_sql.ARRIVAL_BURSTS))


def test_late_notification_merges_only_adjacent_bursts(spark, feed, handmade):
    def make_notifications(base_id, bucket, *seconds):
        return [
            (
                base_id + s,
                make_timestamp(s),
                make_s3_notification((bucket, f"key{s % 2}")),
            )
            for s in seconds
        ]

    job = ArrivalBursts(spark, str(feed.out))
    news = make_notifications(0, "news-raw", 80, 90, 100, 120, 121, 500)
    posts = make_notifications(1_000, "posts-raw", 65, 75, 85)
    for batch in (
        news + posts,
        make_notifications(0, "news-raw", 110),
        make_notifications(2_000, "unrouted", 0),
    ):
        add_file(feed.data, "arrival_notices", batch)
        job.run(
            feed.stream("arrival_notices"),
            read_table(spark, handmade.path, "bucket_routes"),
        )
    expected_bursts = [
        ("news-raw", make_timestamp(80), make_timestamp(121), 6, 2),
        ("news-raw", make_timestamp(500), make_timestamp(500), 1, 1),
        ("posts-raw", make_timestamp(65), make_timestamp(85), 3, 1),
    ]
    assert_same_rows(job.bursts.read(), expected_bursts)


def test_landing_delays_match_batch_result(feed, handmade):
    for job in feed.jobs(LandingDelays, "topic_messages", "arrival_notices"):
        job.run(feed.stream("topic_messages"), feed.stream("arrival_notices"))
    assert_same_rows(job.matches.read(), handmade.sql(streams_sql.LANDING_DELAYS))


def test_stream_join_accepts_either_side_one_day_late(spark, feed):
    # Daylight saving time starts in the session time zone during this 24-hour window.
    sent_at, day_seconds = 37.5 * 86_400, 86_400
    messages = [
        ("news_topic", 0, offset, make_timestamp(sent_at), None) for offset in (0, 1)
    ]
    notifications = [
        (
            n,
            make_timestamp(sent_at + day_seconds),
            make_s3_notification(("news-raw", f"news_topic-0-{n}.csv")),
        )
        for n in (0, 1)
    ]
    job = LandingDelays(spark, str(feed.out))
    for n_matches, batch in enumerate(
        [(messages[:1], []), ([], notifications), (messages[1:], [])]
    ):
        add_file(feed.data, "topic_messages", batch[0])
        add_file(feed.data, "arrival_notices", batch[1])
        job.run(feed.stream("topic_messages"), feed.stream("arrival_notices"))
        assert (
            collect_rows(job.matches.read().select("delay_micros"))
            == [(day_seconds * 10**6,)] * n_matches
        )


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not catch up"
        time.sleep(0.2)
