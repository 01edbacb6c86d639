"""Producers that publish the news and forum feeds to their topics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    sha2,
)

from moodwire.arguments import parse_compact_date
from moodwire.operators.grouping import get_latest_rows
from moodwire.operators.messages import (
    encode_snapshots_as_csv,
    snapshot_partition_and_offset,
    to_csv_messages,
    to_json_messages,
)
from moodwire.operators.news import (
    explode_poll_articles,
    filter_phrases,
    parse_polls,
    with_published_at,
)
from moodwire.operators.posts import (
    SNAPSHOT_KEY,
    extract_posts,
    has_valid_run_date,
    build_top_lists,
)
from moodwire.schemas import FORUM_TOPIC, NEWS_TOPIC
from moodwire.session import materialize, run_concurrently
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.result_tables import VersionedTable
from moodwire.sources.topics import Topics

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = {
    "run_date": "string",
    "place": "int",
    "id": "string",
    "title": "string",
    "author": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "number_of_comments": "bigint",
    "time": "timestamp",
    "permalink": "string",
    "url": "string",
    "subreddit_id": "string",
}


@dataclass(frozen=True)
class PublishReport:
    """Counts of messages sent and input rows rejected by a producer."""

    n_sent: int
    n_rejected: int


@dataclass(frozen=True)
class Study:
    """Filters on what the producers publish. Unset filters are not applied.

    Articles must mention one of the `phrases` and be published on or after the `start` date, which
    is `yyyyMMdd` in UTC. Top lists must belong to the `community`.
    """

    phrases: Sequence[str] = ()
    start: str | None = None
    community: str | None = None

    def __post_init__(self) -> None:
        if self.start is not None:
            parse_compact_date(self.start)

    def articles(self, articles: DataFrame) -> DataFrame:
        if self.phrases:
            articles = filter_phrases(articles, ["title", "description"], self.phrases)
        if self.start is not None:
            is_recent = col("published_at") >= parse_compact_date(self.start)
            articles = with_published_at(articles).filter(is_recent)
        return articles

    def lists(self, top_lists: DataFrame) -> DataFrame:
        if self.community is None:
            return top_lists
        return top_lists.filter(col("subreddit_id") == self.community)


def publish_news(
    responses: DataFrame, topics: Topics, out: str, study: Study = Study()
) -> PublishReport:
    """Publish one message per article matching `study`; write failures to `failed_responses`."""
    spark = responses.sparkSession
    failures_table = VersionedTable(spark, f"{out}/failed_responses")
    polls = materialize(parse_polls(responses), "polls")
    articles = study.articles(explode_poll_articles(polls))
    failed_polls = polls.filter(~col("succeeded")).select(
        "response_id", "status_code", "error_message"
    )
    n_sent, failures_version = run_concurrently(
        spark,
        lambda: topics.publish(NEWS_TOPIC, to_json_messages(articles)),
        lambda: failures_table.full_refresh(failed_polls),
    )
    log.info(
        "sent %d articles; %d failed polls are in %s",
        n_sent,
        failures_version.n_rows,
        failures_table.path,
    )
    return PublishReport(n_sent, failures_version.n_rows)


class PostSnapshots:
    """Top-list snapshots for a study's communities, partitioned by run date."""

    def __init__(self, spark: SparkSession, out: str, study: Study = Study()) -> None:
        self._spark, self._study = spark, study
        self._path = f"{out}/snapshots"
        self.rejected = VersionedTable(spark, f"{out}/invalid_run_dates")

    def read(self, run_date: str | None = None) -> DataFrame:
        """Read the stored snapshots, optionally filtered to one run date."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SNAPSHOT_COLUMNS.items()
        )
        return _filter_by_run_date(
            self._spark.read.schema(schema).parquet(self._path), run_date
        )

    def write_snapshot(
        self, fetches: DataFrame, run_date: str | None = None
    ) -> list[str]:
        """Overwrite the partitions for the run dates in `fetches` and return the dates written.

        If `run_date` is given, only that date is written. Other partitions are left untouched.
        """
        observation = Observation()
        top_lists = self._study.lists(
            build_top_lists(_filter_by_run_date(fetches, run_date))
        )
        snapshots = extract_posts(top_lists).select(*SNAPSHOT_COLUMNS)
        (
            snapshots.observe(observation, collect_set("run_date").alias("dates"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._path, mode="overwrite", partitionBy="run_date")
        )
        return sorted(observation.get["dates"])

    def quarantine(self, fetches: DataFrame) -> int:
        """Quarantine fetches with an invalid run date and return their count."""
        n_rows = self.rejected.full_refresh(
            fetches.filter(~has_valid_run_date())
        ).n_rows
        log.info(
            "%d fetches with an invalid run date are in %s", n_rows, self.rejected.path
        )
        return n_rows

    def save(
        self, fetches: DataFrame, run_date: str | None = None
    ) -> tuple[list[str], int]:
        """Write the snapshots and the quarantine table; return the dates and the rejected count."""
        if run_date is not None:
            parse_compact_date(run_date)
        dates, n_rejected = run_concurrently(
            self._spark,
            lambda: self.write_snapshot(fetches, run_date),
            lambda: self.quarantine(fetches),
        )
        return dates, n_rejected


class SnapshotRevisionTracker:
    """Tracks each top list's revision number, so a correction is published as a new message."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self._table = ChangeTable(
            spark,
            f"{out}/snapshot_revisions",
            "run_date string, subreddit_id string, revision int, digest string",
            lambda changes: get_latest_rows(changes, SNAPSHOT_KEY, "revision"),
        )

    def numbered(self, documents: DataFrame) -> DataFrame:
        """Add each list's `revision`, which starts at 0 and increments when its `message` changes.

        The revision is persisted before publishing, so it is never reused for different content.
        """
        previous = self._table.read().withColumnsRenamed(
            {"revision": "last", "digest": "last_digest"}
        )
        hashed = documents.withColumn("digest", sha2("message", 256))
        is_changed = ~col("digest").eqNullSafe(col("last_digest"))
        revision = coalesce(col("last") + is_changed.cast("int"), lit(0))
        joined = hashed.join(previous, list(SNAPSHOT_KEY), "left")
        versioned = materialize(joined.withColumn("revision", revision), "top-lists")
        self._table.add(versioned.filter(is_changed))
        return versioned

    def superseded(self) -> DataFrame:
        """Return the topic, partition and offset of every superseded revision."""
        revised = self._table.read(col("revision") > 0)
        prior_revision = explode(sequence(lit(0), col("revision") - 1))
        topic = lit(FORUM_TOPIC).alias("topic")
        return revised.withColumn("revision", prior_revision).select(
            topic, *snapshot_partition_and_offset()
        )


def publish_forum(
    fetches: DataFrame,
    topics: Topics,
    out: str,
    run_date: str | None = None,
    study: Study = Study(),
) -> PublishReport:
    """Save the top lists for one or all run dates and publish each list as one CSV message.

    A list that changed on a rerun is published as a new revision.

    Raises ValueError, before anything is written, if `run_date` is not a valid `yyyyMMdd` date.
    """
    snapshots = PostSnapshots(fetches.sparkSession, out, study)
    dates, n_rejected = snapshots.save(fetches, run_date)
    saved = snapshots.read().filter(col("run_date").isin(dates))
    documents = SnapshotRevisionTracker(fetches.sparkSession, out).numbered(
        encode_snapshots_as_csv(saved)
    )
    n_sent = topics.publish(FORUM_TOPIC, to_csv_messages(documents))
    log.info("sent %d top lists of %d runs", n_sent, len(dates))
    return PublishReport(n_sent, n_rejected)


def _filter_by_run_date(df: DataFrame, run_date: str | None) -> DataFrame:
    return df if run_date is None else df.filter(col("run_date") == run_date)
