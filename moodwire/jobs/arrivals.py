"""Jobs that process object store notifications."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from moodwire.operators.arrivals import (
    UNRECOGNIZED,
    extract_message_offsets,
    extract_arrivals,
    explode_notice_records,
    build_offset_range_filter,
    route_arrivals,
)
from moodwire.operators.cleaning import combine_messages
from moodwire.operators.grouping import broadcast_if_small
from moodwire.operators.messages import with_object_key
from moodwire.schemas import MESSAGE_KEY
from moodwire.session import materialize
from moodwire.sources.result_tables import AppendTable, VersionedTable

log = logging.getLogger(__name__)


def plan_stages(notifications: DataFrame, routes: DataFrame, out: str) -> DataFrame:
    """Write and return the ordered stages required for each arrival, without running them.

    The `stages` table also includes a row with `problem` set for each malformed notification or
    record, and a row with the status `unrecognized` for each arrival without a route.
    """
    records = explode_notice_records(notifications).distinct()
    metrics = Observation()
    is_unrecognized = col("problem").isNull() & (col("status") == UNRECOGNIZED)
    stages = route_arrivals(records, routes).observe(
        metrics,
        count("problem").alias("n_invalid"),
        count_if(is_unrecognized).alias("n_unknown"),
    )
    table = VersionedTable(notifications.sparkSession, f"{out}/stages")
    table.full_refresh(stages)
    log.info("%(n_invalid)d notices or entries have an invalid structure", metrics.get)
    log.info("%(n_unknown)d arrivals are in unrecognized buckets", metrics.get)
    return table.read().filter(col("problem").isNull()).drop("problem")


class IncrementalCleaner:
    """Incrementally loads raw objects from arrival notifications into a combined table."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.combined = AppendTable(
            spark,
            f"{out}/combined",
            """object_key string, record_no int, url string, public_post_comments string,
            published_date string, appended_at timestamp""",
            keys=["object_key", "record_no"],
            time_column="appended_at",
        )
        bookmark_schema = "topic string, partition_no bigint, offset_no bigint"
        self.bookmark = AppendTable(
            spark, f"{out}/bookmark", bookmark_schema, keys=MESSAGE_KEY
        )

    def run(self, notifications: DataFrame, messages: DataFrame) -> int:
        """Clean and merge the unbookmarked objects in the notifications and return their count.

        The merge commits only after both feeds are fully cleaned, and the bookmark is updated
        last. An interrupted run is reprocessed, and the merge skips existing rows. Objects without
        a matching message are not bookmarked. Bookmark and message scans are limited to the offset
        ranges covered by the notifications.
        """
        join_keys = list(MESSAGE_KEY)
        pending = materialize(
            extract_message_offsets(extract_arrivals(notifications)).distinct(),
            "announced",
        )
        if self.bookmark.exists():
            processed = self.bookmark.read().filter(build_offset_range_filter(pending))
            pending = materialize(
                pending.join(processed, join_keys, "left_anti"), "pending"
            )
        messages_in_range = messages.filter(build_offset_range_filter(pending))
        # Broadcast the pending offsets if small, so other messages are dropped before any shuffle.
        pending_messages = messages_in_range.join(
            broadcast_if_small(pending), join_keys, "left_semi"
        )
        new_objects = materialize(pending_messages.dropDuplicates(join_keys), "due")
        n_rows = self.combined.add_distinct(
            with_object_key(combine_messages(new_objects))
        )
        n_objects = self.bookmark.append(new_objects)
        log.info("merged %d rows of %d new objects", n_rows, n_objects)
        return n_objects
