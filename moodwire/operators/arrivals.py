"""Parse, route and sessionize object-store arrival notifications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode_outer,
    regexp_extract,
    unix_micros,
    when,
)

from moodwire.functions.json_text import read_json
from moodwire.functions.numbers import floor_divide
from moodwire.functions.objects import build_object_key, raw_bucket
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.grouping import (
    MAX_PUSHDOWN_TERMS,
    any_of,
    broadcast_if_small,
    with_running_aggregates,
    salted_join,
)
from moodwire.schemas import MESSAGE_KEY, NOTICE_SCHEMA, OBJECT_KEY

ROUTED = "routed"
UNRECOGNIZED = "unrecognized"

# A consumer stops after this idle timeout, so a longer gap separates two consumer runs.
BURST_GAP = timedelta(seconds=10)
MAX_LANDING_DELAY = timedelta(hours=24)

# Number of time bins (cells) that one task sorts at once.
CELLS_PER_BLOCK = 65_536

_OFFSETS_PER_RANGE = 1 << 16


def explode_notice_records(notices: DataFrame) -> DataFrame:
    """Explode each notice's Records list into rows, emitting a single row for an invalid notice.

    `problem` identifies the structural error. An empty list and a continuation event, which carries
    `job_index` and `jobs` instead, are valid and produce no rows. Redeliveries are not deduplicated.
    """
    parsed = with_column_no_pushdown(
        notices, "notice", read_json(col("body"), NOTICE_SCHEMA)
    )
    notice = col("notice")
    is_continuation = notice["job_index"].isNotNull() & notice["jobs"].isNotNull()
    notice_problem = when(notice.isNull(), "malformed_body").when(
        notice["Records"].isNull() & ~is_continuation, "no_records"
    )
    entries = parsed.withColumn("problem", notice_problem).select(
        "notice_id",
        "raised_at",
        "problem",
        posexplode_outer(notice["Records"]).alias("record_no", "entry"),
    )
    bucket = col("entry.s3.bucket.name")
    key = col("entry.s3.object.key")
    is_incomplete = col("record_no").isNotNull() & (bucket.isNull() | key.isNull())
    return entries.dropna(how="all", subset=["record_no", "problem"]).select(
        "notice_id",
        "record_no",
        "raised_at",
        bucket.alias("bucket"),
        key.alias("object_key"),
        coalesce("problem", when(is_incomplete, "incomplete_entry")).alias("problem"),
    )


def extract_arrivals(notices: DataFrame, object_key: str | None = None) -> DataFrame:
    """Return the entries with both a bucket and a key, optionally filtered to one exact key."""
    if object_key is None:
        return (
            explode_notice_records(notices)
            .dropna(subset=list(OBJECT_KEY))
            .drop("problem")
        )
    # Prefilter to skip parsing: a body can match only if it contains the key or a JSON escape.
    candidates = notices.filter(
        col("body").contains(object_key) | col("body").contains("\\")
    )
    return extract_arrivals(candidates).filter(col("object_key") == object_key)


def extract_message_offsets(arrivals: DataFrame) -> DataFrame:
    """Parse topic, partition and offset from arrivals that exactly match a message landing path."""
    topic, partition, offset = (
        regexp_extract("object_key", r"^(\w+)-(-?\d+)-(-?\d+)\.csv\z", group)
        for group in (1, 2, 3)
    )
    key_values = topic, partition.try_cast("bigint"), offset.try_cast("bigint")
    parsed = arrivals.withColumns(dict(zip(MESSAGE_KEY, key_values)))
    key_matches = col("object_key") == build_object_key(*map(col, MESSAGE_KEY))
    bucket_matches = col("bucket") == raw_bucket(col("topic"))
    return parsed.filter(key_matches & bucket_matches).select(*MESSAGE_KEY)


def build_offset_range_filter(message_keys: DataFrame) -> Column:
    """Build a compact pushdown filter matching all these messages and as few others as possible."""
    offset_block = floor_divide(col("offset_no"), _OFFSETS_PER_RANGE)
    bounds = [agg_func(name) for name in MESSAGE_KEY[1:] for agg_func in (F.min, F.max)]
    for group_keys in (
        ["partition_no", offset_block],
        [offset_block],
        ["partition_no"],
        [],
    ):
        ranges = (
            message_keys.groupBy("topic", *group_keys)
            .agg(*bounds)
            .take(MAX_PUSHDOWN_TERMS + 1)
        )
        if len(ranges) <= MAX_PUSHDOWN_TERMS:
            topic, partition, offset = map(col, MESSAGE_KEY)
            predicates = [
                (topic == name)
                & partition.between(min_part, max_part)
                & offset.between(min_offset, max_offset)
                for name, *_, min_part, max_part, min_offset, max_offset in ranges
            ]
            return any_of(predicates)
    return lit(True)


def route_arrivals(arrivals: DataFrame, routes: DataFrame) -> DataFrame:
    """Expand each arrival to one row per stage of its bucket's route, or one `unrecognized` row."""
    routed = arrivals.join(broadcast_if_small(routes), "bucket", "left").select(
        *arrivals.columns, posexplode_outer("stages").alias("stage_no", "stage")
    )
    status = when(col("stage_no").isNull(), UNRECOGNIZED).otherwise(ROUTED)
    return routed.withColumns(
        {"stage_no": coalesce("stage_no", lit(0)), "status": status}
    )


def sessionize_arrivals(
    arrivals: DataFrame, session_gap: timedelta = BURST_GAP
) -> DataFrame:
    """Group each bucket's distinct arrivals into sessions separated by more than `session_gap`.

    There are only a few buckets, so a session window would process each in a single task. Instead,
    time is split into bins (cells) of width `session_gap`. A bin never spans two sessions, and
    whether it starts one depends only on the previous bin.
    """
    gap_micros = session_gap // timedelta(microseconds=1)
    binned = arrivals.withColumn(
        "cell", floor_divide(unix_micros("raised_at"), gap_micros)
    )
    replicated = binned.withColumn("ahead", explode(lit([0, 1])))
    is_current_bin = col("ahead") == 0
    bins = (
        replicated.groupBy("bucket", (col("cell") + col("ahead")).alias("cell"))
        .agg(
            F.min(when(is_current_bin, col("raised_at"))).alias("earliest"),
            F.max(when(~is_current_bin, col("raised_at"))).alias("preceding"),
        )
        .filter(col("earliest").isNotNull())
    )
    idle_micros = unix_micros("earliest") - unix_micros("preceding")
    session_start = when(
        idle_micros.isNull() | (idle_micros > gap_micros), col("earliest")
    )
    block = floor_divide(col("cell"), CELLS_PER_BLOCK)
    sessions = with_running_aggregates(
        bins, ["bucket"], block, ["cell"], first_at=(F.max, session_start)
    )
    return (
        salted_join(binned, sessions, ["bucket", "cell"], "notice_id")
        .groupBy("bucket", "first_at")
        .agg(
            F.max("raised_at").alias("last_at"),
            count("*").alias("n_arrivals"),
            count_distinct("object_key").alias("n_objects"),
        )
    )


def landing_delays(
    objects: DataFrame, arrivals: DataFrame, max_delay: timedelta = MAX_LANDING_DELAY
) -> DataFrame:
    """Join each distinct object to its distinct arrival notices raised within `max_delay`."""
    delay = unix_micros("raised_at") - unix_micros("appended_at")
    return (
        salted_join(arrivals, objects, OBJECT_KEY, "notice_id")
        .filter(delay.between(0, max_delay // timedelta(microseconds=1)))
        .select("object_key", "notice_id", "appended_at", delay.alias("delay_micros"))
    )
