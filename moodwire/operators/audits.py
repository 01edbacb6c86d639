"""Audit the queue and the raw zone for offset gaps, missing uploads and ingestion lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    shiftright,
    unix_micros,
    when,
)

from moodwire.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_iso_timestamp,
)
from moodwire.operators.grouping import share_of_group_total
from moodwire.operators.messages import deduplicate_records, feed_items, with_object_key
from moodwire.schemas import DATE_COLUMN, MESSAGE_KEY, OBJECT_KEY, RAW_BUCKETS

# Exclusive upper bound of each lag band, in seconds.
LAG_BANDS = {
    "negative": 0,
    "under_1h": SECONDS_PER_HOUR,
    "under_1d": SECONDS_PER_DAY,
    "under_30d": 30 * SECONDS_PER_DAY,
}

OFFSET_BLOCK_BITS = 14


def audit_offsets(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Report delivery and message counts, the resume offset and offset gaps per topic partition.

    Gaps are found within blocks of 2**block_bits offsets and then between the block summaries,
    so a skewed partition is never sorted in a single task.
    """
    partition_keys = ["topic", "partition_no"]
    offsets = messages.groupBy(*MESSAGE_KEY).agg(
        count("*").alias("n_deliveries"),
        coalesce(F.max(length("payload")), lit(0)).alias("payload_bytes"),
    )
    ranges = offsets.withColumns(
        {
            "block": shiftright("offset_no", block_bits),
            "first_offset": col("offset_no"),
            "resume_offset": col("offset_no") + 1,
            "n_messages": lit(1),
            "n_gaps": lit(0),
            "longest_gap": lit(0),
        }
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(ranges, [*partition_keys, "block"]), partition_keys
    )


def reconcile_objects(messages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Mark every raw object as `landed`, `lost` (no notice) or `unexpected` (no message)."""
    expected = with_object_key(messages).select(*OBJECT_KEY)
    raw_arrivals = arrivals.filter(col("bucket").isin(*RAW_BUCKETS.values()))
    # Union messages in with a NULL notice_id, so one aggregation replaces an outer join.
    combined = raw_arrivals.select(*OBJECT_KEY, "notice_id").unionByName(expected, True)
    objects = combined.groupBy(*OBJECT_KEY).agg(
        bool_or(col("notice_id").isNull()).alias("expected"),
        count_distinct("notice_id").alias("n_notices"),
    )
    status = (
        when(~col("expected"), "unexpected")
        .when(col("n_notices") > 0, "landed")
        .otherwise("lost")
    )
    return objects.select(*OBJECT_KEY, status.alias("status"), "n_notices")


def profile_ingestion_lag(messages: DataFrame) -> DataFrame:
    """Count items per feed and lag band, measuring lag from publication to enqueue time."""
    lag = unix_micros("appended_at") - unix_micros(
        parse_iso_timestamp(col(DATE_COLUMN))
    )
    band = when(col("lag").isNull(), "unknown")
    for name, seconds in LAG_BANDS.items():
        band = band.when(col("lag") < seconds * MICROS_PER_SECOND, name)
    items = feed_items(messages).withColumn("lag", lag)
    return (
        deduplicate_records(items, band.otherwise("older").alias("lag_band"))
        .groupBy("topic", "lag_band")
        .agg(count("*").alias("n_items"))
        .withColumn("share", share_of_group_total("n_items", per=["topic"]))
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's disjoint offset ranges into one summary, counting gaps between them."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    gap = col("first_offset") - F.lag("resume_offset").over(offset_window)
    first = F.min("first_offset")
    resume = F.max("resume_offset")
    n_messages = F.sum("n_messages")
    return (
        ranges.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            n_messages.alias("n_messages"),
            first.alias("first_offset"),
            resume.alias("resume_offset"),
            (F.sum("n_gaps") + count_if(col("gap") > 0)).alias("n_gaps"),
            (resume - first - n_messages).alias("n_missing"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
