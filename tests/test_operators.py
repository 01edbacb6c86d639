"""Tests for general-purpose operators, with a focus on skewed keys."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright, spark_partition_id, when

from moodwire.operators import arrivals, grouping, predictions
from moodwire.operators.audits import audit_offsets
from moodwire.operators.cleaning import (
    clean_news,
    clean_posts,
    combine_feeds,
    format_dates,
)
from moodwire.operators.columns import FieldMapping, apply_mapping, insert_column_after
from moodwire.operators.news import poll_windows
from moodwire.plans.inputs import read_hosted_items
from moodwire.plans.intake_sql import OFFSET_AUDIT
from moodwire.plans.news import filter_articles_by_time, poll_coverage_gaps
from moodwire.plans.news_sql import UNCOVERED_PERIODS
from moodwire.plans.streams_sql import ARRIVAL_BURSTS
from moodwire.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import make_timestamp, empty_tables, make_s3_notification
from tests.support.tables import write_tables

_random = random.Random(7)
ROWS = [
    (_random.choice("aaaabc"), n * 3 - 2_000, _random.randrange(50))
    for n in range(3_000)
]


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(
        ROWS, "key string, at bigint, value bigint"
    ).repartition(4)


def group_rows_by_key():
    return [rows for _, rows in plain.group_by(ROWS, lambda row: row[0])]


def test_running_aggregates_carry_across_blocks(skewed):
    value = col("value")
    result = grouping.with_running_aggregates(
        skewed,
        ["key"],
        shiftright("at", 5),
        ["at"],
        total=(F.sum, value),
        peak=(F.max, value),
    )
    expected = []
    for rows in group_rows_by_key():
        values = [row[2] for row in rows]
        running_aggregates = zip(rows, accumulate(values), accumulate(values, max))
        expected += [(*row, total, peak) for row, total, peak in running_aggregates]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("k", [5, 1_500])
def test_top_k_is_exact_for_small_and_large_k(skewed, k):
    expected = [
        (*row, rank)
        for rows in group_rows_by_key()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[2], r[1]))[:k], start=1
        )
    ]
    assert_same_rows(
        grouping.top_k(skewed, k, [desc("value"), "at"], per=["key"]), expected
    )


def test_group_max_is_added_to_every_row(skewed):
    expected = [(*row, rows[-1][1]) for rows in group_rows_by_key() for row in rows]
    assert_same_rows(
        grouping.with_group_max(skewed, "key", "at", "last", row_id="at"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_distributes_skewed_key_across_partitions(spark, skewed, how):
    right_rows = [("a", 1), ("a", 2), ("b", 3), ("z", 4), (None, 5)]
    right_df = spark.createDataFrame(right_rows, "key string, item int")
    left_df = skewed.withColumn("key", when(col("value") > 0, col("key")))
    joined = grouping.salted_join(left_df, right_df, ["key"], "at", how)
    assert_same_rows(joined, left_df.join(right_df, "key", how))
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("n_slices", [1, 3])
def test_range_slices_contain_each_row_exactly_once(skewed, n_slices):
    slices = [
        collect_rows(slice_df)
        for slice_df in grouping.split_by_range(skewed, "at", n_slices)
    ]
    assert len(slices) == n_slices and all(slices)
    assert_same_rows(sum(slices, []), ROWS)


def test_only_small_tables_get_broadcast_hint(skewed):
    assert (
        grouping.broadcast_if_small(skewed, grouping.MAX_BROADCAST_ROWS + 1) is skewed
    )
    assert grouping.broadcast_if_small(skewed) is not skewed


def test_offset_gaps_do_not_depend_on_the_block_size(spark, sample):
    messages = read_table(spark, sample.path, "topic_messages")
    assert_same_rows(audit_offsets(messages, block_bits=2), sample.sql(OFFSET_AUDIT))


def test_coverage_gaps_with_nested_overlapping_and_adjacent_windows(spark, tmp_path):
    rng = random.Random(1)
    polls = []
    for response_id in range(400):
        start = rng.randrange(600) * 900
        window = make_timestamp(start), make_timestamp(
            start + rng.randrange(-1, 12) * 900
        )
        status = rng.choice([200, 500, 500])
        polls.append(
            (response_id, response_id % 2, *window, status, '{"articles": []}')
        )
    tables = write_tables(tmp_path, empty_tables() | {"news_responses": polls})
    assert_same_rows(
        poll_coverage_gaps(spark, tables.path), tables.sql(UNCOVERED_PERIODS)
    )


def test_sessionizes_arrivals_across_cell_and_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "CELLS_PER_BLOCK", 3)
    rng = random.Random(2)
    gap_seconds = rng.choices(
        [0, 0.5, 5, 9.999999, 10, 10.000001, 25], [9, 9, 9, 3, 3, 1, 1], k=600
    )
    notifications = [
        (
            notice_id,
            make_timestamp(elapsed_seconds),
            make_s3_notification(("news-raw", f"key{rng.randrange(9)}")),
        )
        for notice_id, elapsed_seconds in enumerate(accumulate(gap_seconds))
    ]
    rows_by_table = {
        "arrival_notices": notifications,
        "bucket_routes": [("news-raw", [])],
    }
    tables = write_tables(tmp_path, empty_tables() | rows_by_table)
    arrivals_df = arrivals.extract_arrivals(
        read_table(spark, tables.path, "arrival_notices")
    )
    assert_same_rows(
        arrivals.sessionize_arrivals(arrivals_df), tables.sql(ARRIVAL_BURSTS)
    )


def test_mapping_ignores_case_and_keeps_rows_that_cannot_be_cast(spark):
    df = spark.createDataFrame(
        [("7", 1.9, "x"), ("1.2k", None, "y")], ["A.b", "c", "dropped"]
    )
    mapping = [
        FieldMapping("a.B", "count", "bigint"),
        FieldMapping("c", "whole", "int"),
        FieldMapping("absent", "when", "timestamp"),
    ]
    mapped = apply_mapping(df, mapping)
    assert mapped.dtypes == [
        ("count", "bigint"),
        ("whole", "int"),
        ("when", "timestamp"),
    ]
    assert_same_rows(mapped, [(7, 1, None), (None, None, None)])


def test_combine_feeds_preserves_duplicates_across_feeds(spark):
    row = ("u", "text", "2024-05-01T23:30:00-05:00")
    news = clean_news(
        spark.createDataFrame([row], ["url", "description", "publishedat"])
    )
    posts = clean_posts(spark.createDataFrame([row], ["url", "title", "time"]))
    assert collect_rows(combine_feeds(news, posts)) == [("u", "text", "2024/05/02")] * 2
    assert collect_rows(combine_feeds(news.drop("published_date"))) == [("u", "text")]
    assert collect_rows(format_dates(news, pattern="dd.MM.yy HH")) == [
        ("u", "text", "02.05.24 04")
    ]


def test_inserts_column_after_anchor_and_rejects_duplicate_name(skewed):
    assert insert_column_after(skewed, "KEY", "new", lit(1)).columns == [
        "key",
        "new",
        "at",
        "value",
    ]
    with pytest.raises(ValueError, match="already"):
        insert_column_after(skewed, "key", "Value", lit(1))


def test_invalid_arguments_are_rejected(spark, handmade, skewed):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        filter_articles_by_time(spark, handmade.path, start="202411")
    with pytest.raises(ValueError, match="positive"):
        poll_windows(
            skewed, "at", datetime(2024, 1, 1), datetime(2024, 1, 2), timedelta()
        )
    with pytest.raises(ValueError, match="unsupported content type"):
        predictions.encode_predictions(skewed, "application/xml", ["key"], "at")


def test_content_type_defaults_to_json(spark, handmade):
    items = read_hosted_items(spark, handmade.path)
    assert_same_rows(
        predictions.encode_predictions(items, None, ["file_id"], "row_no"),
        predictions.encode_predictions(
            items, predictions.JSON_CONTENT_TYPE, ["file_id"], "row_no"
        ),
    )
