"""Tests for the Bloom filter used to prefilter rows before joins."""

import pytest
from pyspark.sql.functions import col

from moodwire.llm.key_filter import MAX_WORDS, bloom_might_contain


def collect_passing_ids(spark, keys_df, max_words=MAX_WORDS):
    filtered_df = spark.range(-10_000, 10_000).filter(
        bloom_might_contain(col("id"), keys_df, max_words)
    )
    return set(filtered_df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize("max_words, most_passing", [(MAX_WORDS, 2300), (3, 20_000)])
def test_no_false_negatives_even_when_saturated(spark, max_words, most_passing):
    passing_ids = collect_passing_ids(
        spark, spark.range(-10_000, 10_000, 10), max_words
    )
    assert passing_ids >= set(range(-10_000, 10_000, 10))
    assert len(passing_ids) <= most_passing


def test_empty_filter_rejects_all_rows(spark):
    assert not collect_passing_ids(spark, spark.range(0))
