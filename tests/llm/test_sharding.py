"""Tests for k-d tree sharding: shard balance, split boundaries and slot assignment."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moodwire.llm.sharding import assign_shards
from tests.llm.support import table
from tests.support.compare import assert_same_rows

POINT_SCHEMA = "doc_id long, size long, x double, source string, copy_of long"


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    weights = {0: 3, 1: 1, 2: 1, 3: 1}
    rows = [(4 * x + y, weights[x], x, y) for x in range(4) for y in range(4)]
    grid_df = table(spark, rows, "doc_id long, size long, x int, y int")
    sharded_df = assign_shards(grid_df, ["x", "y"], n_shards=4)
    expected = [(x, y, 2 * (x > 0) + (y > 1)) for _, _, x, y in rows]
    assert_same_rows(sharded_df.select("x", "y", "shard"), expected)
    assert sharded_df.columns == [*grid_df.columns, "shard", "slot"]


def test_shards_are_balanced_with_skewed_source_and_oversized_group(spark):
    rng = random.Random(0)
    rows = []
    for doc_id in range(3000):
        group = -1 if doc_id % 3 == 0 else rng.randrange(900)
        source = rng.choice(["hot", "hot", "a", "b", "c", None])
        x = rng.choice([None, math.nan, math.inf, *[rng.random()] * 9])
        rows.append((doc_id, 1 + group**2 % 200 + 99 * (group < 0), x, source, group))
    total_bytes = sum(size for _, size, *_ in rows)
    options = {"group_col": "copy_of", "target_bytes": total_bytes // 7 + 1}
    shards = group_by_shard(
        assign_shards(table(spark, rows, POINT_SCHEMA), ["x", "source"], **options)
    )

    assert sorted(
        row.doc_id for shard_rows in shards.values() for row in shard_rows
    ) == list(range(3000))
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(7)]
    assert sizes == pytest.approx([total_bytes / 7] * 7, rel=0.03)
    shard_counts = Counter(
        group
        for shard_rows in shards.values()
        for group in {row.copy_of for row in shard_rows}
    )
    assert [group for group, n_shards in shard_counts.items() if n_shards > 1] == [-1]


def test_handles_nulls_duplicates_and_fewer_rows_than_shards(spark):
    rows = (
        [(None, None, None, None, None)] * 2
        + [(1, 5, 1.0, "a", 1)] * 2
        + [(2, 10**12, 1.0, "", 2)]
    )
    df = table(spark, rows, POINT_SCHEMA).withColumnsRenamed(
        {"root": "shard", "node": "SLOT"}
    )
    sharded_df = assign_shards(df, ["x", "source"], group_col="copy_of", n_shards=8)
    assert set(group_by_shard(sharded_df)) <= set(range(8))
    assert_same_rows(sharded_df.drop("shard", "slot"), df.drop("shard", "slot"))


def test_plan_has_no_python_rdd_or_single_partition_operators(spark):
    df = spark.range(100).selectExpr("id AS doc_id", "id AS size")
    plan = (
        assign_shards(df, ["size"], n_shards=2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "SinglePartition")
    )
