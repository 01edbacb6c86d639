"""Tests for branch-and-bound top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from moodwire.llm.top_k_search import quantize_vector, top_inner_products
from tests.llm import brute_force
from tests.llm.support import table
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search(spark, queries, candidates, k, **options):
    input_dfs = (table(spark, rows, VECTOR_SCHEMA) for rows in (queries, candidates))
    return top_inner_products(*input_dfs, k, **options)


@pytest.mark.parametrize("block_values", [1 << 22, 2500])
def test_matches_brute_force_on_clustered_vectors_with_ties(spark, block_values):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-9, 10, (60, 27))
    vectors = centroids[rng.integers(0, 60, 1500)] + rng.integers(-1, 2, (1500, 27))
    vectors[::3], vectors[5::50] = vectors[0], 0
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist()))
    result_df = search(spark, rows[:140], rows, 3, block_values=block_values)
    assert_same_rows(result_df, brute_force.top_inner_products(rows[:140], rows, 3))


def test_handles_edge_case_vectors(spark):
    valid = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1] * 11),
        (5, [2**31 + 1]),
        (6, [2**30 + 1, 1]),
    ]
    invalid = [(None, [9, 9]), (7, None), (8, [9, None])]
    result_df = search(spark, (valid + invalid) * 2, [*valid, *invalid, valid[1]], 20)
    assert_same_rows(
        result_df, brute_force.top_inner_products(valid, [*valid, valid[1]], 20)
    )


def test_scores_are_clamped_to_int64_range(spark):
    result_df = search(spark, [(0, [2**62])], [(1, [-4]), (2, [4]), (3, [1])], 3)
    assert_same_rows(
        result_df, [(0, 1, 2, 2**63 - 1), (0, 2, 3, 2**62), (0, 3, 1, -(2**63))]
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        search(spark, [], [(1, [1])], 2).isEmpty()
        and search(spark, [(1, [1])], [], 2).isEmpty()
    )


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_input(spark):
    vectors = [[0.5, -0.01, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [v for (v,) in df.select(quantize_vector("v", 64)).collect()] == [
        [32, -1, 0],
        [],
        *[None] * 4,
    ]
