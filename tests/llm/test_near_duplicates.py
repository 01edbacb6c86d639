"""Tests for sketches, connected components and near-duplicate clusters against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.batches import lengths_to_offsets
from moodwire.llm.components import connected_components
from moodwire.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from moodwire.llm.shingles import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    PackedSets,
    TokenizedTexts,
    mix64,
)
from moodwire.llm.sketches import EMPTY_BIN, compute_sketches, choose_band_width
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_words,
    prose,
    table,
)
from tests.support.compare import assert_same_rows


def as_sets(*sets):
    hashes = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return PackedSets(
        hashes, lengths_to_offsets(np.array([len(elements) for elements in sets]))
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaaaab\0é \n", max_size=60), max_size=5),
    st.integers(1, 5),
)
def test_shingle_intersection_sizes_match_brute_force(texts, width):
    expected = [brute_force.shingles((text or "").split(), width) for text in texts]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), WHITE_SPACE)
    for shingle_sets in (
        tokenized.hashed_shingles(width),
        tokenized.numbered_shingles(width),
    ):
        actual = [shingle_sets.of(row) for row in range(len(texts))]
        intersection_sizes = [np.isin(a, b).sum() for a in actual for b in actual]
        assert intersection_sizes == [len(a & b) for a in expected for b in expected]


def test_sketches_match_sequential_reference():
    sets = as_sets([1], [], range(5), range(300))
    n_bins = 16
    for row, sketch in enumerate(compute_sketches(sets, n_bins).tolist()):
        expected = [EMPTY_BIN] * n_bins
        for round_index in range(2 * n_bins):
            for value in mix64(
                sets.of(row) + np.array([round_index], np.uint64) * GOLDEN_RATIO_64
            ).tolist():
                bin_index = (
                    (value >> 32) * n_bins >> 32
                    if round_index < n_bins
                    else round_index - n_bins
                )
                expected[bin_index] = min(
                    expected[bin_index], round_index << 48 | value % 2**48
                )
        assert sketch == expected and (EMPTY_BIN in sketch) == (row == 1)


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_jaccard_estimates_have_low_bias_and_variance(size):
    starts = range(0, 200 * 3 * size, 3 * size)
    left_sketches, right_sketches = (
        compute_sketches(
            as_sets(*(range(s + shift, s + shift + 2 * size) for s in starts)), 128
        )
        for shift in (0, size)
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert abs(estimates.mean() - 1 / 3) < 0.012
    assert estimates.std() < 1.15 * (2 / 9 / 128) ** 0.5


def test_band_width_increases_with_threshold():
    assert [
        choose_band_width(threshold, 36, 1e-6) for threshold in (0.5, 0.8, 0.85)
    ] == [1, 5, 7]


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    path = rng.sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)] * 2
    rng.shuffle(edges)
    labels = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_per_task
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in labels.items() if node != root]
    )


def test_clustering_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    words = generate_random_words(1, 200)
    long_text = prose(2, 150_000)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 50, 7)]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 is just below it.
    texts += [prose(3, 19), prose(3, 22), prose(4, 18), prose(4, 21)]
    texts += [
        "One  two",
        "one\tTWO",
        "É x y",
        "é x y",
        long_text,
        replace_random_words(long_text, 5, 900),
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS * 2))[::-1]
    rows += [
        rows[-1],
        (None, texts[0]),
        (90, prose(6, 30)),
        (91, prose(6, 30)),
        (91, texts[0]),
    ]
    clusters_df = find_near_duplicates(
        table(spark, rows), shingle_words=3, threshold=0.85
    )
    assert_same_rows(
        clusters_df, brute_force.find_near_duplicate_clusters(rows, 3, 0.85)
    )


def test_large_cluster_has_no_missed_matches(spark):
    base_text = prose(7, 150)
    texts = [base_text] * 30 + [
        replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(120)
    ]
    # Each of these is a near-duplicate of one heavily edited variant and no other document.
    texts += [
        replace_random_words(replace_random_words(base_text, seed, 7), -seed - 1, 2)
        for seed in range(6, 120, 7)
    ]
    texts += [f"{base_text} {prose(seed, 45)}" for seed in range(200, 230)]
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    expected = brute_force.find_near_duplicate_clusters(rows, 3, 0.85)
    clusters_df = find_near_duplicates(
        table(spark, rows), shingle_words=3, threshold=0.85, block_bytes=60_000
    )
    assert_same_rows(clusters_df, expected)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 120


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(8, 200)
    expected = [
        (1, replace_random_words(text, 1, 2)),
        (4, None),
        (5, ""),
        (6, "a"),
        (None, text),
        (None, text),
    ]
    docs_df = table(spark, [*expected, expected[0], (2, text), (3, text), (6, "b")])
    assert_same_rows(drop_near_duplicates(docs_df), table(spark, expected))
