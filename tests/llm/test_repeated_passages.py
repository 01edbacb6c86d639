"""Tests for suffix sorting and passage deduplication against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.repeated_passages import remove_repeated_passages
from moodwire.llm.suffix_sorting import (
    common_prefix_lengths,
    multikey_quicksort,
    to_sort_keys,
)
from moodwire.llm.suffixes import NGRAM_BYTES, Suffixes, iter_anchored_suffixes
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, prose, table


def assert_matches_brute_force(spark, rows, min_bytes=50, **kwargs):
    result_rows = remove_repeated_passages(
        table(spark, rows), min_bytes=min_bytes, **kwargs
    ).collect()
    actual = [
        (doc_id, n, bytes(kept_bytes), list(map(tuple, spans)))
        for doc_id, n, kept_bytes, spans in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.without_repeats(rows, min_bytes), key=repr
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 0, 0, 1, 255]), min_size=19, max_size=19)
    )
)
def test_multikey_quicksort_and_common_prefix_lengths_match_reference(rows):
    keys = to_sort_keys(np.array(rows, np.uint8).reshape(-1, 19))
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(rows)))
    assert (sorted_rows := [rows[i] for i in order]) == sorted(rows)
    padded = [bytes(row).ljust(24, b"\0") for row in sorted_rows]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(padded, padded[1:])]
    assert common_prefix_lengths(keys[order][1:], keys[order][:-1]).tolist() == expected


def test_packed_suffixes_cover_each_window_exactly_once():
    texts = [b"", b"\0" * 70, prose(1, 25_000).encode(), b"x" * 49, b"y" * 50]
    batch = pa.record_batch({"doc_id": range(5), "variant": [0] * 5, "text": texts})
    suffixes = Suffixes.unpack(
        Suffixes.concatenate(list(iter_anchored_suffixes(batch, 50))).pack(), 50
    )
    windows = [
        (doc_id, position - offset, suffix[50 - NGRAM_BYTES - offset :][:50].tobytes())
        for (doc_id, _, position, n_before, n_after), suffix in zip(
            suffixes.origins.tolist(), suffixes.strings
        )
        for offset in range(50 - n_after, n_before + 1)
    ]
    expected = [
        (doc_id, i, t[i : i + 50])
        for doc_id, t in enumerate(texts)
        for i in range(len(t) - 49)
    ]
    assert sorted(windows) == expected
    assert len(suffixes.origins) < len(expected) / 18


def test_keeps_passage_only_in_document_with_lowest_id(spark):
    passage = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    rows = [
        (2, f"<{passage}>"),
        (1, f"{passage}|{passage}"),
        (3, passage[:49]),
        (4, passage[49:]),
    ]
    result_rows = remove_repeated_passages(table(spark, rows)).collect()
    assert {row.doc_id: bytes(row.kept).decode() for row in result_rows} == dict(
        rows
    ) | {2: "<>"}


@pytest.mark.parametrize("bucket_suffixes", [1_000_000, 1500])
def test_handles_edge_cases_duplicates_and_long_texts(spark, bucket_suffixes):
    base_text = prose(1, 120, "abcdé漢")
    long_text = prose(2, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 2000),
        "\0" * 49,
        "\0" * 60,
        "\0" * 55 + "a",
    ]
    texts += (
        [base_text] * 60
        + [replace_random_words(base_text, seed, 9) for seed in range(60)]
        + ["ab" * 3000] * 2
    )
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (None, base_text),
        (600, base_text),
        (600, prose(3, 40) + base_text),
        (2**63 - 1, base_text),
    ]
    assert_matches_brute_force(spark, rows, bucket_suffixes=bucket_suffixes)


@pytest.mark.parametrize("length", [8, 17, 50])
def test_handles_bucket_boundaries_in_repetitive_text(spark, length):
    rng = random.Random(length)
    fragments = ["a" * 13, "a" * 6 + "b", "\0"]
    texts = [
        "".join(rng.choices(fragments, [6, 3, 1], k=rng.randrange(40)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, bucket_suffixes=1500 // length * 3
    )
