"""Tests for BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm.bpe import Vocabulary, bpe_decode, bpe_encode
from moodwire.llm.pair_index import BOUNDARY, MergeRules, PairIndex
from tests.llm.support import EDGE_CASE_TEXTS, prose, table

EDGE_CASE_FRAGMENTS = [
    *"aAb'slt 1.!\n\t\xa0\N{EM SPACE}\x85\x1c\N{COMBINING ACUTE ACCENT}Σİé🙂<|>",
    *("  ", "'re", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    path = get_tokenizer_path(request.param)
    return Vocabulary.load(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_overlapping_pairs_merge_left_to_right():
    rules = MergeRules(np.array([[0, 0, 2], [2, 0, 3], [2, 1, 4]]))
    symbols = np.array(
        [BOUNDARY, 0, 0, 0, 0, 0, BOUNDARY, 0, 0, 1, BOUNDARY, 0, BOUNDARY]
    )
    merged = PairIndex(symbols, rules).merge_all().tolist()
    assert merged == [BOUNDARY, 2, 3, BOUNDARY, 4, BOUNDARY, 0, BOUNDARY]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text()
    )
)
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_common_characters_match_reference(both):
    assert_matches_reference_tokenizer(
        both, [f"a{c}b {c} 1{c}{c}. '{c}" for c in map(chr, range(0x3100))]
    )


def test_long_texts_and_words_are_not_truncated(both):
    assert_matches_reference_tokenizer(
        both, [prose(1, 50_000), "a" * 100_001, "ab" * 30_000, " " * 9_000 + "x"]
    )


def test_decoding_random_ids_matches_reference(both):
    vocabulary, reference = both
    rng = random.Random(0)
    ids = [
        rng.choices(range(400), k=9) + rng.choices(range(52_000), k=9)
        for _ in range(200)
    ]
    decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode_batch(ids, skip_special_tokens=False)


def test_column_functions_round_trip_edge_cases_and_duplicates(spark):
    vocabulary = Vocabulary.load(get_tokenizer_path("byte_bpe_50k"))
    docs_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    encoded_df = docs_df.withColumn("ids", bpe_encode("text", vocabulary))
    rows = encoded_df.select("text", bpe_decode("ids", vocabulary)).collect()
    assert [decoded for _, decoded in rows] == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]
    ids_df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "ids array<long>")
    assert [
        text for (text,) in ids_df.select(bpe_decode("ids", vocabulary)).collect()
    ] == ["", "ab"]


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizers(change):
    spec = json.loads(Path(get_tokenizer_path("word_bpe_49k")).read_bytes())
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(spec | change)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules(np.array([[2, 0, 3], [0, 1, 2]]))
