"""Tests for tokenization and scoring models."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodwire.models import wordpiece
from moodwire.models.loading import load_model
from moodwire.models.token_weights import TokenWeightsModel
from moodwire.models.wordpiece import BatchTokenizer, Vocabulary
from moodwire.operators.scoring import label_texts, score_texts
from moodwire.plans.inputs import load_scorer
from moodwire.plans.scoring import score_text_logits
from moodwire.sources.tables import read_table
from tests.support import expected, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import TEXTS
from tests.support.onnx_model import write_embedding_model

fragments = st.sampled_from(
    [
        "vac",
        "CINE",
        "s",
        "a",
        "Café",
        "e\u0301",
        "İ",
        "山",
        "🙂",
        "!",
        "$",
        "—",
        "##",
        "[UNK]",
    ]
    + [" ", "\t", "\r\n", "\u00a0", "\u2028", "\u200b", "\x00", "\x0b", "\x85"]
    + ["\N{REPLACEMENT CHARACTER}", chr(0xE000)]
)


def split(tokenizer, vocabulary, texts):
    offsets, vocab_indices, _ = tokenizer.model_input(pa.array(texts, pa.string()))
    return [
        vocabulary.ids[vocab_indices[start:end]].tolist()
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.fixture(scope="module")
def vocabulary(spark, handmade):
    return Vocabulary.from_table(read_table(spark, handmade.path, "model_vocab"))


def test_tokenizes_with_toy_vocabulary():
    toy_vocab = Vocabulary.from_lines(
        "[PAD]\n[UNK]\n[CLS]\n[SEP]\nvac\n##cine\ncafe\nworks\n!\n"
    )
    token_ids = split(
        BatchTokenizer(toy_vocab),
        toy_vocab,
        ["Vaccine works!", "Café zzz", "", "works " * 600],
    )
    assert token_ids == [[2, 4, 5, 7, 8, 3], [2, 6, 1, 3], [2, 3], [2, *[7] * 510, 3]]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(fragments, max_size=12).map("".join), max_size=5))
def test_tokenizer_matches_python_reference(handmade, vocabulary, texts):
    token_ids = split(BatchTokenizer(vocabulary), vocabulary, texts)
    assert token_ids == [plain.model(handmade).ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_tokens(handmade, vocabulary, monkeypatch):
    monkeypatch.setattr(wordpiece, "_MAX_REMEMBERED_WORDS", 8)
    tokenizer = BatchTokenizer(vocabulary)
    for text in filter(None, TEXTS * 2):
        assert split(tokenizer, vocabulary, [text]) == [plain.model(handmade).ids(text)]


def test_invalid_vocabularies_are_rejected(spark, handmade, monkeypatch):
    vocab_df = read_table(spark, handmade.path, "model_vocab")
    with pytest.raises(ValueError, match=r"lacks \[SEP\]"):
        Vocabulary.from_table(vocab_df.filter("token != '[SEP]'"))
    with pytest.raises(ValueError, match="five finite weights"):
        TokenWeightsModel.from_table(
            vocab_df.withColumn("weights", F.slice("weights", 1, 4))
        )
    monkeypatch.setattr(wordpiece, "MAX_VOCABULARY", 10)
    with pytest.raises(ValueError, match="at most 10"):
        Vocabulary.from_table(vocab_df)


def test_logits_do_not_depend_on_the_batch_size(spark, handmade):
    logits = score_text_logits(spark, handmade.path, batch_size=3)
    assert_same_rows(logits, expected.score_text_logits(handmade))


def test_labelling_preserves_input_columns_that_collide_with_temp_columns(
    spark, handmade
):
    df = spark.createDataFrame(
        [("good", 1, 2, 3, 4)], ["text", "logits", "negative", "row", "a.b"]
    )
    labelled = label_texts(df, "text", load_scorer(spark, handmade.path))
    assert collect_rows(labelled) == [("good", 1, 2, 3, 4, "Positive")]


@pytest.mark.parametrize("batch_size", [1, 32])
def test_onnx_logits_match_python_reference(spark, handmade, tmp_path, batch_size):
    rows = handmade.rows("model_vocab")
    tokens = [row.token for row in rows]
    weights = [row.weights for row in rows]
    model_dir = write_embedding_model(tmp_path / "model", tokens, weights)
    logits = score_text_logits(
        spark, handmade.path, model=model_dir, batch_size=batch_size
    )
    posts = plain.get_latest_posts(handmade.rows("forum_posts"))
    untruncated_ids = {
        post.id
        for post in posts
        if len(plain.model(handmade).pieces(post.title or "")) <= 510
    }
    expected_rows = [
        row for row in expected.score_text_logits(handmade) if row[0] in untruncated_ids
    ]
    assert_same_rows(logits.filter(col("id").isin(untruncated_ids)), expected_rows)
    with pytest.raises(ValueError, match="batch size"):
        load_model(spark, model_dir, batch_size=0)


def test_classifier_graph_is_used_unmodified_and_large_scan_is_not_shuffled(
    spark, tmp_path
):
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "bad", "good"]
    weights = [[0] * 5] * 4 + [[2, 1, 0, 0, 0], [0, 0, 0, 1, 3]]
    model = load_model(
        spark, write_embedding_model(tmp_path / "model", tokens, weights, True)
    )
    texts = spark.createDataFrame([("bad",), ("good bad good",)], ["text"])
    expected_logits = [("bad", [2, 1, 0, 0, 0]), ("good bad good", [2, 1, 0, 2, 6])]
    assert_same_rows(score_texts(texts, "text", model), expected_logits)
    large_df = spark.range(10**11, numPartitions=500).selectExpr("string(id) AS text")
    assert score_texts(large_df, "text", model).rdd.getNumPartitions() == 500


def test_whole_texts_mode_scores_all_token_windows(spark, handmade, tmp_path):
    rows = handmade.rows("model_vocab")
    tokens = [row.token for row in rows]
    weights = [row.weights for row in rows]
    texts = [
        ("good " * 510,),
        ("good " * 510 + "awful " * 1_021,),
        (" ",),
        ("good " * 511,),
    ]
    df = spark.createDataFrame(texts, ["text"]).coalesce(1)
    for model_dir in (None, write_embedding_model(tmp_path / "model", tokens, weights)):
        labelled = label_texts(
            df, "text", load_scorer(spark, handmade.path, model_dir, whole_texts=True)
        )
        labels = dict(collect_rows(labelled))
        assert [labels[text] for (text,) in texts] == [
            "Positive",
            *["Negative"] * 2,
            "Positive",
        ]
