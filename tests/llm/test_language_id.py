"""Tests for language identification on synthetic languages with distinct letter frequencies."""

import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.batches import release_memory
from moodwire.llm.language_id import (
    TrainingConfig,
    fit_temperature,
    hashed_ngram_counts,
    identify_language,
    train_language_model,
)
from tests.llm.support import prose, table

ALPHABETS = {"aa": "aaabcdeefgh", "bb": "abbbcdefggh", "cc": "абвгд漢字"}
LABELLED_TEXT_SCHEMA = "lang string, text string"


def generate_corpus(seeds, n_words=40):
    return [
        (lang, prose(seed, n_words, ALPHABETS[lang]))
        for lang in ALPHABETS
        for seed in seeds
    ]


def predict_languages(spark, model, texts):
    docs_df = table(spark, [(None, text) for text in texts])
    return [
        tuple(pred)
        for (pred,) in docs_df.select(identify_language("text", model)).collect()
    ]


def get_anonymous_rss_bytes():
    return (
        int(re.search(r"RssAnon:\s*(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("dd", None),
        ("dd", "123"),
        *generate_corpus([0]) * 100,
    ]
    return train_language_model(
        table(spark, generate_corpus(range(60)) + edge_cases, LABELLED_TEXT_SCHEMA)
    )


def test_ngram_counts_cover_full_text():
    texts = ["", "Abab", "é🙂", "abc" * 400_000 + "xyz", "b"]
    vectors = hashed_ngram_counts(pa.array(texts))
    for text, start, stop in zip(texts, vectors.offsets, vectors.offsets[1:]):
        padded = f" {text.lower()} "
        ngram_counts = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(vectors.values[start:stop]) == sorted(ngram_counts.values())


def test_predicts_language_of_held_out_texts(spark, model):
    rows = generate_corpus(range(100, 150))
    predictions = predict_languages(spark, model, [text for _, text in rows])
    assert [lang for lang, _ in predictions] == [lang for lang, _ in rows]
    assert model.languages == list(ALPHABETS)


def test_scores_are_calibrated_on_short_texts(spark, model):
    rows = generate_corpus(range(100, 600), n_words=2)
    predictions = predict_languages(spark, model, [text for _, text in rows])
    accuracy = np.mean(
        [pred == lang for (pred, _), (lang, _) in zip(predictions, rows)]
    )
    assert 0.75 < accuracy < 1
    assert np.mean([score for _, score in predictions]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " ", "12 ½ 🙂!"])
        == [("und", 0.0)] * 4
    )


def test_long_texts_are_not_truncated(spark, model):
    text = f"{prose(1, 3000, ALPHABETS['aa'])} {prose(2, 200_000, ALPHABETS['cc'])}"
    assert [lang for lang, _ in predict_languages(spark, model, [text] * 2)] == [
        "cc",
        "cc",
    ]


def test_training_handles_unlabelled_and_single_class_data(spark):
    for rows, expected in [
        ([(None, "abc")], ("und", 0.0)),
        ([("aa", "abc")], ("aa", 1.0)),
    ]:
        model = train_language_model(table(spark, rows, LABELLED_TEXT_SCHEMA))
        assert predict_languages(spark, model, ["xyz"]) == [expected]


def test_l1_regularized_model_is_sparse_and_independent_of_row_order(spark, model):
    rows = generate_corpus(range(60))
    config = TrainingConfig(l1=0.2, max_examples=90)
    forward_model, reversed_model = (
        train_language_model(table(spark, r, LABELLED_TEXT_SCHEMA), training=config)
        for r in (rows, rows[::-1])
    )
    assert np.array_equal(forward_model.weights, reversed_model.weights)
    assert 1 < forward_model.weights.shape[1] < model.weights.shape[1] / 4


def test_training_copies_sample_once_and_releases_memory(spark):
    texts = [prose(seed, 600) for seed in range(1500)]
    docs_df = table(spark, zip(["aa", "bb"] * 750, texts), LABELLED_TEXT_SCHEMA)
    sample_bytes = 8 * len(hashed_ngram_counts(pa.array(texts)).features)
    release_memory()
    baseline_rss = get_anonymous_rss_bytes()
    tracemalloc.start()
    try:
        train_language_model(docs_df)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (get_anonymous_rss_bytes() - baseline_rss) / sample_bytes < 0.75
    assert peak_bytes / sample_bytes < 2.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
