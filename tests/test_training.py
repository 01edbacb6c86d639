"""Trained models outperform the majority-class baseline on held-out data."""

import logging
import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, explode, when

from moodwire.jobs.training import fit_head_and_test, train_and_test
from moodwire.models import classifier
from moodwire.models.classifier import ClassifierParams, train_classifier
from moodwire.models.loading import load_model
from moodwire.operators.scoring import label_texts, score_texts
from moodwire.operators.training import CrossValidation, build_rating_examples
from moodwire.plans import training
from moodwire.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.onnx_model import write_embedding_model

MIN_TRAINING_ROWS = 1_000


def accuracy_gain_over_baseline(pairs):
    """Return the accuracy of (label, prediction) pairs minus the majority-class baseline."""
    label_counts = Counter(label for label, _ in pairs)
    return fmean(label == prediction for label, prediction in pairs) - max(
        label_counts.values()
    ) / len(pairs)


def assert_predicts_ratings(tables, rows):
    held_out = [row for row in plain.get_valid_ratings(tables) if row.text_id % 5 == 0]
    assert_same_rows(
        [row[:2] for row in rows], [(row.text_id, row.stars) for row in held_out]
    )
    for _, _, *probabilities, label in rows:
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        label_probs = sum(probabilities[:2]), probabilities[2], sum(probabilities[3:])
        assert label == plain.LABELS[label_probs.index(max(label_probs))]
    if len(plain.get_valid_ratings(tables)) - len(held_out) >= MIN_TRAINING_ROWS:
        assert (
            accuracy_gain_over_baseline(
                [(plain.LABEL_BY_STARS[r[1]], r[-1]) for r in rows]
            )
            >= 0.15
        )


def test_classifier_beats_baseline_on_held_out_ratings(spark, tables):
    assert_predicts_ratings(
        tables, collect_rows(training.train_star_classifier(spark, tables.path))
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, sample, tmp_path, caplog):
    ratings_df = read_table(spark, sample.path, "rated_texts")
    flipped_stars = when(col("text_id") % 5 == 0, 6 - col("stars")).otherwise(
        col("stars")
    )
    with caplog.at_level(logging.INFO, "moodwire"):
        predictions_df = train_and_test(ratings_df, str(tmp_path / "a"))
    assert "held-out accuracy" in caplog.text and "were not used" in caplog.text
    train_and_test(ratings_df.withColumn("stars", flipped_stars), str(tmp_path / "b"))
    labelled_df = label_texts(
        ratings_df, "body", load_model(spark, str(tmp_path / "b"))
    )
    held_out_df = labelled_df.join(predictions_df, "text_id", "left_semi").select(
        "text_id", "sentiments"
    )
    assert_same_rows(held_out_df, predictions_df.select("text_id", "sentiments"))


def test_naive_bayes_weights_match_smoothed_counts(spark):
    rows = [
        ("Bad bad day", [1.0, 0.0, 0.0, 0.0, 0.0]),
        ("good day", [0.0, 0.0, 0.0, 0.5, 0.5]),
    ]
    examples_df = spark.createDataFrame(rows, "text string, targets array<double>")
    model = train_classifier(
        examples_df, ClassifierParams(smoothing=1, min_texts_per_word=1)
    )
    logits = score_texts(
        spark.createDataFrame([("BAD news",)], ["text"]), "text", model
    ).first()[1]
    prior_counts = [2, 1, 1, 1.5, 1.5]
    likelihoods = [2 / 5, 1 / 3, 1 / 3, 1 / 4, 1 / 4]
    assert logits == pytest.approx(
        [
            math.log(count / 7 * likelihood)
            for count, likelihood in zip(prior_counts, likelihoods)
        ]
    )


def test_feature_hashing_bounds_vocabulary_size(spark, sample):
    ratings_df = read_table(spark, sample.path, "rated_texts")
    buckets_df = ratings_df.select(
        explode(classifier.hash_words(col("body"), n_buckets=200))
    )
    assert buckets_df.distinct().count() == 200 + 1


def test_word_rarer_than_one_in_a_million_affects_logits(spark):
    is_rare = col("id") < 5
    text = when(is_rare, "dreadful").otherwise(" ".join(f"w{i}" for i in range(300)))
    stars = when(is_rare, 1).otherwise(col("id") % 5 + 1)
    ratings_df = (
        spark.range(20_000).select("id", text, stars).toDF("text_id", "body", "stars")
    )
    model = train_classifier(build_rating_examples(ratings_df))
    logits = score_texts(ratings_df.filter("text_id = 0"), "body", model).first().logits
    assert logits[0] - max(logits[1:]) == pytest.approx(math.log(7 / 2), abs=0.01)


def test_tuning_marks_the_best_of_three_candidates(spark, tables):
    valid_ratings = plain.get_valid_ratings(tables)
    fold_sizes = Counter(row.text_id % 3 for row in valid_ratings)
    rows = training.tune_star_classifier(spark, tables.path).collect()
    assert sorted((r.candidate_no, r.fold_no, r.n_train, r.n_test) for r in rows) == [
        (candidate_no, fold, len(valid_ratings) - fold_sizes[fold], fold_sizes[fold])
        for candidate_no in (1, 2, 3)
        for fold in sorted(fold_sizes)
    ]
    by_candidate = sorted(
        plain.group_by(rows, lambda row: (row.candidate_no, row.settings))
    )
    mean_accuracies = {
        key: fmean(row.accuracy for row in group) for key, group in by_candidate
    }
    assert len({params for _, params in mean_accuracies}) == len(mean_accuracies)
    assert all(
        row.is_best
        == (row.candidate_no == max(mean_accuracies, key=mean_accuracies.get)[0])
        for row in rows
    )
    if len(valid_ratings) >= MIN_TRAINING_ROWS:
        baseline_accuracy = max(
            Counter(row.stars for row in valid_ratings).values()
        ) / len(valid_ratings)
        assert max(mean_accuracies.values()) >= baseline_accuracy + 0.15


def test_fold_accuracy_matches_independently_trained_model(spark, sample):
    examples_df = build_rating_examples(read_table(spark, sample.path, "rated_texts"))
    model = train_classifier(examples_df.filter("text_id % 3 != 1"))
    scored_rows = score_texts(
        examples_df.filter("text_id % 3 = 1"), "text", model
    ).collect()
    accuracy = fmean(
        row.logits.index(max(row.logits)) + 1 == row.stars for row in scored_rows
    )
    assert CrossValidation(examples_df).scores([ClassifierParams()])[
        1
    ].accuracy == pytest.approx(accuracy)


def test_distilled_model_agrees_with_hosted_model(spark, tables):
    items = [item for item in tables.rows("feed_items") if item.public_post_comments]
    hosted_labels = {item.item_id: plain.label(item.hosted_logits) for item in items}
    rows = collect_rows(training.distill_hosted_model(spark, tables.path))
    held_out = [
        (item_id, label)
        for item_id, label in hosted_labels.items()
        if label and item_id % 5 == 0
    ]
    assert_same_rows([row[:2] for row in rows], held_out)
    assert all(row[2] in plain.LABELS for row in rows)
    if len(items) - len(rows) >= MIN_TRAINING_ROWS:
        assert accuracy_gain_over_baseline([row[1:] for row in rows]) >= 0.1


def test_trained_model_labels_every_item_with_text(spark, tables):
    items = {item.item_id: item for item in tables.rows("feed_items")}
    rows = collect_rows(training.label_feed_with_trained_model(spark, tables.path))
    assert sorted(row[0] for row in rows) == sorted(items)
    for text, group in plain.group_by(
        rows, lambda row: items[row[0]].public_post_comments
    ):
        ((*label_probs, label),) = {row[1:] for row in group}
        if text:
            assert (
                sum(label_probs) == pytest.approx(1)
                and label == plain.LABELS[label_probs.index(max(label_probs))]
            )
        else:
            assert {*label_probs, label} == {None}
    if len(plain.get_valid_ratings(tables)) >= MIN_TRAINING_ROWS:
        pairs = [(plain.label(items[row[0]].hosted_logits), row[-1]) for row in rows]
        assert (
            fmean(
                hosted == predicted
                for hosted, predicted in pairs
                if hosted and predicted
            )
            >= 0.55
        )


def test_classification_head_is_trained_and_saved_with_encoder(spark, sample, tmp_path):
    vocabulary = sample.rows("model_vocab")
    # Reverse the weights and add a dimension so the embeddings are only usable with a fitted head.
    embeddings = [[*row.weights[::-1], len(row.token)] for row in vocabulary]
    base_model_dir = write_embedding_model(
        tmp_path / "base", [row.token for row in vocabulary], embeddings
    )
    ratings_df = read_table(spark, sample.path, "rated_texts")
    tuned_model_dir = str(tmp_path / "tuned")
    predictions_df = fit_head_and_test(
        ratings_df, load_model(spark, base_model_dir), tuned_model_dir
    )
    assert_predicts_ratings(sample, collect_rows(predictions_df))
    with pytest.raises(ValueError, match="all five stars"):
        fit_head_and_test(
            ratings_df.filter("stars < 5"),
            load_model(spark, base_model_dir),
            tuned_model_dir,
        )
    held_out_df = ratings_df.join(predictions_df, "text_id", "left_semi")
    reloaded_predictions_df = label_texts(
        held_out_df, "body", load_model(spark, tuned_model_dir)
    )
    columns = ["text_id", "sentiments"]
    assert_same_rows(
        reloaded_predictions_df.select(columns), predictions_df.select(columns)
    )
