"""Model evaluation: metrics against reader ratings, model comparisons and vocabulary coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)

from moodwire.functions.numbers import total
from moodwire.functions.sentiment import star_label, top_star, is_valid_logits
from moodwire.functions.text import has_text
from moodwire.models import Scorer
from moodwire.models.wordpiece import MAX_PIECES, Vocabulary
from moodwire.operators.grouping import share_of_group_total
from moodwire.operators.scoring import (
    LOGITS_COLUMN,
    LABEL_PROBABILITY_COLUMNS,
    label_texts,
    filter_labelled,
    score_texts,
    with_sentiment,
)
from moodwire.schemas import LABEL_COLUMN, LABELS, STARS, TEXT_COLUMN


def is_valid_rating() -> Column:
    """Return whether a rating has body text and one to five stars. Never NULL."""
    return has_text(col("body")) & col("stars").isNotNull() & col("stars").isin(*STARS)


def score_ratings(ratings: DataFrame, model: Scorer) -> DataFrame:
    """Score the valid ratings, adding the model's logits, probabilities and label."""
    return filter_labelled(
        score_texts(ratings.filter(is_valid_rating()), "body", model)
    )


def compute_label_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per language and label."""

    def build_label_counts(label: str) -> Column:
        is_true = star_label(col("stars")) == label
        is_predicted = col(LABEL_COLUMN) == label
        return struct(
            lit(label).alias(LABEL_COLUMN),
            count_if(is_true).alias("n_true"),
            count_if(is_predicted).alias("n_predicted"),
            count_if(is_true & is_predicted).alias("n_correct"),
        )

    label_counts = scored.groupBy("lang").agg(
        array(*map(build_label_counts, LABELS)).alias("tallies")
    )
    return label_counts.select("lang", inline("tallies")).withColumns(
        {
            "precision_rate": try_divide("n_correct", "n_predicted"),
            "recall_rate": try_divide("n_correct", "n_true"),
            "f1": try_divide(2 * col("n_correct"), col("n_true") + col("n_predicted")),
        }
    )


def compute_reliability_bins(scored: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per confidence bin of width 0.1."""
    bin_no = floor(col("confidence").cast("decimal(7, 6)") * 10)
    is_correct = star_label(col("stars")) == col(LABEL_COLUMN)
    return scored.groupBy(least(bin_no, lit(9)).cast("int").alias("bin_no")).agg(
        count("*").alias("n_texts"),
        avg("confidence").alias("mean_confidence"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )


def compare_top_star_with_label(items: DataFrame, logits_column: str) -> DataFrame:
    """Cross-tabulate the most likely star rating with the label from summed class probabilities."""
    counts = (
        filter_labelled(items, logits_column)
        .groupBy(top_star(col(logits_column)).alias("top_star"), LABEL_COLUMN)
        .agg(count("*").alias("n_items"))
    )
    return counts.withColumns(
        {
            "share": share_of_group_total("n_items"),
            "agrees": star_label(col("top_star")) == col(LABEL_COLUMN),
        }
    )


def compare_with_hosted(
    items: DataFrame, hosted_logits_column: str, model: Scorer
) -> DataFrame:
    """Cross-tabulate hosted and local model labels.

    `mean_distance` is the mean total variation distance between their label probabilities.
    """
    valid_items = items.filter(
        has_text(col(TEXT_COLUMN)) & is_valid_logits(col(hosted_logits_column))
    )
    scored = score_texts(valid_items, TEXT_COLUMN, model).filter(
        is_valid_logits(col(LOGITS_COLUMN))
    )
    hosted = with_sentiment(scored, hosted_logits_column).select(
        LOGITS_COLUMN,
        col(LABEL_COLUMN).alias("hosted_label"),
        struct(*LABEL_PROBABILITY_COLUMNS).alias("hosted"),
    )
    distance = (
        total(
            F.abs(col(name) - col("hosted")[name]) for name in LABEL_PROBABILITY_COLUMNS
        )
        / 2
    )
    label_pairs = (
        with_sentiment(hosted)
        .groupBy("hosted_label", col(LABEL_COLUMN).alias("local_label"))
        .agg(count("*").alias("n_items"), avg(distance).alias("mean_distance"))
    )
    share = share_of_group_total("n_items").alias("share")
    return label_pairs.select(
        "hosted_label", "local_label", "n_items", share, "mean_distance"
    )


def compare_truncated_labels(
    items: DataFrame, truncating_model: Scorer, full_text_model: Scorer
) -> DataFrame:
    """Cross-tabulate labels from a model limited to 510 tokens and from a full-text model."""
    texts = label_texts(
        items.filter(has_text(col(TEXT_COLUMN))),
        TEXT_COLUMN,
        truncating_model,
        "cut_label",
    )
    # A token is at least one byte, so texts up to MAX_PIECES bytes are never truncated or rescored.
    long_text = when(octet_length(TEXT_COLUMN) > MAX_PIECES, col(TEXT_COLUMN))
    labelled = label_texts(
        texts.withColumn(TEXT_COLUMN, long_text),
        TEXT_COLUMN,
        full_text_model,
        "whole_label",
    )
    full_text_label = coalesce("whole_label", "cut_label").alias("whole_label")
    counts = labelled.groupBy("cut_label", full_text_label).agg(
        count("*").alias("n_items")
    )
    return counts.withColumn("share", share_of_group_total("n_items"))


def compute_vocabulary_coverage(
    ratings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count unknown, subword continuation and truncated tokens per language."""
    texts = ratings.filter(has_text(col("body")))
    counts = texts.select("lang", vocabulary.piece_counts(col("body")).alias("pieces"))
    n_truncated_tokens = greatest(col("pieces.n_tokens") - MAX_PIECES, lit(0))
    return counts.groupBy("lang").agg(
        count("*").alias("n_texts"),
        *(
            F.sum(col("pieces")[name]).alias(name)
            for name in ("n_tokens", "n_unknown", "n_continuations")
        ),
        count_if(n_truncated_tokens > 0).alias("n_truncated"),
        F.sum(n_truncated_tokens).alias("n_tokens_cut"),
    )
