"""Queries that train a classifier, save it and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import training
from moodwire.models.loading import load_model
from moodwire.operators.scoring import (
    LABEL_PROBABILITY_COLUMNS,
    score_texts,
    with_sentiment,
)
from moodwire.schemas import (
    ENRICHED_COLUMNS,
    HOSTED_LOGITS_COLUMN,
    LABEL_COLUMN,
    TEXT_COLUMN,
)
from moodwire.session import create_scratch_folder
from moodwire.sources.result_tables import VersionedTable
from moodwire.sources.tables import read_table


def train_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-star classifier on reader ratings and predict on the 20% holdout set."""
    return training.train_and_test(
        read_table(spark, data_dir, "rated_texts"), _model_path(spark)
    )


def tune_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of three hyperparameter settings by three-fold cross-validation."""
    return training.tune_and_refit(
        read_table(spark, data_dir, "rated_texts"), _model_path(spark)
    )


def distill_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the hosted model into a lightweight one and compare both on held-out items."""
    items = read_table(spark, data_dir, "feed_items")
    return training.distill(items, HOSTED_LOGITS_COLUMN, _model_path(spark))


def label_feed_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, reload the model, label the combined table and store the result."""
    model_path = _model_path(spark)
    training.train_on_ratings(read_table(spark, data_dir, "rated_texts"), model_path)
    items = read_table(spark, data_dir, "feed_items")
    labelled = with_sentiment(
        score_texts(items, TEXT_COLUMN, load_model(spark, model_path))
    )
    enriched = VersionedTable(spark, create_scratch_folder(spark, "enriched"))
    enriched.full_refresh(
        labelled.select("item_id", *ENRICHED_COLUMNS, *LABEL_PROBABILITY_COLUMNS)
    )
    return enriched.read().select("item_id", *LABEL_PROBABILITY_COLUMNS, LABEL_COLUMN)


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'training')}/model"
