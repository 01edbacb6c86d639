"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.models import Scorer
from moodwire.models.loading import load_model
from moodwire.operators.scoring import filter_labelled, with_sentiment
from moodwire.schemas import HOSTED_LOGITS_COLUMN
from moodwire.sources.tables import read_table, get_table_path


def load_scorer(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    batch_size: int | None = None,
    whole_texts: bool = False,
) -> Scorer:
    """Load the model at path `model`, defaulting to the token weights in `model_vocab`."""
    return load_model(
        spark, model or get_table_path(data_dir, "model_vocab"), batch_size, whole_texts
    )


def read_hosted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed items with the hosted model's label, which may be null."""
    return with_sentiment(
        read_table(spark, data_dir, "feed_items"), HOSTED_LOGITS_COLUMN
    )


def read_labelled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the feed items labelled by the hosted model."""
    return filter_labelled(
        read_table(spark, data_dir, "feed_items"), HOSTED_LOGITS_COLUMN
    )
