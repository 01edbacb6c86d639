"""Detect the type of a saved model and load it."""

from pyspark.sql import SparkSession

from moodwire.models import Scorer
from moodwire.models.classifier import CLASSIFIER_FILE, StarClassifier
from moodwire.models.token_weights import TokenWeightsModel
from moodwire.models.transformer import (
    GRAPH_FILE,
    HEAD_FOLDER,
    OnnxTransformer,
    EncoderWithHead,
)
from moodwire.schemas import TABLE_SCHEMAS
from moodwire.sources.filesystem import HadoopPath


def load_model(
    spark: SparkSession,
    path: str,
    batch_size: int | None = None,
    whole_texts: bool = False,
) -> Scorer:
    """Load an ONNX transformer (with or without a fitted head), a classifier or token weights.

    `batch_size` overrides the model's default. `whole_texts` disables truncation at 510 tokens
    for token-weight models; the other model types never truncate.
    """
    model_path = HadoopPath(spark, path)
    options = {} if batch_size is None else {"batch_size": batch_size}
    if (model_path / HEAD_FOLDER).exists():
        return EncoderWithHead.load(spark, path, **options)
    if (model_path / GRAPH_FILE).exists():
        return OnnxTransformer.load(spark, path, **options)
    if (model_path / CLASSIFIER_FILE).exists():
        return StarClassifier.load(spark, path)
    weights = spark.read.schema(TABLE_SCHEMAS["model_vocab"]).parquet(path)
    return TokenWeightsModel.from_table(weights, whole_texts=whole_texts, **options)
