"""A pretrained BERT-style transformer, exported to ONNX and run on the executors.

A model folder contains `model.onnx` and `vocab.txt`. The graph takes `input_ids` and, optionally,
`attention_mask` and `token_type_ids`. Its first output is either one vector per text, such as
five logits, or one vector per token, which is mean-pooled over the text.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType

from moodwire.models.wordpiece import PAD, BatchTokenizer, Vocabulary
from moodwire.schemas import STARS
from moodwire.session import materialize, repartition_if_small, create_scratch_folder
from moodwire.sources.filesystem import HadoopPath

GRAPH_FILE = "model.onnx"
VOCABULARY_FILE = "vocab.txt"
HEAD_FOLDER = "head"

BATCH_SIZE = 32

# Texts are sorted by length in groups of this size to reduce padding within each batch.
_SORT_BUFFER_SIZE = 10_000

_FEATURES, _MARGINS = "_features", "_margins"


@dataclass(frozen=True)
class OnnxTransformer:
    """An ONNX model that is fetched once per executor and loaded once per Python worker.

    It splits each text into 510-token windows and takes the length-weighted mean of their outputs.
    """

    folder: str
    shipped_as: str
    vocabulary: Vocabulary
    batch_size: int

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE
    ) -> "OnnxTransformer":
        if batch_size < 1:
            raise ValueError("the batch size must be positive")
        model_path = HadoopPath(spark, folder)
        vocabulary = Vocabulary.from_lines((model_path / VOCABULARY_FILE).read_text())
        # Spark identifies distributed files by name alone, so each model needs a unique one.
        file_name = f"{uuid.uuid4().hex}.onnx"
        staged_path = (
            HadoopPath(spark, create_scratch_folder(spark, "model")) / file_name
        )
        staged_path.fill_from([model_path / GRAPH_FILE])
        spark.sparkContext.addFile(staged_path.uri())
        return cls(folder, file_name, vocabulary, batch_size)

    def add_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add each text's output vector, repartitioning only if there are too few partitions."""
        predict = predict_batch_udf(
            lambda: _OnnxRunner(self).predict,
            return_type=ArrayType(DoubleType()),
            batch_size=_SORT_BUFFER_SIZE,
        )
        return repartition_if_small(df).withColumn(name, predict(text))


@dataclass(frozen=True)
class EncoderWithHead:
    """A pretrained encoder with a classification head fitted to star ratings."""

    encoder: OnnxTransformer
    head: LogisticRegressionModel

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, **encoder_options: int
    ) -> "EncoderWithHead":
        head = LogisticRegressionModel.load(f"{folder}/{HEAD_FOLDER}")
        return cls(OnnxTransformer.load(spark, folder, **encoder_options), head)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder, its vocabulary and the fitted head to a new folder."""
        self.head.save(f"{folder}/{HEAD_FOLDER}")
        source = HadoopPath(spark, self.encoder.folder)
        target = HadoopPath(spark, folder)
        for name in (GRAPH_FILE, VOCABULARY_FILE):
            (target / name).fill_from([source / name])

    def add_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        encoded = self.encoder.add_logits(df, text, _FEATURES)
        scored = self.head.transform(
            encoded.withColumn(_FEATURES, array_to_vector(_FEATURES))
        )
        return scored.select(*df.columns, vector_to_array(_MARGINS).alias(name))


def fit_star_head(
    encoder: OnnxTransformer,
    examples: DataFrame,
    max_iter: int = 20,
    reg_param: float = 1e-3,
) -> EncoderWithHead:
    """Fit a new classification head to rows of `text` and `stars`; the encoder stays frozen.

    The expensive encoder runs once over all texts, and MLlib's distributed fit iterates only over
    the materialized embeddings. Raises ValueError unless every star rating has an example.
    """
    labeled = examples.select("text", (col("stars") - 1).alias("label"))
    if labeled.select("label").distinct().count() < len(STARS):
        raise ValueError("fitting a head takes examples of all five stars")
    encoded = encoder.add_logits(labeled, col("text"), _FEATURES).drop("text")
    embeddings = materialize(encoded, "encoded").withColumn(
        _FEATURES, array_to_vector(_FEATURES)
    )
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        featuresCol=_FEATURES,
        rawPredictionCol=_MARGINS,
        probabilityCol="",
        predictionCol="",
    )
    return EncoderWithHead(encoder, estimator.fit(embeddings))


class _OnnxRunner:
    """Runs an ONNX inference session inside a Python worker."""

    def __init__(self, model: OnnxTransformer) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        self._graph = onnxruntime.InferenceSession(
            SparkFiles.get(model.shipped_as), options
        )
        self._model = model
        self._splitter = BatchTokenizer(model.vocabulary)
        self._pad_id = model.vocabulary.id_of(PAD)

    def predict(self, texts: np.ndarray) -> np.ndarray:
        model = self._model
        windows = self._splitter.model_input(pa.array(texts.ravel()), whole_texts=True)
        ids = model.vocabulary.ids[windows.rows]
        offsets = windows.offsets
        lengths = np.diff(offsets)
        sort_order = np.argsort(lengths)
        batches = np.split(
            sort_order, range(model.batch_size, len(lengths), model.batch_size)
        )
        outputs = np.concatenate(
            [self._run(ids, offsets[batch], lengths[batch]) for batch in batches]
        )
        return windows.per_text(outputs[np.argsort(sort_order)])

    def _run(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(lengths.max())
        mask = positions < lengths[:, None]
        padded = np.where(
            mask, ids.take(starts[:, None] + positions, mode="clip"), self._pad_id
        )
        tensors = {
            "input_ids": padded,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(mask),
        }
        inputs = {
            arg.name: tensors[arg.name].astype(np.int64)
            for arg in self._graph.get_inputs()
        }
        output = self._graph.run(None, inputs)[0]
        if output.ndim == 3:
            return (output * mask[:, :, None]).sum(axis=1) / lengths[:, None]
        return output
