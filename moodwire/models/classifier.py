"""A naive Bayes star-rating classifier, trained by counting words in one Spark aggregation.

The counts are additive sufficient statistics. Training therefore scans the texts once, soft
targets cost no more than hard ones, and one pass serves every fold and hyperparameter setting of
a cross-validation. Feature hashing maps words to a fixed number of buckets before counting, which
bounds the model size without dropping any word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from moodwire.functions.sentiment import star_columns
from moodwire.models import to_arrow_list_array
from moodwire.schemas import STARS
from moodwire.sources.filesystem import HadoopPath

CLASSIFIER_FILE = "classifier.parquet"

# Runs of letters, marks and digits, and single symbols such as emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# The model is sent to every task and holds five weights for each bucket in use.
WORD_BUCKETS = 1 << 21

# Sentinel added once to every text. Its counts are the class sizes and its weights the log priors.
_ALL_TEXTS_BUCKET = -1

_COUNT_COLUMNS = [f"n_{star}" for star in STARS]


@dataclass(frozen=True)
class ClassifierParams:
    """Hyperparameters: additive smoothing and the minimum document frequency of a word."""

    smoothing: float = 2.0
    min_texts_per_word: int = 5


@dataclass(frozen=True)
class StarClassifier:
    """Computes a text's logits by summing the `weights` of its distinct hashed `words`."""

    words: pa.Array
    weights: np.ndarray
    word_pattern: str = WORD_PATTERN
    n_buckets: int = WORD_BUCKETS

    @classmethod
    def from_counts(
        cls, counts: pa.Table, params: ClassifierParams
    ) -> "StarClassifier":
        """Build a classifier by converting the output of `count_words` to log probabilities."""
        words = counts["word"].combine_chunks()
        star_counts = np.column_stack(
            [counts[name].to_numpy() for name in _COUNT_COLUMNS]
        )
        is_prior = pc.equal(words, _ALL_TEXTS_BUCKET).to_numpy(zero_copy_only=False)
        is_frequent = ~is_prior & (
            star_counts.sum(axis=1).round() >= params.min_texts_per_word
        )
        likelihoods = star_counts[is_frequent] + params.smoothing
        priors = star_counts[is_prior].sum(axis=0) + 1
        weights = np.log(
            np.vstack([priors / priors.sum(), likelihoods / likelihoods.sum(axis=0)])
        )
        return cls(
            pa.concat_arrays(
                [pa.array([_ALL_TEXTS_BUCKET]), words.filter(is_frequent)]
            ),
            weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StarClassifier":
        content = HadoopPath(spark, f"{folder}/{CLASSIFIER_FILE}").read_bytes()
        table = pq.ParquetFile(pa.BufferReader(content)).read()
        weights = pc.list_flatten(table["weights"]).to_numpy().reshape(-1, len(STARS))
        metadata = table.schema.metadata
        pattern = metadata[b"word_pattern"].decode()
        n_buckets = int(metadata[b"n_buckets"])
        return cls(table["word"].combine_chunks(), weights, pattern, n_buckets)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights to a Parquet file, with the tokenization settings as metadata."""
        weights = pa.FixedSizeListArray.from_arrays(self.weights.ravel(), len(STARS))
        metadata = {"word_pattern": self.word_pattern, "n_buckets": str(self.n_buckets)}
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"word": self.words, "weights": weights}, metadata=metadata),
            buffer,
        )
        HadoopPath(spark, f"{folder}/{CLASSIFIER_FILE}").write_bytes(
            buffer.getvalue().to_pybytes()
        )

    def add_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        return df.withColumn(
            name, self.logits(hash_words(text, self.word_pattern, self.n_buckets))
        )

    def logits(self, words: Column) -> Column:
        """Compute five logits from the output of `hash_words`. Unknown words have zero weight."""
        weights_by_star = np.pad(self.weights, [(0, 1), (0, 0)]).T.copy()
        known_words = self.words

        @arrow_udf("array<double>")
        def summed_word_weights(hashed_texts: pa.Array) -> pa.Array:
            indices = (
                pc.index_in(hashed_texts.flatten(), known_words)
                .fill_null(len(known_words))
                .to_numpy()
            )
            starts = hashed_texts.offsets.to_numpy()[:-1]
            sums = [
                np.add.reduceat(weights[indices], starts) for weights in weights_by_star
            ]
            return to_arrow_list_array(np.column_stack(sums))

        return summed_word_weights(words)


def train_classifier(
    examples: DataFrame, params: ClassifierParams = ClassifierParams()
) -> StarClassifier:
    """Fit a classifier to rows of `text` and `targets` (five star probabilities that sum to 1)."""
    return StarClassifier.from_counts(count_words(examples).toArrow(), params)


def hash_words(
    text: Column, pattern: str = WORD_PATTERN, n_buckets: int = WORD_BUCKETS
) -> Column:
    """Return the distinct hash buckets of all lowercased words in a text, plus the sentinel."""
    words = regexp_extract_all(lower(text), lit(pattern), 0)
    buckets = transform(words, lambda word: pmod(xxhash64(word), lit(n_buckets)))
    return concat(array_distinct(buckets), lit([_ALL_TEXTS_BUCKET]))


def count_words(examples: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum the targets of the texts containing each `word` into `n_1` to `n_5`, per group."""
    occurrences = examples.select(
        *per, *star_columns(col("targets"), "n"), "text"
    ).withColumn("word", explode(hash_words(col("text"))))
    return merge_word_counts(occurrences, per)


def merge_word_counts(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge word counts into one row for each group and word."""
    return counts.groupBy(*per, "word").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
