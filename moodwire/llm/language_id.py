"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample using FTRL-Proximal with an elastic-net penalty (McMahan et al., KDD 2013), and the softmax
temperature is calibrated on a held-out split of that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    create_map,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    substring,
    xxhash64,
)

from moodwire.llm.batches import (
    CHUNK_BYTES,
    list_array,
    map_batches,
    map_values,
    lengths_to_offsets,
    release_memory,
    run_starts,
    iter_text_chunks,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 3

# N-grams are hashed into a fixed feature space. With the language limit, this bounds model size.
FEATURE_BITS = 18
MAX_LANGUAGES = 500

_N_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXCERPT_LENGTH = 120
_MIN_QUOTA = 50
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and FTRL hyperparameters.

    Training uses at most `max_examples` distinct texts, balanced across languages. The sample is
    further capped at `max_entries` non-zero features, using an upper bound based on text length.
    """

    max_examples: int = 4000
    max_entries: int = 40_000_000
    epochs: int = 3
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class Vectors(NamedTuple):
    """Sparse row vectors in CSR format. Every row has at least one entry."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with sublinear term frequencies."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return self._replace(values=values / np.repeat(norms, np.diff(self.offsets)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of `weights`, giving one column per weight row."""
        dot_products = (
            np.add.reduceat(row[self.features] * self.values, self.offsets[:-1])
            for row in weights
        )
        return np.column_stack(list(dot_products)).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `columns` maps features to weight columns; unused features share column 0."""

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = hashed_ngram_counts(texts).tf_idf(self.idf)
            logits = vectors._replace(features=self.columns[vectors.features]).times(
                self.weights
            )
            has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            probabilities = _softmax(logits[has_letter] / self.temperature)
            labels[has_letter], scores[has_letter] = probabilities.argmax(
                1
            ), probabilities.max(1)
        names = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [names.take(labels), scores], ["lang", "score"]
        )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely `lang` and calibrated probability `score`.

    Ties are broken by language sort order. The result is `und` with score 0 if the text is NULL
    or has no letters, or if the model has no languages. It depends only on the text, so duplicate
    rows and other columns have no effect.
    """
    return map_values(sanitize_text(text), model.predict, "lang string, score double")


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on the rows, if any, that have a language label and text containing a letter.

    Duplicate rows all count toward document frequencies but are deduplicated for fitting. The
    model is independent of row order and partitioning.
    """
    labelled = docs.select(docs[lang_col].cast("string"), docs[text_col]).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    labelled = labelled.withColumn("text", sanitize_text("text"))
    lang_counts = labelled.groupBy("lang").agg(
        count("*"), approx_count_distinct("text")
    )
    lang_counts = lang_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageModel(
            [], np.ones(0), np.zeros(0, np.int32), np.zeros((0, 1)), 1.0
        )

    languages, n_texts, n_distinct = map(list, zip(*lang_counts))
    idf = (
        np.log(
            (1 + sum(n_texts)) / (1 + _document_frequencies(labelled)), dtype=np.float32
        )
        + 1
    )
    examples = _examples(labelled, dict(zip(languages, n_distinct)), training)
    model = _fit_model(examples, languages, idf, training)
    # Release the sample's memory, which the driver would otherwise retain through later jobs.
    del examples
    release_memory()
    return model


def hashed_ngram_counts(texts: pa.Array) -> Vectors:
    """Count hashed character n-grams for up to 16,384 texts, lowercased and space-padded."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    base_keys = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(base_keys, [len(text) for text in padded])

    keys, counts = _count_ngrams(code_points, row_keys, 0)
    for start in range(2 * CHUNK_BYTES, len(code_points), 2 * CHUNK_BYTES):
        chunk_keys, chunk_counts = _count_ngrams(code_points, row_keys, start)
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    offsets = np.append(np.searchsorted(keys, base_keys), len(keys))
    return Vectors(
        (keys & (_N_FEATURES - 1)).astype(np.int64), counts.astype(np.float32), offsets
    )


def fit_ftrl(
    vectors: Vectors,
    labels: np.ndarray,
    rows: np.ndarray,
    n_classes: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit multinomial weights (one row per class), visiting `rows` in order in each epoch."""
    shape = vectors.features.max() + 1, n_classes
    adjusted_sums = np.zeros(shape, np.float32)
    squared_sums = np.zeros(shape, np.float32)

    def solve_weights(adjusted: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(adjusted, -training.l1, training.l1) - adjusted
        return thresholded / (
            (training.beta + grad_norm) / training.alpha + training.l2
        )

    for row in np.tile(rows, training.epochs):
        entries = slice(vectors.offsets[row], vectors.offsets[row + 1])
        features = vectors.features[entries]
        values = vectors.values[entries]
        adjusted, squared = adjusted_sums.take(features, 0), squared_sums.take(
            features, 0
        )
        weights = solve_weights(adjusted, grad_norm := np.sqrt(squared))
        errors = _softmax(values @ weights)
        errors[labels[row]] -= 1
        gradient = values[:, None] * errors
        squared_sums[features] = squared = squared + gradient * gradient
        sigma = (np.sqrt(squared) - grad_norm) / training.alpha
        adjusted_sums[features] = adjusted + gradient - sigma * weights
    return solve_weights(adjusted_sums, np.sqrt(squared_sums)).T


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Label smoothing with the weight of one example stops perfect predictions from driving the
    temperature to zero. The loss is convex in inverse temperature, so bisection finds the minimum.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1 / n_classes) / (n_rows + 1)
    low, high = 1 / 20, 20.0
    for _ in range(30):
        middle = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _count_ngrams(
    code_points: np.ndarray, row_keys: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted `row | feature` keys and counts for the n-grams that start in one chunk."""
    chunk = slice(start, start + 2 * CHUNK_BYTES + MAX_NGRAM_LENGTH - 1)
    code_points = code_points[chunk]
    row_keys = row_keys[chunk]
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_keys = row_keys[: min(len(hashes), 2 * CHUNK_BYTES)]
        within_text = start_keys == row_keys[offset : offset + len(start_keys)]
        keys.append(
            (start_keys | hashes[: len(start_keys)] >> (32 - FEATURE_BITS))[within_text]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = run_starts(keys)
    return keys[run_offsets], np.diff(run_offsets, append=len(keys))


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_texts = np.zeros(_N_FEATURES, np.int64)
        for batch in iter_text_chunks(batches):
            np.add.at(n_texts, hashed_ngram_counts(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(n_texts), "n": n_texts[n_texts > 0]}
        )

    partial_counts = map_batches(
        labelled.select("text"), count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _N_FEATURES
    )


def _examples(
    labelled: DataFrame, n_distinct: dict[str, int], training: TrainingConfig
) -> pa.Table:
    """Sample texts and return their n-gram counts with a deterministic random sort key, `draw`.

    Each text is included both in full and as a short excerpt, so the model learns to be less
    confident on short inputs.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, counts, offsets = hashed_ngram_counts(texts)
        arrays = [
            list_array(features.astype(np.int32), offsets),
            list_array(counts, offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["features", "counts"])

    # `draw` approximates a text's rank in a random ordering of the texts in its language.
    lang_counts = create_map(
        *(lit(part) for entry in n_distinct.items() for part in entry)
    )
    text_hash = pmod(xxhash64("text"), lit(1 << 52))
    ranked = labelled.withColumn(
        "draw", text_hash / (1 << 52) * lang_counts[col("lang")]
    )
    quota = max(training.max_examples / len(n_distinct), _MIN_QUOTA)
    sample = ranked.filter(col("draw") < quota).distinct()

    size = text_hash % _MAX_EXCERPT_LENGTH + 1
    start = shiftright(text_hash, 16) % greatest(length("text") - size, lit(1)) + 1
    excerpt = substring("text", start.cast("int"), size.cast("int"))
    n_entries = least(MAX_NGRAM_LENGTH * (length("text") + size + 4), lit(_N_FEATURES))
    costs = (
        sample.orderBy("draw")
        .limit(training.max_examples)
        .select("draw", n_entries)
        .toArrow()
    )
    n_within_budget = np.searchsorted(
        np.cumsum(costs[1].to_numpy()), training.max_entries, "right"
    )
    capped_sample = sample.filter(
        col("draw") <= costs[0][max(n_within_budget, 1) - 1].as_py()
    )

    augmented = capped_sample.select("lang", "draw", posexplode(array("text", excerpt)))
    ngrams = map_values(
        col("col"), featurize, "features array<int>, counts array<float>"
    )
    return (
        augmented.withColumn("grams", ngrams)
        .select("lang", "draw", "pos", "grams.*")
        .toArrow()
    )


def _fit_model(
    examples: pa.Table, languages: list[str], idf: np.ndarray, training: TrainingConfig
) -> LanguageModel:
    sort_keys = [(name, "ascending") for name in ("draw", "lang", "pos")]
    order = pc.sort_indices(examples, sort_keys).to_numpy()
    labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()[order]
    is_held_out = _calibration_rows(labels, examples["draw"].to_numpy()[order])
    is_seen = np.zeros(_N_FEATURES, bool)
    for chunk in examples["features"].chunks:
        is_seen[chunk.flatten().to_numpy()] = True
    feature_index = np.cumsum(is_seen, dtype=np.int32) - 1

    vectors = _example_vectors(examples, order, idf, feature_index)
    weights = fit_ftrl(
        vectors, labels, np.flatnonzero(~is_held_out), len(languages), training
    )
    del vectors
    logits = _example_vectors(examples, order[is_held_out], idf, feature_index).times(
        weights
    )
    temperature = fit_temperature(logits, labels[is_held_out])

    is_used = weights.any(axis=0)
    columns = np.zeros(_N_FEATURES, np.int32)
    columns[np.flatnonzero(is_seen)[is_used]] = np.arange(is_used.sum()) + 1
    weights = np.pad(weights[:, is_used], [(0, 0), (1, 0)])
    return LanguageModel(
        languages, idf, columns, np.ascontiguousarray(weights), temperature
    )


def _example_vectors(
    examples: pa.Table, rows: np.ndarray, idf: np.ndarray, feature_index: np.ndarray
) -> Vectors:
    """Build TF-IDF vectors for `rows` in order, remapping feature ids through `feature_index`.

    Rows are processed one at a time because each vectorized pass would copy the whole sample.
    """
    columns = examples["features"], examples["counts"]
    offsets = lengths_to_offsets(pc.list_value_length(columns[0]).to_numpy()[rows])
    vectors = Vectors(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    for row, start, stop in zip(rows.tolist(), offsets, offsets[1:]):
        features, counts = (column[row].values.to_numpy() for column in columns)
        weighted = Vectors(features, counts, np.array([0, len(features)])).tf_idf(idf)
        vectors.features[start:stop] = feature_index[features]
        vectors.values[start:stop] = weighted.values
    return vectors


def _calibration_rows(labels: np.ndarray, sample_keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth text of each language, along with its excerpt."""
    is_held_out = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        ranks = np.unique(sample_keys[labels == label], return_inverse=True)[1]
        is_held_out[labels == label] = (ranks + 1) % _CALIBRATION_STRIDE == 0
    return is_held_out


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
