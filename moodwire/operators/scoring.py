"""Assign sentiment labels from text or from logits precomputed by an external model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from moodwire.functions.sentiment import (
    collapse_probabilities,
    max_logit,
    sentiment_label,
    softmax,
    is_valid_logits,
)
from moodwire.functions.text import has_text
from moodwire.models import Scorer
from moodwire.models.wordpiece import PAD, Vocabulary
from moodwire.operators.columns import (
    with_column_no_pushdown,
    insert_column_after,
    require_text_column,
)
from moodwire.operators.grouping import with_group_max
from moodwire.schemas import LABEL_COLUMN, LABELS, TEXT_COLUMN
from moodwire.session import materialize, get_parallelism

LOGITS_COLUMN = "logits"
PROBABILITIES_COLUMN = "probabilities"
LABEL_PROBABILITY_COLUMNS = ("negative", "neutral", "positive")

SAMPLE_SIZE = 20_000


def score_texts(df: DataFrame, column: str, model: Scorer) -> DataFrame:
    """Add the model's five `logits`; NULL for NULL or empty text."""
    text = require_text_column(df, column)
    scored = model.add_logits(df, coalesce(text, lit("")), LOGITS_COLUMN)
    return with_column_no_pushdown(
        scored, LOGITS_COLUMN, when(has_text(text), col(LOGITS_COLUMN))
    )


def with_sentiment(df: DataFrame, logits_column: str = LOGITS_COLUMN) -> DataFrame:
    """Add five star `probabilities`, three label probabilities, the label and its `confidence`.

    All are NULL in rows whose logits are not five finite numbers.
    """
    label_probs = [col(name) for name in LABEL_PROBABILITY_COLUMNS]
    return (
        df.withColumn("_peak", max_logit(col(logits_column)))
        .withColumn(PROBABILITIES_COLUMN, softmax(col(logits_column), col("_peak")))
        .drop("_peak")
        .withColumns(collapse_probabilities(col(PROBABILITIES_COLUMN)))
        .withColumns(
            {
                LABEL_COLUMN: sentiment_label(*label_probs),
                "confidence": greatest(*label_probs),
            }
        )
    )


def filter_labelled(df: DataFrame, logits_column: str = LOGITS_COLUMN) -> DataFrame:
    """Keep rows with valid logits and label them using `with_sentiment`.

    Filtering on the label afterwards would make Spark compute the softmax a second time.
    """
    return with_sentiment(df.filter(is_valid_logits(col(logits_column))), logits_column)


def label_texts(
    df: DataFrame, column: str, model: Scorer, output_column: str = LABEL_COLUMN
) -> DataFrame:
    """Add only the label for a text column. All rows are kept; NULL or empty text gets NULL."""
    # Pack the input row into a struct to avoid name collisions with intermediate columns.
    packed = df.select(
        struct("*").alias("row"), require_text_column(df, column).alias("text")
    )
    labelled = with_sentiment(score_texts(packed, "text", model))
    return labelled.select("row.*", col(LABEL_COLUMN).alias(output_column))


def enrich_sentiment(combined: DataFrame, model: Scorer) -> DataFrame:
    """Insert the sentiment label column directly after the text column.

    Raises ValueError if the text column is missing or the table is already labelled.
    """
    labelled = label_texts(combined, TEXT_COLUMN, model, "_label")
    return insert_column_after(labelled, TEXT_COLUMN, LABEL_COLUMN, col("_label")).drop(
        "_label"
    )


def tokenize_texts(df: DataFrame, column: str, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize a text column, adding `token_ids` and `n_tokens`; both are NULL for NULL text."""
    tokenized = df.withColumn(
        "token_ids", vocabulary.token_ids(require_text_column(df, column))
    )
    return tokenized.withColumn("n_tokens", array_size("token_ids"))


def pad_batches(
    items: DataFrame, vocabulary: Vocabulary, batch_column: str = "file_id"
) -> DataFrame:
    """Replace each item's text with `input_ids` and an `attention_mask` padded to `batch_width`.

    `batch_width` is the longest sequence length in the item's batch. Items without text are dropped.
    """
    texts = items.filter(has_text(col(TEXT_COLUMN)))
    tokens = materialize(
        tokenize_texts(texts, TEXT_COLUMN, vocabulary).drop(TEXT_COLUMN), "tokens"
    )
    pad_length = col("batch_width") - col("n_tokens")
    padding = array_repeat(lit(vocabulary.id_of(PAD)).cast("bigint"), pad_length)
    mask = concat(array_repeat(lit(1), "n_tokens"), array_repeat(lit(0), pad_length))
    return (
        with_group_max(
            tokens, batch_column, "n_tokens", "batch_width", row_id="item_id"
        )
        .withColumns(
            {"input_ids": concat("token_ids", padding), "attention_mask": mask}
        )
        .drop("token_ids", "n_tokens")
    )


def estimate_label_shares(
    items: DataFrame, model: Scorer, seed: int, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate the three label shares by scoring only a uniform sample of the texts.

    Sampling takes the items with the smallest seeded hash of `item_id`, so it is independent of
    partitioning. With 20,000 texts, the standard error of each share is below 0.004.
    """
    population = items.filter(has_text(col(TEXT_COLUMN)))
    n_population = population.count()
    sample_key = xxhash64(lit(seed), "item_id") / 2.0**64 + 0.5
    # Pre-filter to the sample size plus ten standard deviations to keep the final sort small.
    n_candidates = sample_size + 10 * math.sqrt(sample_size) + 10
    candidates = population.filter(sample_key <= n_candidates / max(n_population, 1))
    sample = (
        candidates.select(TEXT_COLUMN, "item_id")
        .orderBy(sample_key, "item_id")
        .limit(sample_size)
    )

    counts = label_texts(
        sample.repartition(get_parallelism(items.sparkSession)), TEXT_COLUMN, model
    ).agg(
        count("*").alias("n_sampled"),
        *(count_if(col(LABEL_COLUMN) == label).alias(label) for label in LABELS),
    )
    by_label = counts.filter(col("n_sampled") > 0).unpivot(
        "n_sampled", list(LABELS), LABEL_COLUMN, "n"
    )
    return by_label.select(
        LABEL_COLUMN,
        (col("n") / col("n_sampled")).alias("approx_share"),
        "n_sampled",
        lit(n_population).cast("bigint").alias("n_population"),
    )
