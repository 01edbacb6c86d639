"""Queries for tokenization, sentiment scoring, and serializing and validating predictions.

The `model` parameter is the path to any model supported by `load_model`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.functions.sentiment import star_columns
from moodwire.jobs import scoring as jobs
from moodwire.models.wordpiece import Vocabulary
from moodwire.operators import predictions, scoring
from moodwire.operators.grouping import split_by_range
from moodwire.operators.posts import get_latest_fetches
from moodwire.plans.inputs import read_hosted_items, load_scorer
from moodwire.schemas import COMBINED_COLUMNS, LABEL_COLUMN, TEXT_COLUMN
from moodwire.session import create_scratch_folder
from moodwire.sources.tables import read_table


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each item's text into the model's token IDs."""
    tokenized = scoring.tokenize_texts(
        _items(spark, data_dir), TEXT_COLUMN, _vocabulary(spark, data_dir)
    )
    return tokenized.select("item_id", "token_ids", "n_tokens")


def pad_token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model input batch per file, with padded token IDs and attention masks."""
    texts = _items(spark, data_dir).select("item_id", "file_id", TEXT_COLUMN)
    padded = scoring.pad_batches(texts, _vocabulary(spark, data_dir))
    return padded.select(
        "item_id", "file_id", "batch_width", "input_ids", "attention_mask"
    )


def score_text_logits(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Return the model's five raw logits for the latest title of each post."""
    titles = get_latest_fetches(read_table(spark, data_dir, "forum_posts"), "title")
    scored = scoring.score_texts(
        titles, "title", load_scorer(spark, data_dir, model, batch_size)
    )
    return scored.select("id", *star_columns(col(scoring.LOGITS_COLUMN), "logit"))


def label_hosted_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hosted model logits to star probabilities, sentiment probabilities and a label."""
    star_probabilities = star_columns(col(scoring.PROBABILITIES_COLUMN), "p")
    return read_hosted_items(spark, data_dir).select(
        "item_id", *star_probabilities, *scoring.LABEL_PROBABILITY_COLUMNS, LABEL_COLUMN
    )


def score_and_publish(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Label every combined row and publish the enriched table with its CSV export."""
    combined = _items(spark, data_dir).select("item_id", *COMBINED_COLUMNS)
    output_dir = create_scratch_folder(spark, "score")
    return jobs.score_and_publish(
        combined, load_scorer(spark, data_dir, model, batch_size), output_dir
    )


def incremental_score_store(
    spark: SparkSession, data_dir: str, model: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Populate the score store incrementally, scoring each distinct text only once."""
    scorer = load_scorer(spark, data_dir, model)
    store = jobs.ScoreStore(spark, create_scratch_folder(spark, "score-store"))
    for batch in split_by_range(_items(spark, data_dir), "file_id", n_runs):
        store.update(batch, scorer)
    return store.read()


def serve_scoring_requests(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Validate and serve scoring requests; return one row per scored record or failed request."""
    return jobs.serve_requests(
        read_table(spark, data_dir, "scoring_requests"),
        read_table(spark, data_dir, "stored_files"),
        load_scorer(spark, data_dir, model),
        create_scratch_folder(spark, "serve"),
    )


def encode_labels_json(
    spark: SparkSession,
    data_dir: str,
    content_type: str | None = predictions.JSON_CONTENT_TYPE,
) -> DataFrame:
    """Serialize each file's hosted labels as a JSON array in row order."""
    items = read_hosted_items(spark, data_dir)
    return predictions.encode_predictions(items, content_type, ["file_id"], "row_no")


def encode_probabilities_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's hosted probabilities as CSV and read the records back."""
    items = read_hosted_items(spark, data_dir)
    return jobs.store_probability_documents(
        items, create_scratch_folder(spark, "probabilities")
    )


def check_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each external model response has exactly one label per input file row."""
    responses = read_table(spark, data_dir, "label_replies")
    return predictions.check_cardinality(_items(spark, data_dir), responses)


def attach_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish external model labels for files whose latest response has one label per row."""
    responses = read_table(spark, data_dir, "label_replies")
    output_dir = create_scratch_folder(spark, "attach")
    return jobs.publish_reply_labels(_items(spark, data_dir), responses, output_dir)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_items")


def _vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, data_dir, "model_vocab"))
