"""Model evaluation and calibration queries. `model` is any path supported by `load_model`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from moodwire.models.wordpiece import Vocabulary
from moodwire.operators import calibration, evaluation
from moodwire.operators.drift import compute_token_drift
from moodwire.operators.reports import filter_valid_dates
from moodwire.operators.scoring import estimate_label_shares
from moodwire.plans.inputs import read_labelled_items, load_scorer
from moodwire.schemas import HOSTED_LOGITS_COLUMN, STARS, TEXT_COLUMN
from moodwire.sources.tables import read_table


def evaluate_model_on_ratings(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the model's precision, recall and F1 against reader ratings, per language."""
    return evaluation.compute_label_metrics(
        _load_scored_ratings(spark, data_dir, model)
    )


def model_reliability_bins(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute accuracy per confidence bin to assess model calibration."""
    return evaluation.compute_reliability_bins(
        _load_scored_ratings(spark, data_dir, model)
    )


def fit_softmax_temperature(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Fit a softmax temperature to the reader ratings for each language."""
    return calibration.fit_temperatures(_load_scored_ratings(spark, data_dir, model))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text is out of vocabulary or truncated, per language."""
    vocabulary = Vocabulary.from_table(read_table(spark, data_dir, "model_vocab"))
    return evaluation.compute_vocabulary_coverage(
        read_table(spark, data_dir, "rated_texts"), vocabulary
    )


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly token drift from the rated training texts, as a signal for retraining."""
    tokens = read_table(spark, data_dir, "model_vocab")
    rated_texts = read_table(spark, data_dir, "rated_texts").filter(
        col("stars").isin(*STARS)
    )
    drift = compute_token_drift(
        filter_valid_dates(read_table(spark, data_dir, "feed_items")).withColumnRenamed(
            TEXT_COLUMN, "text"
        ),
        rated_texts.withColumnRenamed("body", "text"),
        Vocabulary.from_table(tokens),
        per="month",
    )
    token_lookup = tokens.select("token_id", "token").toDF("rising_id", "rising_token")
    return drift.join(broadcast(token_lookup), "rising_id").drop("rising_id")


def truncation_label_changes(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare labels from truncated and full texts to measure the effect of the length limit."""
    return evaluation.compare_truncated_labels(
        read_table(spark, data_dir, "feed_items"),
        load_scorer(spark, data_dir, model),
        load_scorer(spark, data_dir, model, whole_texts=True),
    )


def label_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the label from summed star probabilities disagrees with the argmax star."""
    return evaluation.compare_top_star_with_label(
        read_table(spark, data_dir, "feed_items"), HOSTED_LOGITS_COLUMN
    )


def compare_local_and_hosted_labels(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare the labels and probabilities predicted by the local and hosted models."""
    items = read_table(spark, data_dir, "feed_items")
    return evaluation.compare_with_hosted(
        items, HOSTED_LOGITS_COLUMN, load_scorer(spark, data_dir, model)
    )


def estimate_label_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sentiment shares, correcting for the hosted model's uniform class prior."""
    return calibration.estimate_priors(
        filter_valid_dates(read_labelled_items(spark, data_dir))
    )


def estimate_shares_from_sample(
    spark: SparkSession, data_dir: str, model: str | None = None, seed: int = 42
) -> DataFrame:
    """Estimate label shares from a random sample of texts to reduce scoring cost."""
    items = read_table(spark, data_dir, "feed_items")
    return estimate_label_shares(items, load_scorer(spark, data_dir, model), seed)


def _load_scored_ratings(
    spark: SparkSession, data_dir: str, model: str | None
) -> DataFrame:
    ratings = read_table(spark, data_dir, "rated_texts")
    return evaluation.score_ratings(ratings, load_scorer(spark, data_dir, model))
