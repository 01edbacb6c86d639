"""Jobs that train, save and evaluate models."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from moodwire.functions.sentiment import star_columns, star_label
from moodwire.models import Scorer
from moodwire.models.classifier import ClassifierParams, train_classifier
from moodwire.models.transformer import OnnxTransformer, fit_star_head
from moodwire.operators.evaluation import is_valid_rating
from moodwire.operators.scoring import (
    PROBABILITIES_COLUMN,
    label_texts,
    score_texts,
    with_sentiment,
)
from moodwire.operators.training import (
    CrossValidation,
    select_best_candidate,
    split_train_holdout,
    build_rating_examples,
    build_distillation_examples,
)
from moodwire.schemas import LABEL_COLUMN
from moodwire.session import materialize, run_concurrently

log = logging.getLogger(__name__)

CANDIDATES = (
    ClassifierParams(smoothing=1.0, min_texts_per_word=2),
    ClassifierParams(smoothing=2.0, min_texts_per_word=5),
    ClassifierParams(smoothing=4.0, min_texts_per_word=10),
)

_TUNING_REPORT_SCHEMA = pa.schema(
    {
        "candidate_no": pa.int32(),
        "fold_no": pa.int32(),
        "settings": pa.string(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "accuracy": pa.float64(),
        "is_best": pa.bool_(),
    }
)


def train_on_ratings(
    ratings: DataFrame, model_path: str, params: ClassifierParams = ClassifierParams()
) -> None:
    """Train a star-rating classifier on all valid ratings and save it."""
    _train_and_save(build_rating_examples(ratings), model_path, params)


def train_and_test(
    ratings: DataFrame, model_path: str, params: ClassifierParams = ClassifierParams()
) -> DataFrame:
    """Train and save a star-rating classifier, and return its predictions on the holdout set."""
    train_df, holdout_df = split_train_holdout(
        build_rating_examples(ratings), "text_id"
    )
    model, n_invalid = run_concurrently(
        ratings.sparkSession,
        lambda: _train_and_save(train_df, model_path, params),
        ratings.filter(~is_valid_rating()).count,
    )
    log.info("%d ratings lack a text or one to five stars and were not used", n_invalid)
    return _test_on_ratings(model, holdout_df)


def tune_and_refit(
    ratings: DataFrame,
    model_path: str,
    candidates: Sequence[ClassifierParams] = CANDIDATES,
) -> DataFrame:
    """Cross-validate the candidates, refit and save the best, and return every fold's score."""
    spark = ratings.sparkSession
    cv = CrossValidation(build_rating_examples(ratings))
    scores = cv.scores(candidates)
    best_candidate_no = select_best_candidate(scores)
    cv.refit(candidates[best_candidate_no - 1]).save(spark, model_path)
    log.info(
        "saved the best candidate, %s, to %s",
        candidates[best_candidate_no - 1],
        model_path,
    )
    rows = [
        score._asdict()
        | {
            "settings": str(candidates[score.candidate_no - 1]),
            "is_best": score.candidate_no == best_candidate_no,
        }
        for score in scores
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _TUNING_REPORT_SCHEMA))


def distill(items: DataFrame, logits_column: str, model_path: str) -> DataFrame:
    """Distill the teacher logits into a text-only student classifier and save it.

    Returns the `hosted_label` and `student_label` of the holdout items.
    """
    train_df, holdout_df = split_train_holdout(
        build_distillation_examples(items, logits_column), "item_id"
    )
    student = _train_and_save(train_df, model_path, ClassifierParams())
    labelled = label_texts(holdout_df, "text", student, "student_label")
    labels = materialize(
        labelled.select("item_id", "hosted_label", "student_label"), "held-out"
    )
    _log_holdout_rate("agreement", labels, col("hosted_label") == col("student_label"))
    return labels


def fit_head_and_test(
    ratings: DataFrame, encoder: OnnxTransformer, model_path: str
) -> DataFrame:
    """Fit and save a star-rating head on a pretrained encoder; return the holdout predictions."""
    train_df, holdout_df = split_train_holdout(
        build_rating_examples(ratings), "text_id"
    )
    model = fit_star_head(encoder, train_df)
    model.save(ratings.sparkSession, model_path)
    return _test_on_ratings(model, holdout_df)


def _train_and_save(
    examples: DataFrame, model_path: str, params: ClassifierParams
) -> Scorer:
    model = train_classifier(examples, params)
    model.save(examples.sparkSession, model_path)
    log.info("saved a classifier with %s to %s", params, model_path)
    return model


def _test_on_ratings(model: Scorer, holdout_df: DataFrame) -> DataFrame:
    scored = with_sentiment(score_texts(holdout_df, "text", model))
    projected = scored.select(
        "text_id", "stars", *star_columns(col(PROBABILITIES_COLUMN), "p"), LABEL_COLUMN
    )
    predictions = materialize(projected, "held-out")
    _log_holdout_rate(
        "accuracy", predictions, star_label(col("stars")) == col(LABEL_COLUMN)
    )
    return predictions


def _log_holdout_rate(metric_name: str, df: DataFrame, is_match: Column) -> None:
    n_matches, n_rows = df.agg(count_if(is_match), count("*")).first()
    log.info(
        "held-out %s: %d of %d (%.1f%%)",
        metric_name,
        n_matches,
        n_rows,
        100 * n_matches / max(n_rows, 1),
    )
