"""Training data preparation, holdout splitting and hyperparameter cross-validation."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, lit, pmod

from moodwire.functions.sentiment import top_star
from moodwire.functions.text import has_text
from moodwire.models.classifier import (
    ClassifierParams,
    StarClassifier,
    merge_word_counts,
    count_words,
    hash_words,
)
from moodwire.operators.evaluation import is_valid_rating
from moodwire.operators.scoring import PROBABILITIES_COLUMN, filter_labelled
from moodwire.schemas import LABEL_COLUMN, STARS, TEXT_COLUMN
from moodwire.session import materialize, run_concurrently

HOLDOUT_MODULUS = 5
N_FOLDS = 3


class FoldScore(NamedTuple):
    """One candidate's exact-match accuracy on the star ratings of a held-out fold."""

    candidate_no: int
    fold_no: int
    n_train: int
    n_test: int
    accuracy: float


def build_rating_examples(ratings: DataFrame) -> DataFrame:
    """Convert valid ratings to examples with `text_id`, `text`, `stars` and one-hot `targets`."""
    targets = array(*((col("stars") == star).cast("double") for star in STARS))
    return ratings.filter(is_valid_rating()).select(
        "text_id", col("body").alias("text"), "stars", targets.alias("targets")
    )


def build_distillation_examples(items: DataFrame, logits_column: str) -> DataFrame:
    """Build examples with `hosted_label` and `targets` from items with text and valid logits.

    The hosted model's probabilities are the soft targets for distillation (Hinton et al., 2015).
    """
    return filter_labelled(
        items.filter(has_text(col(TEXT_COLUMN))), logits_column
    ).select(
        "item_id",
        col(TEXT_COLUMN).alias("text"),
        col(LABEL_COLUMN).alias("hosted_label"),
        col(PROBABILITIES_COLUMN).alias("targets"),
    )


def split_train_holdout(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out rows whose ID is divisible by five."""
    is_held_out = _fold_index(id_column, HOLDOUT_MODULUS) == 0
    return df.filter(~is_held_out), df.filter(is_held_out)


class CrossValidation:
    """K-fold cross-validation by `text_id`, with word counts computed once and reused for all fits."""

    def __init__(self, examples: DataFrame, n_folds: int = N_FOLDS) -> None:
        self._folds = range(n_folds)
        self._examples = examples.withColumn("fold_no", _fold_index("text_id", n_folds))
        self._counts = materialize(
            count_words(self._examples, per=["fold_no"]), "word-counts"
        )

    def scores(self, candidates: Sequence[ClassifierParams]) -> list[FoldScore]:
        """Score every candidate, numbered from 1, on every non-empty fold."""
        tasks = (partial(self._test, fold_no, candidates) for fold_no in self._folds)
        fold_results = run_concurrently(self._examples.sparkSession, *tasks)
        n_rows = sum(n_test for n_test, *_ in fold_results)
        return [
            FoldScore(
                candidate_no, fold_no, n_rows - n_test, n_test, n_correct / n_test
            )
            for fold_no, (n_test, *correct_counts) in enumerate(fold_results)
            for candidate_no, n_correct in enumerate(correct_counts, start=1)
            if n_test
        ]

    def refit(self, params: ClassifierParams) -> StarClassifier:
        """Fit a model on all folds with the given hyperparameters."""
        return StarClassifier.from_counts(
            merge_word_counts(self._counts).toArrow(), params
        )

    def _test(self, fold_no: int, candidates: Sequence[ClassifierParams]) -> Row:
        """Train on the other folds; return this fold's size, then each candidate's correct count."""
        in_fold = col("fold_no") == fold_no
        train_counts = merge_word_counts(self._counts.filter(~in_fold)).toArrow()
        logits = {
            f"logits_{index}": StarClassifier.from_counts(train_counts, params).logits(
                col("words")
            )
            for index, params in enumerate(candidates)
        }
        test_fold = self._examples.filter(in_fold).withColumn(
            "words", hash_words(col("text"))
        )
        correct_counts = (
            count_if(top_star(col(name)) == col("stars")) for name in logits
        )
        return test_fold.withColumns(logits).agg(count("*"), *correct_counts).first()


def select_best_candidate(scores: Sequence[FoldScore]) -> int:
    """Return the `candidate_no` with the highest mean accuracy, breaking ties by lowest number."""
    candidate_numbers = sorted({score.candidate_no for score in scores})
    return max(
        candidate_numbers,
        key=lambda candidate_no: fmean(
            s.accuracy for s in scores if s.candidate_no == candidate_no
        ),
        default=1,
    )


def _fold_index(id_column: str, n_folds: int) -> Column:
    return pmod(id_column, lit(n_folds))
