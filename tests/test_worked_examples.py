"""Small test cases with hand-computed expected results."""

from datetime import date

from moodwire.operators.calibration import estimate_priors
from moodwire.operators.posts import compute_top_list_churn
from moodwire.operators.revisions import article_versions
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import make_timestamp

LABEL_BY_SIGN = {"-": "Negative", "0": "Neutral", "+": "Positive"}


def make_may_date(day):
    return date(2024, 5, day)


def make_labelled_df(spark, signs_by_day):
    rows = [
        (make_may_date(day), LABEL_BY_SIGN[sign])
        for day, signs in signs_by_day.items()
        for sign in signs
    ]
    return spark.createDataFrame(rows, "day date, sentiments string")


def test_prior_estimation_after_two_iterations(spark):
    rows = [
        ("2024/05", [1.0, 0.0, 0.0, 0.0, 0.0]),
        ("2024/05", [0.5, 0.0, 0.0, 0.0, 0.5]),
    ]
    items_df = spark.createDataFrame(rows, "month string, probabilities array<double>")
    # The first iteration gives priors of 3/4 and 1/4, which become the second item's posteriors.
    assert_same_rows(
        estimate_priors(items_df, iterations=2), [("2024/05", 2, 7 / 8, 0.0, 1 / 8)]
    )


def test_top_list_churn_compares_consecutive_snapshots(spark):
    previous_rows = [
        ("20240101", "c", post_id, score)
        for post_id, score in [("a", 5), ("b", 1), ("x", None)]
    ]
    current_rows = [
        ("20240301", "c", post_id, score)
        for post_id, score in [("a", 3), ("d", 9), ("x", 7)]
    ]
    top_lists_df = spark.createDataFrame(
        previous_rows + current_rows, ["run_date", "subreddit_id", "id", "score"]
    )
    expected = [
        ("c", "20240101", None, 3, 0, 0, 0),
        ("c", "20240301", "20240101", 1, 2, 1, -2),
    ]
    assert_same_rows(compute_top_list_churn(top_lists_df), expected)


def test_article_versions_span_hours_and_track_reverted_titles(spark):
    titles = {
        0: "a",
        1: "a",
        60: "a",
        120: "a",
        121: None,
        180: None,
        240: "a",
        241: "",
    }
    rows = [
        ("u", title, None, make_timestamp(60 * minute), minute, 0)
        for minute, title in titles.items()
    ]
    base_schema = "url string, title string, description string, polled_at timestamp"
    snapshots_df = spark.createDataFrame(
        rows, f"{base_schema}, response_id bigint, article_no int"
    )
    assert_same_rows(
        article_versions(snapshots_df).drop("url", "description"),
        [
            (1, "a", make_timestamp(0), make_timestamp(60 * 121)),
            (2, None, make_timestamp(60 * 121), make_timestamp(60 * 240)),
            (3, "a", make_timestamp(60 * 240), make_timestamp(60 * 241)),
            (4, "", make_timestamp(60 * 241), None),
        ],
    )
