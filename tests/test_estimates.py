"""Tests that approximate and fitted results match exact values within the stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import udf

from moodwire.operators.calibration import fit_temperatures
from moodwire.operators.scoring import estimate_label_shares
from moodwire.plans import dashboard, quality
from moodwire.plans.inputs import load_scorer
from moodwire.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


def test_approx_distinct_urls_are_within_tolerance(spark, tables):
    urls = {}
    for item in tables.rows("feed_items"):
        label = plain.label(item.hosted_logits)
        month = plain.extract_valid_month(item.published_date)
        for period in (month, "all") if label and month else ():
            urls.setdefault((period, label), []).append(item.url)
    rows = collect_rows(dashboard.approx_distinct_urls(spark, tables.path))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in urls.items()
    )
    for month, label, _, estimate in rows:
        exact = len(set(urls[month, label]) - {None})
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_confidence_quantiles_have_bounded_rank_error(spark, tables):
    logits = [item.hosted_logits for item in tables.rows("feed_items")]
    confidences = {
        label: np.array([max(plain.sums(entry)) for entry in group])
        for label, group in plain.group_by(logits, plain.label)
        if label
    }
    rows = sorted(
        collect_rows(dashboard.approx_confidence_quantiles(spark, tables.path))
    )
    assert [row[:3] for row in rows] == [
        (label, percentile, len(confidences[label]))
        for label in sorted(confidences)
        for percentile in (5, 25, 50, 75, 95)
    ]
    for label, percentile, n, value in rows:
        assert (confidences[label] < value - 1e-9).sum() <= (
            percentile / 100 + 0.01
        ) * n + 1
        assert (confidences[label] <= value + 1e-9).sum() >= (
            percentile / 100 - 0.01
        ) * n - 1


def compute_exact_shares(tables):
    texts = [item.public_post_comments for item in tables.rows("feed_items")]
    counts = Counter(plain.model(tables).label(text) for text in texts if text)
    n_texts = counts.total()
    return {
        label: counts[label] / n_texts for label in plain.LABELS if n_texts
    }, n_texts


def test_sampled_shares_are_within_tolerance(spark, tables):
    shares, n_texts = compute_exact_shares(tables)
    rows = collect_rows(quality.estimate_shares_from_sample(spark, tables.path))
    assert {row[0]: row[1] for row in rows} == pytest.approx(shares, abs=0.02)
    assert all(row[2:] == (min(n_texts, 20_000), n_texts) for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, sample):
    items = read_table(spark, sample.path, "feed_items")
    model = load_scorer(spark, sample.path)
    baseline = collect_rows(
        estimate_label_shares(items, model, seed=1, sample_size=600)
    )
    assert {row[2] for row in baseline} == {600}
    assert {row[0]: row[1] for row in baseline} == pytest.approx(
        compute_exact_shares(sample)[0], abs=0.08
    )
    assert_same_rows(
        estimate_label_shares(items.repartition(5), model, seed=1, sample_size=600),
        baseline,
    )
    assert (
        collect_rows(estimate_label_shares(items, model, seed=2, sample_size=600))
        != baseline
    )


def test_only_sampled_texts_are_scored(spark, sample):
    n_scored = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def counting_logits_udf(_text):
        n_scored.add(1)
        return [0.0] * 5

    class CountingModel:
        def add_logits(self, df, text, name):
            return df.withColumn(name, counting_logits_udf(text))

    items = read_table(spark, sample.path, "feed_items").repartition(4)
    estimate_label_shares(items, CountingModel(), seed=1, sample_size=100).collect()
    assert n_scored.value == 100


def log_loss(logits, stars, temperature):
    scaled = np.array(logits) / temperature
    target_logits = scaled[np.arange(len(stars)), np.array(stars) - 1]
    return float(np.mean(np.logaddexp.reduce(scaled, axis=1) - target_logits))


def fit_temperature(logits, stars):
    low, high = math.log(0.05), math.log(20)
    for _ in range(60):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        if log_loss(logits, stars, math.exp(left)) < log_loss(
            logits, stars, math.exp(right)
        ):
            high = right
        else:
            low = left
    return math.exp(low)


def test_fitted_temperatures_minimize_log_loss(spark, tables):
    groups = dict(plain.group_by(plain.get_valid_ratings(tables), lambda row: row.lang))
    rows = collect_rows(quality.fit_softmax_temperature(spark, tables.path))
    assert {row[:2] for row in rows} == {
        (k, len(v)) for k, v in groups.items() if len(v) >= 30
    }
    for lang, _, temperature, loss_before, loss_after in rows:
        logits = [plain.model(tables).logits(row.body) for row in groups[lang]]
        stars = [row.stars for row in groups[lang]]
        assert temperature == pytest.approx(fit_temperature(logits, stars), rel=1e-3)
        assert loss_before == pytest.approx(log_loss(logits, stars, 1), rel=1e-9)
        assert loss_after == pytest.approx(
            log_loss(logits, stars, temperature), rel=1e-9
        )
        assert loss_after <= loss_before


def test_temperature_is_clamped_to_bounds_and_defaults_to_one_for_uniform_logits(spark):
    rows = [
        ("always right", [0.0, 0.0, 0.0, 0.0, 0.5], 5),
        ("right beyond doubt", [0.0, 0.0, 0.0, 0.0, 90.0], 5),
        ("always wrong", [0.0, 0.0, 0.0, 0.0, 3.0], 1),
        ("no opinion", [2.0] * 5, 3),
    ]
    scored_df = spark.createDataFrame(
        rows, "lang string, logits array<double>, stars int"
    )
    fitted = {
        row[0]: row[2] for row in collect_rows(fit_temperatures(scored_df, min_texts=1))
    }
    assert fitted == pytest.approx(
        {
            "always right": 0.05,
            "right beyond doubt": 0.05,
            "always wrong": 20,
            "no opinion": 1,
        }
    )
