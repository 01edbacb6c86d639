"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from moodwire.operators.cleaning import combine_messages
from moodwire.operators.grouping import filter_by_keys
from moodwire.operators.requests import extract_referenced_objects
from moodwire.operators.scoring import enrich_sentiment
from moodwire.plans import dashboard, forum, intake, news, quality, scoring
from moodwire.plans.inputs import load_scorer
from moodwire.sources.tables import read_table
from tests.support.settings import session_settings


@pytest.fixture
def plan(spark, handmade, capsys):
    def explain(query):
        with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            query(spark, handmade.path).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_raw_messages_are_labelled_in_one_pass_without_a_shuffle(plan):
    def label_messages(spark, data_dir):
        combined = combine_messages(read_table(spark, data_dir, "topic_messages"))
        return enrich_sentiment(combined, load_scorer(spark, data_dir))

    plan_text = plan(label_messages)
    assert [
        count_plan_nodes(plan_text, name)
        for name in ("Scan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
    assert plan_text.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        news.filter_articles_by_phrase,
        news.filter_articles_by_time,
        news.poll_batch_summary,
        scoring.label_hosted_logits,
        scoring.tokenize_texts,
    ],
)
def test_row_wise_queries_do_not_shuffle(plan, query):
    assert count_plan_nodes(plan(query), "Exchange") == 0


@pytest.mark.parametrize(
    "query",
    [
        news.latest_articles,
        intake.scoring_triggers,
        intake.publication_lag_profile,
        quality.evaluate_model_on_ratings,
        quality.compare_local_and_hosted_labels,
        dashboard.most_polar_items,
        dashboard.sentiment_calendar_rollup,
    ],
)
def test_filters_do_not_duplicate_scans_parsing_or_inference(plan, query):
    plan_text = plan(query)
    assert count_plan_nodes(plan_text, "Scan") == 1
    assert (
        plan_text.count("parseJson") <= 1
        and count_plan_nodes(plan_text, "ArrowEvalPython") <= 1
    )
    assert not re.search(r"^Condition : .*EXP\(", plan_text, re.MULTILINE)


def test_unreferenced_files_are_filtered_without_a_shuffle(plan):
    def read_requested_files(spark, data_dir):
        referenced_objects = extract_referenced_objects(
            read_table(spark, data_dir, "scoring_requests")
        )
        return filter_by_keys(
            read_table(spark, data_dir, "stored_files"), referenced_objects, "addresses"
        )

    plan_text = plan(read_requested_files)
    assert count_plan_nodes(plan_text, "Exchange") == 0
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(bucket", plan_text)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(status_code,200)" in plan(news.latest_articles)
    assert "EqualTo(subreddit_id,t5_hub00)" in plan(forum.community_top_posts)
    assert "struct<hosted_logits:array<float>>" in plan(
        dashboard.sentiment_distribution
    )
    assert "payload" not in plan(intake.reconcile_landed_objects)


@pytest.mark.parametrize(
    "query",
    [
        forum.top_list_churn,
        dashboard.most_polar_items,
        dashboard.top_words_by_sentiment,
    ],
)
def test_top_k_queries_apply_partial_limit_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))
