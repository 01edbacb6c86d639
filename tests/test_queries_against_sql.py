"""Compare the columns and rows of each SQL-expressible query against its DuckDB reference SQL."""

import pytest

from moodwire.plans import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    forum,
    forum_sql,
    intake,
    intake_sql,
    news,
    news_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_same_rows

REFERENCE_SQL = {
    news.filter_articles_by_phrase: news_sql.ARTICLES_ON_SUBJECT,
    news.filter_articles_by_time: news_sql.ARTICLES_IN_PERIOD,
    news.latest_articles: news_sql.NEWEST_ARTICLES,
    news.assign_poll_windows: news_sql.ARTICLES_PER_POLL_WINDOW,
    news.poll_batch_summary: news_sql.POLL_SUMMARIES,
    news.poll_coverage_gaps: news_sql.UNCOVERED_PERIODS,
    forum.community_top_posts: forum_sql.COMMUNITY_TOP_POSTS,
    forum.write_post_snapshots: forum_sql.POST_SNAPSHOTS,
    forum.upsert_latest_posts: forum_sql.CURRENT_POSTS,
    forum.top_list_churn: forum_sql.TOP_LIST_CHURN,
    forum.approx_frequent_words: forum_sql.FREQUENT_TITLE_WORDS,
    intake.topic_offset_audit: intake_sql.OFFSET_AUDIT,
    intake.reconcile_landed_objects: intake_sql.OBJECT_RECONCILIATION,
    intake.route_arrivals: intake_sql.ARRIVAL_STAGES,
    intake.scoring_triggers: intake_sql.COMBINED_FILE_ARRIVALS,
    cleaning.export_single_csv: cleaning_sql.EXPORTED_ITEMS,
    scoring.label_hosted_logits: scoring_sql.HOSTED_PROBABILITIES,
    scoring.encode_labels_json: scoring_sql.LABEL_LISTS,
    scoring.encode_probabilities_csv: scoring_sql.PROBABILITY_RECORDS,
    scoring.check_label_cardinality: scoring_sql.REPLY_CARDINALITY,
    scoring.attach_reply_labels: scoring_sql.ITEMS_WITH_REPLY_LABELS,
    dashboard.sentiment_distribution: dashboard_sql.LABEL_DISTRIBUTION,
    dashboard.sentiment_by_day: dashboard_sql.LABELS_BY_DAY,
    dashboard.sentiment_by_host: dashboard_sql.LABELS_BY_HOST,
    dashboard.sentiment_calendar_rollup: dashboard_sql.CALENDAR_ROLLUP,
    dashboard.sentiment_rolling_trend: dashboard_sql.ROLLING_NET_SENTIMENT,
    dashboard.negative_spike_days: dashboard_sql.NEGATIVE_SPIKES,
    dashboard.most_polar_items: dashboard_sql.MOST_POLAR_ITEMS,
    dashboard.top_words_by_sentiment: dashboard_sql.DISTINCTIVE_WORDS,
    dashboard.repeat_bias_in_shares: dashboard_sql.SHARES_WITH_AND_WITHOUT_DUPLICATES,
    dashboard.resolve_manifest_uris: dashboard_sql.RESOLVED_MANIFEST_URIS,
    quality.label_rule_disagreement: quality_sql.TOP_STAR_AGAINST_LABEL,
    quality.estimate_label_priors: quality_sql.MONTHLY_PRIORS,
    streams.land_raw_messages: streams_sql.LANDED_OBJECTS,
    streams.stream_refresh_daily_counts: streams_sql.DAILY_LABEL_COUNTS,
    streams.stream_poll_cursors: streams_sql.POLLER_CURSORS,
    streams.stream_top_posts: streams_sql.CURRENT_TOP_LISTS,
    streams.stream_arrival_bursts: streams_sql.ARRIVAL_BURSTS,
    streams.stream_landing_delay: streams_sql.LANDING_DELAYS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(tables, results, query):
    actual = results[query].result()
    expected = tables.sql(REFERENCE_SQL[query])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
