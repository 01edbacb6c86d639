"""Compare queries that parse CSV or run inference against pure-Python reference implementations."""

import json

import pytest

from moodwire.plans.catalogue import discover_queries
from moodwire.plans.news import publish_news_messages
from moodwire.plans.streams import stream_new_articles
from tests.support import expected, plain
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = [
    query for name, query in discover_queries().items() if hasattr(expected, name)
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_python_reference(tables, results, query):
    assert_same_rows(results[query].result(), getattr(expected, query.__name__)(tables))


def test_published_news_messages_preserve_article_fields(spark, tables):
    rows = collect_rows(publish_news_messages(spark, tables.path))
    for row in rows:
        assert list(json.loads(row[3]).items()) == list(
            zip(expected.ARTICLE_KEYS, row[4:])
        )
    assert_same_rows(
        [row[:3] + row[4:] for row in rows],
        [
            (
                response_id,
                article_index,
                "news_topic",
                *map(article.get, expected.ARTICLE_KEYS),
            )
            for response_id, article_index, article in plain.articles(tables)
        ],
    )


def test_stream_deduplicates_by_url_and_keeps_one_source_record(spark, tables):
    source_records = {
        (
            a["url"],
            response_id,
            a.get("title"),
            a.get("description"),
            a.get("publishedAt"),
        )
        for response_id, _, a in plain.articles(tables)
        if a.get("url")
    }
    rows = collect_rows(stream_new_articles(spark, tables.path))
    assert set(rows) <= source_records
    assert sorted(row[0] for row in rows) == sorted(
        {record[0] for record in source_records}
    )
