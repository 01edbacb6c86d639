"""Tests for batch job side outputs, error reporting and rerun behavior."""

import json
import logging
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, unix_seconds

from moodwire.jobs import arrivals, chain, cleaning, intake, producers, scoring, serving
from moodwire.jobs.announced_files import IncrementalFileScorer
from moodwire.jobs.revisions import ArticleHistory
from moodwire.operators.arrivals import (
    extract_message_offsets,
    extract_arrivals,
    build_offset_range_filter,
)
from moodwire.plans import forum_sql
from moodwire.plans.inputs import load_scorer
from moodwire.schemas import (
    COMBINED_COLUMNS,
    TOPIC_MESSAGE_SCHEMA,
    POST_FIELDS,
    TABLE_SCHEMAS,
    TEXT_COLUMN,
)
from moodwire.sources.catalog import read_catalog_table
from moodwire.sources.csv_exports import resolve_export_path
from moodwire.sources.result_tables import AppendTable, VersionedTable, RowCountError
from moodwire.sources.tables import read_table, get_table_path
from moodwire.sources.topics import FolderTopics
from moodwire.streaming.messages import IncrementalPipelineJob
from tests.support import expected, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import InjectedFailure, inject_failure
from tests.support.odd_rows import make_timestamp, make_s3_notification


@pytest.fixture(scope="module")
def read(spark, handmade):
    return lambda name: read_table(spark, handmade.path, name)


@pytest.fixture(scope="module")
def model(spark, handmade):
    return load_scorer(spark, handmade.path)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


@pytest.fixture
def stored(spark, out):
    return lambda name: VersionedTable(spark, f"{out}/{name}").read()


class RowDroppingModel:
    """A faulty model that drops the rows whose text is `NA`."""

    def __init__(self, model):
        self.model = model

    def add_logits(self, df, text, name):
        return self.model.add_logits(df.filter(text != "NA"), text, name)


def read_exported_csv(path):
    """Return the header and records of a CSV file or a directory of part files."""
    path = Path(path.removeprefix("file:"))
    files = path.glob("part-*") if path.is_dir() else [path]
    headers, records = zip(
        *(plain.load_csv(file.read_bytes().decode()) for file in files)
    )
    return headers[0], sum(records, [])


def test_news_producer_reports_failures_and_is_idempotent(
    spark, handmade, read, out, stored
):
    topics = FolderTopics(spark, f"{out}/topics")
    report = producers.publish_news(read("news_responses"), topics, out)
    assert report == producers.PublishReport(
        len(list(plain.articles(handmade))), n_rejected=9
    )
    error_counts = stored("failed_responses").groupBy("error_message").count()
    assert_same_rows(error_counts, [("slow down", 1), ("Unknown error", 8)])
    assert producers.publish_news(read("news_responses"), topics, out).n_sent == 0


def test_forum_producer_publishes_one_run_and_rejects_invalid_date(spark, read, out):
    topics = FolderTopics(spark, f"{out}/topics")
    with pytest.raises(ValueError, match="yyyyMMdd"):
        producers.publish_forum(read("forum_posts"), topics, out, "20230229")
    assert os.listdir(out) == []
    report = producers.publish_forum(read("forum_posts"), topics, out, "20240331")
    assert report == producers.PublishReport(n_sent=2, n_rejected=7)


def test_snapshot_rerun_overwrites_only_its_own_partition(spark, read, out):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(out).glob("*/*=20240201/*")
        }

    snapshots = producers.PostSnapshots(spark, out)
    assert snapshots.write_snapshot(read("forum_posts")) == [
        "20240201",
        "20240229",
        "20240331",
    ]
    mtimes_before = get_other_partition_mtimes()
    snapshots.write_snapshot(
        read("forum_posts").filter("id IN ('lonely', 'c1')"), "20240331"
    )
    assert collect_rows(snapshots.read("20240331").select("id")) == [("lonely",)]
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before


def test_validation_preserves_raw_bytes_and_logs_counts(read, out, caplog):
    with caplog.at_level(logging.INFO, "moodwire"):
        errors = collect_rows(intake.validate_messages(read("topic_messages"), out))
    error_payloads = {error[4:] for error in errors}
    assert {
        ("bad_utf8", b"\xff{}"),
        ("wrong_field_count", b'u,"cut off'),
    } <= error_payloads
    assert "forum_topic: 3 times bad_header" in caplog.messages


def test_news_export_writes_header_and_quarantines_malformed_messages(
    spark, handmade, out, stored
):
    topics = FolderTopics(spark, get_table_path(handmade.path, "topic_messages"))
    header, records = read_exported_csv(intake.export_news_topic(topics, out))
    assert header == ["title", "description", "url", "publishedAt"]
    quarantined = (
        stored("unreadable_messages").select("partition_no", "offset_no").distinct()
    )
    assert quarantined.count() + len(records) == len(
        plain.messages(handmade, "news_topic")
    )


def test_recrawl_updates_catalog_tables_used_by_cleaning(spark, sample, read, out):
    intake.crawl_tables(read("topic_messages"), "crawled", out)
    assert (
        dict(read_catalog_table(spark, "crawled", "news_topic").dtypes)["retries"]
        == "bigint"
    )
    intake.crawl_tables(
        read_table(spark, sample.path, "topic_messages"), "crawled", out
    )
    table_names = [table.name for table in spark.catalog.listTables("crawled")]
    assert sorted(table_names) == ["forum_topic", "news_topic"]
    assert read_catalog_table(spark, "crawled", "forum_topic").columns == list(
        POST_FIELDS
    )

    header, records = read_exported_csv(
        cleaning.clean_feed(spark, "news_topic", "crawled", f"{out}/mapped")
    )
    assert (header, os.listdir(f"{out}/mapped")) == (
        [*COMBINED_COLUMNS],
        ["clean_news_data.csv"],
    )
    rows = [[value or None for value in record] for record in records]
    assert_same_rows(rows, expected.clean_news_feed(sample))


def test_crawl_preserves_all_fields_of_wide_message(spark, out):
    extra_fields = {f"key{i}": str(i) for i in range(2_001)}
    payloads = [
        json.dumps(fields).encode()
        for fields in (extra_fields, {"url": "a"}, {"url": "b"})
    ]
    messages = [
        ("news_topic", 0, offset, make_timestamp(0), body)
        for offset, body in enumerate(payloads)
    ]
    profile = intake.crawl_tables(
        spark.createDataFrame(messages, TOPIC_MESSAGE_SCHEMA), "crowded", out
    )
    assert profile.count() == 2_002
    row = (
        read_catalog_table(spark, "crowded", "news_topic")
        .filter("url IS NULL")
        .first()
        .asDict()
    )
    assert row.pop("other_fields") | row == extra_fields | {"url": None}


def test_combining_empty_input_preserves_previous_export(spark, out):
    cleaned = spark.createDataFrame([("u", "t", "2024-05-01")], list(COMBINED_COLUMNS))
    export_path = cleaning.combine_cleaned(cleaned, out)
    assert cleaning.combine_cleaned(cleaned.filter("url = 'other'"), out) is None
    assert read_exported_csv(export_path) == (
        [*COMBINED_COLUMNS],
        [["u", "t", "2024/05/01"]],
    )
    assert os.listdir(out) == ["clean_output_file.csv"]


def test_routing_reports_invalid_notifications_but_not_continuations(
    read, out, stored, caplog
):
    with caplog.at_level(logging.INFO, "moodwire"):
        arrivals.plan_stages(read("arrival_notices"), read("bucket_routes"), out)
    invalid = (
        stored("stages")
        .dropna(subset="problem")
        .select("notice_id", "problem")
        .distinct()
    )
    incomplete = [(2, "incomplete_entry"), (12, "incomplete_entry")]
    malformed = [(11, "malformed_body"), (14, "no_records"), (15, "malformed_body")]
    assert_same_rows(invalid, incomplete + malformed)
    assert "5 arrivals" in caplog.text


def test_incremental_cleaner_recovers_from_failure_without_duplicates(
    spark, handmade, read, out
):
    cleaner = arrivals.IncrementalCleaner(spark, out)
    notifications = read("arrival_notices")
    messages = read("topic_messages")
    assert (
        cleaner.run(
            notifications.filter("notice_id < 2"), messages.filter("offset_no > 0")
        )
        == 1
    )
    with inject_failure(AppendTable, "append", at="bookmark"), pytest.raises(
        InjectedFailure
    ):
        cleaner.run(notifications, messages)
    assert [cleaner.run(notifications, messages) for _ in range(2)] == [4, 0]
    combined = cleaner.combined.read().drop("appended_at")
    assert_same_rows(combined, expected.clean_announced_objects(handmade))


def test_offset_range_filter_skips_gap_between_distant_offsets(spark):
    keys = [
        "news_topic-0-7.csv",
        "news_topic-0-900000.csv",
        "news_topic-0-08.csv",
        "other.csv",
    ]
    body = make_s3_notification(
        *(("news-raw", key) for key in keys), ("posts-raw", "news_topic-0-9.csv")
    )
    notifications = spark.createDataFrame(
        [(1, make_timestamp(0), body)], TABLE_SCHEMAS["arrival_notices"]
    )
    messages = spark.range(10**6).selectExpr(
        "'news_topic' topic", "0 partition_no", "id offset_no"
    )
    scanned = messages.filter(
        build_offset_range_filter(
            extract_message_offsets(extract_arrivals(notifications))
        )
    )
    assert_same_rows(scanned.select("offset_no"), [(7,), (900_000,)])


def test_scoring_publishes_only_complete_results_for_combined_file(read, model, out):
    combined = read("feed_items").select("item_id", *COMBINED_COLUMNS)
    assert (
        scoring.score_and_publish(combined, model, out, event_key="other.csv") is None
    )
    with pytest.raises(ValueError, match="no column"):
        scoring.score_and_publish(combined.drop(TEXT_COLUMN), model, out)
    with pytest.raises(ValueError, match="already"):
        scoring.score_and_publish(
            combined.withColumn("Sentiments", lit("x")), model, out
        )
    with pytest.raises(RowCountError):
        scoring.score_and_publish(combined, RowDroppingModel(model), out)
    assert not any(path.is_file() for path in Path(out).rglob("*"))

    scoring.score_and_publish(combined, model, out)
    header, records = read_exported_csv(f"{out}/output_with_sentiments.csv")
    assert header == ["url", "public_post_comments", "Sentiments", "published_date"]
    assert len(records) == combined.count()


def test_file_scorer_skips_unchanged_files_and_reports_errors(spark, model, out):
    def make_stored_files(**body_by_bucket):
        rows = [
            (bucket, "clean_output_file.csv", body)
            for bucket, body in body_by_bucket.items()
        ]
        return spark.createDataFrame(
            [*rows, ("a", "other.csv", "")], TABLE_SCHEMAS["stored_files"]
        )

    body = make_s3_notification(
        *((bucket, "clean_output_file.csv") for bucket in "abcd"), ("a", "other.csv")
    )
    notifications = spark.createDataFrame(
        [(1, make_timestamp(0), body)] * 2, TABLE_SCHEMAS["arrival_notices"]
    )
    stored_files = make_stored_files(
        a=f"{TEXT_COLUMN}\nx,y\ngood\n",
        b="url\nu\n",
        c=f"{TEXT_COLUMN}\nNA\ngood\n",
        unannounced=TEXT_COLUMN,
    )
    job = IncrementalFileScorer(spark, out)
    with inject_failure(
        VersionedTable, "full_refresh", at="scored_files"
    ), pytest.raises(InjectedFailure):
        job.run(notifications, stored_files, model)
    assert [
        job.run(notifications, stored_files, RowDroppingModel(model)) for _ in range(2)
    ] == [3, 0]
    expected_statuses = {"a": "ok", "b": "missing_column", "c": "mismatch"}
    assert_same_rows(
        job.files.read().select("bucket", "status"), expected_statuses.items()
    )
    assert collect_rows(
        job.enriched().select("record_no", TEXT_COLUMN, "Sentiments")
    ) == [(1, "good", "Positive")]
    job.run(notifications, make_stored_files(a=f"{TEXT_COLUMN}\nawful\n"), model)
    assert collect_rows(job.enriched().select(TEXT_COLUMN)) == [("awful",)]


def test_article_history_handles_late_duplicate_and_failed_loads(spark, sample, out):
    responses = read_table(spark, sample.path, "news_responses")
    model = load_scorer(spark, sample.path)
    history = ArticleHistory(spark, out)
    history.merge(responses.filter("response_id % 2 = 0"), model)
    with inject_failure(
        VersionedTable, "full_refresh", at="article_versions"
    ), pytest.raises(InjectedFailure):
        history.merge(responses, model)
    history.merge(responses, model)
    assert_same_rows(history.versions.read(), expected.track_article_revisions(sample))


def test_reports_files_with_missing_or_invalid_labels(spark, read, out, stored):
    scoring.publish_reply_labels(read("feed_items"), read("label_replies"), out)
    expected_statuses = {1: "bad_reply", 3: "mismatch", 7: "no_reply"} | dict.fromkeys(
        [4, 5, 6], "bad_reply"
    )
    assert_same_rows(
        stored("rejected_files").select("file_id", "status"), expected_statuses.items()
    )
    header, records = read_exported_csv(
        resolve_export_path(spark, f"{out}/output_with_sentiments.csv")
    )
    assert (header[1:3], len(records)) == (["public_post_comments", "Sentiments"], 100)


def test_each_valid_request_gets_one_response_in_record_order(read, model, out, stored):
    results = scoring.serve_requests(
        read("scoring_requests"), read("stored_files"), model, out
    )
    rows_by_request = dict(
        plain.group_by(sorted(collect_rows(results)), lambda row: row[0])
    )
    responses = dict(collect_rows(stored("answers").select("request_id", "body")))
    assert sorted(responses) == [0, 1, 2, 3, 9, 10]
    assert (responses[2], responses[3]) == ("[]", "Negative,Neutral,Positive\n")
    assert json.loads(responses[1]) == [row[3] for row in rows_by_request[1]]
    _, records = plain.load_csv(responses[0])
    assert [tuple(map(plain.decimal, r)) for r in records] == [
        row[4:] for row in rows_by_request[0]
    ]


def test_large_file_is_stored_as_single_document(spark, out, stored):
    column_exprs = (
        "1 AS file_id",
        "3 * id AS row_no",
        "id AS negative",
        "0 AS neutral",
        "0 AS positive",
    )
    items = spark.range(100_001).selectExpr(*column_exprs, "'Negative' AS sentiments")
    records = scoring.store_probability_documents(items, out)
    assert stored("probability_documents").count() == 1
    assert records.filter("record_no = negative").count() == 100_001


def test_score_store_scores_each_text_once_with_out_of_order_files(
    spark, handmade, read, model, out
):
    store = scoring.ScoreStore(spark, out)
    items = read("feed_items")
    batches = [items.filter("file_id = 4"), items, items]
    expected_rows = list(expected.incremental_score_store(handmade))
    assert [store.update(batch, model) for batch in batches] == [
        5,
        len(expected_rows) - 5,
        0,
    ]
    assert_same_rows(store.read(), expected_rows)


def test_dataset_refresh_removes_stale_rows_and_reports_errors(read, out, stored):
    manifests = read("dataset_manifests")
    files = read("stored_files")
    serving.refresh_datasets(manifests, files, out)
    error_counts = stored("manifest_problems").groupBy("problem").count()
    assert_same_rows(error_counts, [("malformed_manifest", 3), ("missing_file", 4)])
    table = serving.refresh_datasets(manifests.filter("manifest_id = 2"), files, out)
    assert collect_rows(table.read().select("manifest_id").distinct()) == [(2,)]
    assert table.history().select("refresh_id").distinct().count() == 2


def test_upsert_keeps_latest_posts_with_late_and_duplicate_batches(handmade, read, out):
    is_older = unix_seconds("fetched_at") % 100 < 30
    older_batch = read("forum_posts").filter(is_older)
    newer_batch = read("forum_posts").filter(~is_older)
    *_, table = (
        serving.upsert_posts(batch, out)
        for batch in (newer_batch, older_batch, newer_batch)
    )
    assert_same_rows(table.read(), handmade.sql(forum_sql.CURRENT_POSTS))
    n_changes = table.changes().count()
    assert (
        serving.upsert_posts(newer_batch.limit(1), out).changes().count()
        == n_changes + 1
    )


def test_pipeline_produces_same_tables_after_failure(spark, handmade, read, model, out):
    responses = read("news_responses")
    posts = read("forum_posts")
    with inject_failure(
        VersionedTable, "full_refresh", at="daily_counts"
    ), pytest.raises(InjectedFailure):
        chain.run_pipeline(responses, posts, model, out)
    expected_counts = expected.sentiment_end_to_end(handmade)
    assert_same_rows(
        chain.run_pipeline(responses, posts, model, out).read(), expected_counts
    )
    assert chain.read_enriched_rows(spark, out).count() == sum(
        row[-1] for row in expected_counts
    )


def test_pipeline_reflects_updated_posts_without_duplicate_scoring(
    spark, read, model, out
):
    def make_post(post_id, title, fetched_at_seconds, community="c"):
        return (
            post_id,
            title,
            None,
            1,
            None,
            None,
            0.0,
            None,
            None,
            community,
            "20240201",
            make_timestamp(fetched_at_seconds),
        )

    def run(*post_rows):
        posts = spark.createDataFrame(list(post_rows), TABLE_SCHEMAS["forum_posts"])
        dashboard = chain.run_pipeline(read("news_responses"), posts, model, out, study)
        n_sent = FolderTopics(spark, f"{out}/topics").read("forum_topic").count()
        return (
            collect_rows(dashboard.read()),
            n_sent,
            IncrementalPipelineJob(spark, out).enriched().count(),
        )

    study = producers.Study(phrases=["in no article"], community="c")
    initial_posts = [make_post("a", "good", 0), make_post("b", "good", 0, "other")]
    updated_post = make_post("a", "awful", 9)
    assert run(*initial_posts) == ([("1970/01/01", "Positive", 1)], 1, 1)
    assert (
        run(*initial_posts, updated_post)
        == run(*initial_posts, updated_post)
        == ([("1970/01/01", "Negative", 1)], 2, 2)
    )


def test_pipeline_preserves_dashboard_on_empty_input(spark, read, model, out):
    previous_refresh = VersionedTable(spark, f"{out}/daily_counts").full_refresh(
        spark.range(1)
    )
    empty_inputs = read("news_responses").limit(0), read("forum_posts").limit(0)
    assert chain.run_pipeline(*empty_inputs, model, out).current() == previous_refresh
