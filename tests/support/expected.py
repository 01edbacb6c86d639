"""Brute-force references for queries that SQL cannot express, each named after its query."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

from tests.support import plain
from tests.support.odd_rows import make_csv_document
from tests.support.plain import LABEL_BY_STARS, LABELS

HEADER = "id,title,author,score,upvote_ratio,number_of_comments,time,permalink,url,subreddit_id\n"
ARTICLE_KEYS = ("title", "description", "url", "publishedAt")
TEXT_COLUMN = "public_post_comments"


def publish_forum_snapshots(tables):
    def to_csv_record(post):
        ratio, created_at = post.upvote_ratio, plain.from_epoch(post.created_utc)
        if ratio is not None:
            candidates = (f"{ratio:.{precision}f}" for precision in range(1, 30))
            ratio = next((text for text in candidates if float(text) == ratio), None)
        author = "None" if post.author is None else post.author
        time = created_at and created_at.strftime("%Y-%m-%d %H:%M:%S")
        leading_fields = [
            post.id,
            post.title,
            author,
            post.score,
            ratio,
            post.num_comments,
            time,
        ]
        return [*leading_fields, post.permalink, post.url, post.subreddit_id]

    for key, posts in plain.rank_top_posts(tables).items():
        yield *key, "forum_topic", len(posts), HEADER + make_csv_document(
            *map(to_csv_record, posts)
        )


def publish_subject_feeds(tables):
    for response_id, position, article in plain.articles(tables):
        url, *texts = (
            article.get(key) or None for key in ("url", "title", "description")
        )
        published_at = plain.parse_timestamp(article.get("publishedAt"))
        search_text = "\n".join(text or "" for text in texts).encode().lower()
        matches_subject = (
            b"covid vaccine" in search_text or b"coronavirus vaccine" in search_text
        )
        if (
            matches_subject
            and published_at
            and published_at >= plain.parse_timestamp("2024-02-01")
        ):
            yield "news_topic", str(response_id), position, url, *texts, published_at
    for (run_date, community), posts in plain.rank_top_posts(tables).items():
        for position, post in enumerate(posts if community == "t5_hub00" else []):
            values = (
                post.url or None,
                post.title or None,
                None,
                plain.from_epoch(post.created_utc),
            )
            yield "forum_topic", run_date, position, *values


def validate_topic_messages(tables):
    def get_field_errors(url, text, time):
        checks = {
            "missing_url": url,
            "missing_text": text,
            "unreadable_time": plain.parse_timestamp(time),
        }
        return [error for error, value in checks.items() if not value]

    def get_errors_by_record(message):
        text = plain.decode(message.payload)
        if text is None:
            return [["null_payload" if message.payload is None else "bad_utf8"]]
        if message.topic == "news_topic":
            article = plain.load_json(text)
            if not isinstance(article, dict):
                return [["not_json_object"]]
            return [
                get_field_errors(
                    *map(article.get, ("url", "description", "publishedAt"))
                )
            ]
        header, records = plain.load_csv(text)
        if not {"url", "title", "time"} <= set(header):
            return [["bad_header"]]
        return [
            (
                get_field_errors(
                    *(record[header.index(name)] for name in ("url", "title", "time"))
                )
                if len(record) == len(header)
                else ["wrong_field_count"]
            )
            for record in records
        ]

    for message in plain.messages(tables):
        for record_no, errors in enumerate(get_errors_by_record(message)):
            for error in errors:
                yield message.topic, message.partition_no, message.offset_no, record_no, error


def publication_lag_profile(tables):
    def get_lag_bucket(item):
        published_at = plain.parse_timestamp(item.time)
        if published_at is None:
            return "unknown"
        upper_bounds = {"negative": 0, "under_1h": 1, "under_1d": 24, "under_30d": 720}
        lag_hours = (item.message.appended_at - published_at) / timedelta(hours=1)
        return next(
            (name for name, hours in upper_bounds.items() if lag_hours < hours), "older"
        )

    for topic, items in plain.group_by(
        plain.parse_message_items(tables), lambda item: item.message.topic
    ):
        for bucket, count in Counter(map(get_lag_bucket, items)).items():
            yield topic, bucket, count, count / len(items)


def crawl_raw_zone(tables):
    columns = []
    for message in plain.messages(tables):
        text = plain.decode(message.payload) or ""
        document, header = plain.load_json(text), text.split("\n")[0].split(",")
        if isinstance(document, dict):
            file_format = "json"
            pairs = [(k, None if v is None else repr(v)) for k, v in document.items()]
        elif len(header) > 1 and all(
            n.isascii() and n.replace("_", "a").isalnum() for n in header
        ):
            file_format = "csv"
            pairs = [(name, None) for name in header]
            pairs += [
                pair
                for _, record in plain.parse_valid_records(text)
                for pair in record.items()
            ]
        else:
            continue
        for name, column_pairs in plain.group_by(pairs, lambda pair: pair[0].lower()):
            columns.append(
                (
                    (message.topic, file_format, name),
                    [value for _, value in column_pairs if value],
                )
            )
    for key, objects in plain.group_by(columns, lambda column: column[0]):
        yield *key, _infer_column_type(
            [value for _, values in objects for value in values]
        ), len(objects)


def export_news_topic_csv(tables):
    for message in plain.messages(tables, "news_topic"):
        article = plain.load_json(plain.decode(message.payload))
        if isinstance(article, dict):
            yield tuple(article.get(key) or None for key in ARTICLE_KEYS)


def clean_news_feed(tables):
    return [
        (item.url, item.text, item.time)
        for item in plain.parse_message_items(tables, "news_topic")
    ]


def clean_forum_feed(tables):
    return [
        (item.url, item.text, item.time)
        for item in plain.parse_message_items(tables, "forum_topic")
    ]


def stream_clean_combine(tables):
    return [
        (item.url, item.text, _to_date_string(item.time))
        for item in plain.parse_message_items(tables)
    ]


def combine_clean_files(tables):
    for file in tables.rows("stored_files"):
        if file.bucket == "feeds-mapped":
            for _, record in plain.parse_valid_records(file.body):
                yield record.get("url"), record.get(TEXT_COLUMN), _to_date_string(
                    record.get("published_date")
                )


def clean_announced_objects(tables):
    notified_objects = set()
    for notification in tables.rows("arrival_notices"):
        for entry in (plain.load_json(notification.body) or {}).get("Records", []):
            match entry:
                case {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}:
                    notified_objects.add((bucket, key))
    for item in plain.parse_message_items(tables):
        bucket, key = plain.get_object_location(item.message)
        if (bucket, key) in notified_objects:
            yield key, item.record_no, item.url, item.text, _to_date_string(item.time)


def map_typed_posts(tables):
    for message in plain.messages(tables, "forum_topic"):
        for record_no, post in plain.parse_valid_records(plain.decode(message.payload)):
            yield (
                message.partition_no,
                message.offset_no,
                record_no,
                *map(post.get, ("id", "title", "author")),
                plain.integer(post.get("score")),
                plain.integer(post.get("number_of_comments")),
                plain.decimal(post.get("upvote_ratio")),
                plain.parse_timestamp(post.get("time")),
                post.get("subreddit_id"),
            )


def infer_csv_column_types(tables):
    null_markers = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
    for file in tables.rows("stored_files"):
        header, records = plain.load_csv(
            file.body if file.bucket == "posts-snapshots" else ""
        )
        for column_no, name in enumerate(header):
            fields = [
                record[column_no] for record in records if len(record) == len(header)
            ]
            values = [field for field in fields if field not in null_markers]
            n_missing = len(fields) - len(values)
            yield file.object_key, column_no, name, _infer_column_type(values), len(
                values
            ), n_missing


def refresh_dashboard_datasets(tables):
    files = _index_stored_files(tables)
    for row in tables.rows("dataset_manifests"):
        manifest = plain.load_json(row.body) or {}
        settings = manifest.get("globalUploadSettings", {})
        uris = [
            uri
            for location in manifest.get("fileLocations", [])
            for uri in location["URIs"]
        ]
        for bucket_and_key in {
            plain.split_uri(uri) for uri in uris if isinstance(uri, str)
        }:
            first_row, records = plain.load_csv(
                files.get(bucket_and_key),
                delimiter=settings.get("delimiter", ","),
                quotechar=settings.get("textqualifier", '"'),
            )
            if settings.get("containsHeader") == "false":
                records.append(first_row)
            for record in records:
                if len(record) == 4:
                    yield row.manifest_id, *(value or None for value in record)


def serve_dashboard_table(tables):
    return _count_by_key(
        (refresh_no, item.published_date, label)
        for item in tables.rows("feed_items")
        for refresh_no, label in [
            (1, plain.label(item.hosted_logits)),
            (2, plain.model(tables).label(item.public_post_comments)),
        ]
    )


def track_article_revisions(tables):
    polled_at = {
        row.response_id: row.window_to for row in tables.rows("news_responses")
    }
    articles_with_url = [
        (polled_at[key], key, pos, a)
        for key, pos, a in plain.articles(tables)
        if a.get("url")
    ]
    for url, snapshots in plain.group_by(
        sorted(articles_with_url), lambda snapshot: snapshot[-1]["url"]
    ):
        runs = groupby(
            snapshots, lambda s: (s[-1].get("title"), s[-1].get("description"))
        )
        revisions, starts = zip(*((revision, next(run)[0]) for revision, run in runs))
        for revision_no, (revision, *valid_range) in enumerate(
            zip(revisions, starts, [*starts[1:], None]), 1
        ):
            yield url, revision_no, *revision, *valid_range, plain.model(tables).label(
                revision[1]
            )


def monitor_input_drift(tables):
    def compute_token_distribution(texts):
        counts = Counter(token for text in texts for token in model.pieces(text or ""))
        total = counts.total()
        return total, Counter({token: count / total for token, count in counts.items()})

    model = plain.model(tables)
    _, baseline = compute_token_distribution(
        row.body for row in plain.get_valid_ratings(tables)
    )
    months = plain.group_by(
        tables.rows("feed_items"), lambda i: plain.extract_valid_month(i.published_date)
    )
    for month, items in months:
        n_tokens, current = compute_token_distribution(
            item.public_post_comments for item in items
        )
        if month and current and baseline:
            token_probs = [*current.items(), *baseline.items()]
            js_divergence = (
                sum(
                    p * math.log2(2 * p / (current[t] + baseline[t]))
                    for t, p in token_probs
                )
                / 2
            )
            unseen_share = math.fsum(
                share for token, share in current.items() if token not in baseline
            )
            top_rising_token = min(
                current,
                key=lambda t: (
                    round(baseline[t] - current[t], 9),
                    model.entries[t].token_id,
                ),
            )
            yield month, n_tokens, js_divergence, unseen_share, top_rising_token


def tokenize_texts(tables):
    for item in tables.rows("feed_items"):
        text = item.public_post_comments
        ids = None if text is None else plain.model(tables).ids(text)
        yield item.item_id, ids, ids and len(ids)


def pad_token_batches(tables):
    model = plain.model(tables)
    items_with_text = [
        item for item in tables.rows("feed_items") if item.public_post_comments
    ]
    for file_id, items in plain.group_by(items_with_text, lambda item: item.file_id):
        batch = {item.item_id: model.ids(item.public_post_comments) for item in items}
        max_length = max(map(len, batch.values()))
        for item_id, ids in batch.items():
            padding = [model.entries["[PAD]"].token_id] * (max_length - len(ids))
            yield item_id, file_id, max_length, ids + padding, [1] * len(ids) + [
                0
            ] * len(padding)


def score_text_logits(tables):
    for post in plain.get_latest_posts(tables.rows("forum_posts")):
        yield post.id, *(plain.model(tables).logits(post.title) or [None] * 5)


def score_and_publish(tables):
    for item in tables.rows("feed_items"):
        text = item.public_post_comments
        yield item.item_id, item.url, text, plain.model(tables).label(
            text
        ), item.published_date


def stream_score_items(tables):
    return score_and_publish(tables)


def incremental_score_store(tables):
    for text, items in plain.group_by(
        tables.rows("feed_items"), lambda i: i.public_post_comments
    ):
        if text:
            yield text, plain.model(tables).label(text), min(
                item.file_id for item in items
            )


def serve_scoring_requests(tables):
    files = _index_stored_files(tables)
    for request in tables.rows("scoring_requests"):
        body_is_uri = request.content_type == "text/plain"
        document = (
            files.get(plain.split_uri(request.body)) if body_is_uri else request.body
        )
        errors = {
            "bad_content_type": request.content_type not in ("text/csv", "text/plain"),
            "missing_object": body_is_uri and document is None,
            "missing_column": TEXT_COLUMN not in plain.load_csv(document)[0],
            "bad_accept": request.accept_type
            not in ("text/csv", "application/json", None),
        }
        if any(errors.values()):
            yield request.request_id, 0, max(
                errors, key=errors.get
            ), None, None, None, None
            continue
        for record_no, (_, record) in enumerate(plain.parse_valid_records(document)):
            logits = plain.model(tables).logits(record.get(TEXT_COLUMN))
            if logits and request.accept_type == "text/csv":
                yield request.request_id, record_no, "ok", None, *plain.sums(logits)
            else:
                yield request.request_id, record_no, "ok", plain.label(
                    logits
                ), None, None, None


def sentiment_end_to_end(tables):
    articles = [article for *_, article in plain.articles(tables)]
    items = [
        (_to_date_string(article.get("publishedAt")), article.get("description"))
        for article in articles
    ]
    for posts in plain.rank_top_posts(tables).values():
        items += [
            (plain.format_date(plain.from_epoch(p.created_utc)), p.title) for p in posts
        ]
    return _count_by_key((day, plain.model(tables).label(text)) for day, text in items)


def stream_end_to_end(tables):
    return _count_by_key(
        (
            item.message.topic,
            _to_date_string(item.time),
            plain.model(tables).label(item.text),
        )
        for item in plain.parse_message_items(tables)
    )


def subject_sentiment_by_week(tables):
    def get_group_key(item):
        topic, day, text, _ = item
        matches_subject = (
            "covid vaccine" in text.lower() or "coronavirus vaccine" in text.lower()
        )
        return topic, day - timedelta(days=day.weekday()), matches_subject

    for key, items in plain.group_by(_label_items(tables), get_group_key):
        yield *key, *_count_labels(label for *_, label in items)


def news_forum_lead_lag(tables):
    net_sentiment = {"news_topic": {}, "forum_topic": {}}
    for (topic, day), items in plain.group_by(
        _label_items(tables), lambda item: item[:2]
    ):
        negative, _, positive = _count_labels(label for *_, label in items)
        net_sentiment[topic][day] = (positive - negative) / len(items)
    news, forum = net_sentiment.values()
    for lag in range(-7, 8):
        shift = timedelta(days=lag)
        pairs = [
            (score, forum[day + shift])
            for day, score in news.items()
            if day + shift in forum
        ]
        has_variance = pairs and all(len(set(series)) > 1 for series in zip(*pairs))
        yield lag, len(pairs), (
            statistics.correlation(*zip(*pairs)) if has_variance else None
        )


def community_sentiment_engagement(tables):
    posts = [
        post
        for post in plain.get_latest_posts(tables.rows("forum_posts"))
        if post.title
    ]
    for community, community_posts in plain.group_by(
        posts, lambda post: post.subreddit_id
    ):
        for label, group in plain.group_by(
            community_posts, lambda p: plain.model(tables).label(p.title)
        ):
            ratios = [
                post.upvote_ratio for post in group if post.upvote_ratio is not None
            ]
            yield (
                community,
                label,
                len(group),
                len(group) / len(community_posts),
                len({post.author for post in group} - {None}),
                sum(post.score or 0 for post in group),
                sum(post.num_comments or 0 for post in group),
                statistics.fmean(ratios) if ratios else None,
            )


def news_shared_in_forum(tables):
    predict_label = plain.model(tables).label
    sorted_articles = sorted(
        plain.articles(tables), key=lambda entry: (entry[0], -entry[1])
    )
    latest_articles = {article.get("url"): article for _, _, article in sorted_articles}
    latest_posts = plain.get_latest_posts(tables.rows("forum_posts"))
    for url, posts in plain.group_by(latest_posts, lambda post: post.url):
        if url and url in latest_articles:
            counts = _count_labels(predict_label(post.title) for post in posts)
            yield url, predict_label(latest_articles[url].get("description")), len(
                posts
            ), *counts


def headline_vs_description(tables):
    predict_label = plain.model(tables).label
    articles = [article for *_, article in plain.articles(tables)]
    pairs = [
        (predict_label(a.get("title")), predict_label(a.get("description")))
        for a in articles
    ]
    return [(*row, row[-1] / len(pairs)) for row in _count_by_key(pairs)]


def evaluate_model_on_ratings(tables):
    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    for lang, rows in plain.group_by(
        plain.get_valid_ratings(tables), lambda row: row.lang
    ):
        pairs = [
            (LABEL_BY_STARS[row.stars], plain.model(tables).label(row.body))
            for row in rows
        ]
        for label in LABELS:
            n_true, n_pred = (labels.count(label) for labels in zip(*pairs))
            n_correct = pairs.count((label, label))
            precision_recall = safe_divide(n_correct, n_pred), safe_divide(
                n_correct, n_true
            )
            yield lang, label, n_true, n_pred, n_correct, *precision_recall, safe_divide(
                2 * n_correct, n_true + n_pred
            )


def model_reliability_bins(tables):
    outcomes = []
    for row in plain.get_valid_ratings(tables):
        logits = plain.model(tables).logits(row.body)
        outcomes.append(
            (max(plain.sums(logits)), plain.label(logits) == LABEL_BY_STARS[row.stars])
        )
    for bin_no, group in plain.group_by(
        outcomes, lambda o: min(round(o[0] * 10**6) // 10**5, 9)
    ):
        yield bin_no, len(group), *map(statistics.fmean, zip(*group))


def vocabulary_coverage(tables):
    rows = [row for row in tables.rows("rated_texts") if row.body]
    for lang, group in plain.group_by(rows, lambda row: row.lang):
        sequences = [plain.model(tables).pieces(row.body) for row in group]
        tokens = [token for sequence in sequences for token in sequence]
        overflow_lengths = [
            len(sequence) - 510 for sequence in sequences if len(sequence) > 510
        ]
        unk_and_subword_counts = tokens.count("[UNK]"), sum(
            token.startswith("##") for token in tokens
        )
        yield lang, len(sequences), len(tokens), *unk_and_subword_counts, len(
            overflow_lengths
        ), sum(overflow_lengths)


def truncation_label_changes(tables):
    model = plain.model(tables)

    def predict_untruncated_label(text):
        text_tokens = model.pieces(text)
        tokens = text_tokens + ["[CLS]", "[SEP]"] * max(
            math.ceil(len(text_tokens) / 510), 1
        )
        weights = (model.entries[token].weights for token in tokens)
        return plain.label([statistics.fmean(column) for column in zip(*weights)])

    texts = [item.public_post_comments for item in tables.rows("feed_items")]
    pairs = [
        (model.label(text), predict_untruncated_label(text)) for text in texts if text
    ]
    return [(*row, row[-1] / len(pairs)) for row in _count_by_key(pairs)]


def compare_local_and_hosted_labels(tables):
    pairs = [
        (item.hosted_logits, plain.model(tables).logits(item.public_post_comments))
        for item in tables.rows("feed_items")
        if item.public_post_comments and plain.label(item.hosted_logits)
    ]
    for labels, group in plain.group_by(
        pairs, lambda pair: tuple(map(plain.label, pair))
    ):
        distances = [
            math.fsum(abs(a - b) for a, b in zip(*map(plain.sums, pair))) / 2
            for pair in group
        ]
        yield *labels, len(group), len(group) / len(pairs), statistics.fmean(distances)


def _to_date_string(timestamp_str):
    return plain.format_date(plain.parse_timestamp(timestamp_str))


def _index_stored_files(tables):
    return {
        (file.bucket, file.object_key): file.body
        for file in tables.rows("stored_files")
    }


def _count_by_key(keys):
    return [(*key, count) for key, count in Counter(keys).items()]


def _count_labels(labels):
    counts = Counter(labels)
    return [counts[label] for label in LABELS]


def _label_items(tables):
    for item in plain.parse_message_items(tables):
        published_at = plain.parse_timestamp(item.time)
        if published_at and item.text:
            label = plain.model(tables).label(item.text)
            yield item.message.topic, published_at.date(), item.text, label


def _infer_column_type(values):
    for type_name, parse in (("bigint", plain.integer), ("double", plain.decimal)):
        if values and all(parse(value) is not None for value in values):
            return type_name
    return "string"
