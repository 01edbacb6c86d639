"""Small edge-case test tables. All text, URLs and corrupted payloads are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from itertools import cycle

from moodwire.schemas import POST_FIELDS, TABLE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    "Good vaccine works!",
    "awful awful pain",
    "the COVID Vaccines are fine",
    "covid-19 vaccine, coronavirus  vaccine",
    'he said "good", twice',
    "back\\slash \\\" and it's; a|b\tc",
    "two\nlines\r\nand\n\nmore\n",
    "lone\rreturn",
    "  outer spaces  ",
    "Café cafe\u0301 CAFÉ 山川 🙂 zero\u200bwidth no\u00a0break",
    "[UNK] [CLS] $1 #tag",
    "",
    " ",
    "NA",
    "null",
    None,
    "a" * 101 + " " + "a" * 100,
    "good " * 509 + "vaccines " + "awful " * 900,
    "Coronavirus vaccine pain",
]

TIMESTAMP_STRINGS = [
    "2024-02-01T00:00:00Z",
    "2024-01-31T23:59:59.999999Z",
    "2024-03-01",
    "2024-03-01T00:00:00.000001",
    "2024-02-29T23:30:00-05:00",
    "2024-02-10 05:06:07.250+05:30",
    "2024-03-10T02:30:00",
    "2024-01-15T09:20:00Z",
    "2024-01-15T09:19:59Z",
    "2024-01-15T10:20:00Z",
    "1969-12-31T23:59:59.5Z",
    "2024-02-30T00:00:00Z",
    "2024/01/05",
    "2024",
    "2024-02-02T10:00",
    " 2024-02-02",
    "2024-02-02\n",
    "NaT",
    "",
    None,
]

URLS = [
    "https://www.Alpha.example/a",
    "HTTP://alpha.example:8080?q=1",
    "https://www.www.beta.example#top",
    "https://www./x",
    "gamma.example/no-scheme",
    "",
    None,
]

LOGITS = [
    [0, 0, 0, 0, 0],
    [2, 1, 0, -1, -2],
    [-2, -1, 0, 1, 2],
    [0, 0, 3, 0, 0],
    [1, 1, 1.5, 1, 0],
    [1, 2, 0, 2, 1],
    [1000, 999, 998, 1001, 1000],
    [-1000, -1001, -999, -1003, -1002],
    [-1000, 0, 1000, 0, -1000],
    None,
    [],
    [1, 2, 3, 4],
    [1, 2, 3, 4, 5, 6],
    [1, None, 3, 4, 5],
    [1, NAN, 3, 4, 5],
    [INFINITY, 0, 0, 0, -INFINITY],
    [0, 0, 0, 0, -INFINITY],
]

DAYS = [
    "2024/01/01",
    "2024/01/07",
    "2024/01/08",
    "2024/01/15",
    "2024/01/16",
    "2024/02/29",
]
DAYS += ["2021/06/30", "1970/01/01", "2023/02/29", "2024-01-01", "2024/1/5", "", None]


def make_timestamp(seconds):
    return datetime(2024, 2, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_csv_document(*records, delimiter=",", quote='"'):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=delimiter, quotechar=quote, lineterminator="\n"
    ).writerows(records)
    return buffer.getvalue()


def make_s3_notification(*objects):
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
        for bucket, key in objects
    ]
    return json.dumps({"Records": records})


def tables():
    feed_builders = (
        news_responses,
        forum_posts,
        topic_messages,
        arrival_notices,
        bucket_routes,
    )
    file_builders = stored_files, dataset_manifests, scoring_requests
    text_builders = feed_items, label_replies, rated_texts, model_vocab
    return {
        builder.__name__: builder()
        for builder in feed_builders + file_builders + text_builders
    }


def empty_tables():
    return {name: [] for name in TABLE_SCHEMAS} | {"model_vocab": model_vocab()}


def model_vocab():
    sentiment_weights = {
        "good": [-4, -2, 0, 2, 4],
        "works": [-1, -1, 0, 2, 1],
        "awful": [4, 2, 0, -2, -4],
        "pain": [2, 2, 0, -1, -1],
        "fine": [-9, -9, 24, -9, -9],
        "[PAD]": [50, 0, 0, 0, 0],
        "[UNK]": [0, 0.25, 0, 0, 0],
        "[CLS]": [0, 0, 0.5, 0, 0],
        "[SEP]": [0, 0, -0.5, 0, 0],
    }
    other_tokens = (
        "[MASK] vac ##cine ##s cafe a ##a the ! , [ ] $ 山 zerowidth no break".split()
    )
    weights = sentiment_weights | {token: [0, 0, 0, 0.125, 0] for token in other_tokens}
    return [
        (7_000_000_000 - 3 * index, *entry)
        for index, entry in enumerate(weights.items())
    ]


def articles():
    values = zip(TIMESTAMP_STRINGS * 2, cycle(TEXTS), cycle(TEXTS[::-1]), cycle(URLS))
    return [
        {"title": title, "description": text, "url": url, "publishedAt": time}
        for time, text, title, url in values
    ]


def news_responses():
    def make_body(entries, **extra_fields):
        return json.dumps({"articles": entries, **extra_fields})

    samples = articles()
    split_phrase = {"title": "covid", "description": "vaccine"}
    polls = [
        (1, 0, 100, 200, make_body(samples, totalResults=len(samples))),
        (1, 100, 200, 200, make_body(samples[:3], totalResults=9)),
        (1, 200, 300, 429, '{"message": "slow down"}'),
        (1, 240, 260, 200, make_body([], totalResults=None)),
        (
            1,
            300,
            400,
            200,
            make_body([None, 7, samples[0], "text", [], {}, split_phrase, samples[0]]),
        ),
        (1, 400, 90_000, None, None),
        (1, 400, 90_000, 200, make_body(samples[:2])[:-2]),
        (1, 80_000, 200_000, 206, make_body(samples[:2])),
        (1, 500_000, 500_000, 500, "<html>fault</html>"),
        (2, 50, 10, 200, '{"status": "ok", "message": 5}'),
        (2, 0, 0.000001, 200, '{"articles": {"title": "no list"}}'),
        (2, 10, 20, 200, f"[{make_body(samples[:1])}]"),
        (2, 20, 30, 200, make_body(samples[:1]) + " trailing"),
        (
            3,
            0,
            10,
            200,
            make_body([{"Title": "other case", "url": "https://delta.example"}]),
        ),
    ]
    return [
        (
            response_id,
            poller_id,
            make_timestamp(start),
            make_timestamp(end),
            status,
            body,
        )
        for response_id, (poller_id, start, end, status, body) in enumerate(polls)
    ]


def forum_posts():
    def make_post(
        post_id,
        score,
        run_date,
        seconds,
        community="t5_hub00",
        title="good",
        url=None,
        **overrides,
    ):
        values = {
            "author": "ann",
            "ratio": 0.85,
            "comments": 2,
            "created": 1.7e9,
        } | overrides
        author, ratio, comments, created = values.values()
        locations = f"/c/{post_id}", url, community
        return (
            post_id,
            title,
            author,
            score,
            ratio,
            comments,
            created,
            *locations,
            run_date,
            make_timestamp(seconds),
        )

    bulk_posts = [make_post(f"c{n}", n % 40, "20240201", 0) for n in range(305)]
    ratios = cycle([1.0, 0.0, None, 0.00001, 0.1 + 0.2, 0.0005])
    epoch_times = cycle(
        [1.7e9 + 0.9, -0.5, None, NAN, INFINITY, 1e18, 253402300799.5, 1710037800.0]
    )
    edge_case_posts = [
        make_post(
            f"v{n}",
            50 + n % 3,
            "20240229",
            5,
            "small",
            title,
            url,
            ratio=ratio,
            created=created,
        )
        for n, (title, url, ratio, created) in enumerate(
            zip(TEXTS, cycle(URLS), ratios, epoch_times)
        )
    ]
    invalid_run_dates = [
        None,
        "",
        "20230229",
        "202411",
        "20240201 ",
        "2024-02-01",
        "00000101",
    ]
    return [
        *bulk_posts,
        *edge_case_posts,
        *edge_case_posts[:3],
        *(
            make_post(f"i{n}", 99, run_date, 1, title="awful")
            for n, run_date in enumerate(invalid_run_dates)
        ),
        make_post("c39", -5, "20240201", 60, author=None, comments=None),
        make_post("c38", None, "20240229", 90, title=None),
        make_post("c37", 20, "20240229", 90, url=URLS[0]),
        make_post("c36", 500, "20240331", 99, community="small"),
        make_post("é", 39, "20240229", 90),
        make_post("Z", 39, "20240229", 90),
        make_post(
            "lonely",
            None,
            "20240331",
            9,
            "quiet",
            author=None,
            ratio=None,
            comments=None,
        ),
        make_post("unrated", 1, "20240331", 9, "quiet", title="", ratio=NAN),
    ]


def topic_messages():
    numbers = cycle(
        ["7", "-3", "+4", "1.2k", "", "7.0", " 7", "9223372036854775808", "1e3", "NaN"]
    )
    posts = [
        [
            f"p{n}",
            title,
            "None",
            next(numbers),
            next(numbers),
            next(numbers),
            time,
            "/c",
            url,
            "t5",
        ]
        for n, (time, title, url) in enumerate(
            zip(TIMESTAMP_STRINGS, cycle(TEXTS), cycle(URLS))
        )
    ]
    news_payloads = [
        json.dumps(article, ensure_ascii=n % 2 == 0)
        for n, article in enumerate(articles())
    ]
    news_payloads += [
        "{}",
        "[1]",
        "null",
        "",
        "ping",
        '{"title": "cut',
        '{"url": "u"} trailing',
    ]
    news_payloads += [None, b"\xff{}"]
    news_payloads += [
        '{"URL": "a", "url": "b", "retries": 2, "ratio": 1, "nothing": null, "count": "3"}'
    ]
    news_payloads += [
        '{"retries": null, "ratio": 2.0, "huge": 9223372036854775808, "flag": true}'
    ]
    news_payloads += ["a,b\n1,x\n"]
    forum_payloads = [
        make_csv_document(
            POST_FIELDS, *posts[:8], posts[0][:6], [], posts[1] + ["extra"], *posts[8:]
        ),
        make_csv_document(
            POST_FIELDS[::-1], *(post[::-1] for post in posts[:4])
        ).rstrip("\n"),
        make_csv_document(["id", "title"], ["q", "no link or time"]),
        make_csv_document(["url", "title", "time"], ["", "", ""])
        + 'u,5" disk,2024-02-02\nu,"cut off',
        make_csv_document(POST_FIELDS),
        "ping",
        "",
        None,
        b"id,title\n\xc3(,x\n",
    ]

    def make_messages(topic, payloads):
        encoded = (p.encode() if isinstance(p, str) else p for p in payloads)
        return [
            (topic, n % 2, n * n * 31, make_timestamp(n * 1_800), p)
            for n, p in enumerate(encoded)
        ]

    rows = make_messages("news_topic", news_payloads) + make_messages(
        "forum_topic", forum_payloads
    )
    offset_boundary_rows = [
        ("demo_topic", 0, offset, make_timestamp(0), b"{}")
        for offset in (16_383, 16_384, 16_386)
    ]
    return rows + rows[::4] + offset_boundary_rows


def arrival_notices():
    first = ("news-raw", "news_topic-0-0.csv")
    second = ("news-raw", "news_topic-1-31.csv")
    forum = ("posts-raw", "forum_topic-0-0.csv")
    late_arrivals = ("posts-raw", "forum_topic-1-31.csv"), (
        "posts-raw",
        "forum_topic-0-124.csv",
    )
    combined = ("feeds-combined", "clean_output_file.csv")
    notifications = [
        (0, make_s3_notification(first, first)),
        (10, make_s3_notification(second)),
        (20.000001, make_s3_notification(("news-raw", None), (None, "k"), second)),
        (29, make_s3_notification(("news-raw", "stray.csv"))),
        (
            39,
            make_s3_notification(
                forum, ("News-Raw", first[1]), ("posts-raw", first[1])
            ),
        ),
        (1_800, make_s3_notification(second)),
        (86_400, make_s3_notification(first)),
        (86_400.000001, make_s3_notification(first)),
        (4_000_000, make_s3_notification(*late_arrivals)),
        (
            50,
            make_s3_notification(
                ("other", "x"),
                combined,
                ("any", combined[1]),
                ("any", f"a/{combined[1]}"),
            ),
        ),
        (60, make_s3_notification()),
        (60, make_s3_notification(first)[:-2]),
        (60, '{"Records": [null, 3, {"s3": "text"}]}'),
        (60, '{"job_index": 1, "jobs": ["a", "b"]}'),
        (60, '{"Event": "test"}'),
        (60, None),
    ]
    rows = [
        (n, make_timestamp(seconds), body)
        for n, (seconds, body) in enumerate(notifications)
    ]
    return rows + rows[::3]


def bucket_routes():
    return [
        ("news-raw", ["news", "combine"]),
        ("posts-raw", ["posts", "combine"]),
        ("other", []),
    ]


def stored_files():
    header = ["url", "public_post_comments", "published_date"]
    rows = [list(row) for row in zip(cycle(URLS), cycle(TEXTS), TIMESTAMP_STRINGS)]
    labelled_rows = [[url, text, "Positive", "2024/01/01"] for url, text, _ in rows] + [
        ["short"]
    ]
    numeric_rows = [
        ["1", "1", "1", "NA", "9223372036854775808"],
        ["-2", "7.0", " 3", "", "1"],
        ["x"],
    ]
    return [
        (
            "feeds-mapped",
            "a/b/news.csv",
            make_csv_document(header, *rows, rows[0], rows[0][:2]),
        ),
        (
            "feeds-mapped",
            "forum.csv",
            make_csv_document(["line", *header[::-1]], ["1", *rows[4][::-1]]),
        ),
        ("feeds-mapped", "undated.csv", make_csv_document(header[:2], rows[1][:2])),
        ("feeds-mapped", "header.csv", make_csv_document(header)),
        ("feeds-mapped", "_SUCCESS", ""),
        ("feeds-combined", "a/full.csv", make_csv_document(header, rows[0][:1], *rows)),
        ("feeds-combined", "textless.csv", make_csv_document(["url"], ["u"])),
        ("feeds-combined", "empty.csv", ""),
        (
            "feeds-labelled",
            "comma.csv",
            make_csv_document(list("abcd"), *labelled_rows),
        ),
        (
            "feeds-labelled",
            "bar.csv",
            make_csv_document(*labelled_rows, delimiter="|", quote="'"),
        ),
        (
            "feeds-labelled",
            "tab.csv",
            make_csv_document(["odd header"], *labelled_rows, delimiter="\t"),
        ),
        (
            "posts-snapshots",
            "typed.csv",
            make_csv_document(["i", "D", "s", "none", "i"], *numeric_rows),
        ),
        ("posts-snapshots", "quoted.csv", 'a,b\n"NA","1e5"\n"null",.5\nN/A,+5.\n'),
        ("posts-snapshots", "header.csv", "a,b\n"),
        ("posts-snapshots", "empty.csv", ""),
    ]


def dataset_manifests():
    def make_manifest(*uri_lists, **settings):
        locations = [{"URIs": uris} for uris in uri_lists]
        return json.dumps(
            {"fileLocations": locations, "globalUploadSettings": settings}
        )

    comma_uri, pipe_uri, tab_uri = (
        f"s3://feeds-labelled/{name}.csv" for name in ("comma", "bar", "tab")
    )
    invalid_uris = ["s3://feeds-labelled", "s3://b/", "", comma_uri.upper()]
    bodies = [
        make_manifest([comma_uri, f" {comma_uri}\n", None, 5], [], invalid_uris),
        make_manifest(
            [comma_uri.removeprefix("s3://"), "s3://feeds-combined/empty.csv"]
        ),
        make_manifest(
            [pipe_uri], delimiter="|", textqualifier="'", containsHeader="false"
        ),
        make_manifest([tab_uri], delimiter="\t", format="TSV", containsHeader="true"),
        make_manifest([comma_uri])[:-1],
        "[]",
        None,
    ]
    return list(enumerate(bodies))


def scoring_requests():
    document = make_csv_document(
        ["public_post_comments", "url"], ["x"], *zip(TEXTS, cycle("u"))
    )
    file_uri = "s3://feeds-combined/a/full.csv"
    requests = [
        ("text/csv", "text/csv", document),
        ("text/csv", "application/json", document),
        ("text/csv", None, "public_post_comments\n"),
        ("text/csv", "text/csv", "public_post_comments\n"),
        ("text/csv", "application/xml", document),
        ("text/csv", "application/xml", "url\nu\n"),
        ("text/csv", None, ""),
        ("text/csv", None, None),
        ("text/csv", None, file_uri),
        ("text/plain", None, f" {file_uri}\n"),
        ("text/plain", "text/csv", file_uri.removeprefix("s3://")),
        ("text/plain", "TEXT/CSV", file_uri),
        ("text/plain", None, "s3://feeds-combined/textless.csv"),
        ("text/plain", None, "s3://feeds-combined/empty.csv"),
        ("text/plain", "application/xml", "s3://feeds-combined"),
        ("text/plain", None, None),
        ("TEXT/CSV", "application/xml", document),
        (None, None, document),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def feed_items():
    values = zip(range(150), cycle(URLS), cycle(TEXTS), cycle(DAYS), cycle(LOGITS))
    rows = [(n - 5, n % 3, (n * 37 % 151 - 20) * 997, *rest) for n, *rest in values]
    duplicates = [
        (200 + n, 3 + n % 4, n, *row[3:6], LOGITS[n % 4])
        for n, row in enumerate(rows[:20])
    ]
    return rows + duplicates + [(300, 7, 0, None, None, None, None)]


def label_replies():
    def make_labels_json(count):
        return json.dumps([f"label {n}" for n in range(count)])

    responses = [
        (0, 1, make_labels_json(49)),
        (0, 2, make_labels_json(50)),
        (1, 1, make_labels_json(50)),
        (1, 1, '{"code": 500}'),
        (2, 9, make_labels_json(50)),
        (2, 3, None),
        (3, 1, make_labels_json(6)),
        (4, 1, '["a", null, "c", "d", "e"]'),
        (5, 1, '["a", 2, "c", "d", "e"]'),
        (6, 1, make_labels_json(5)[:-1]),
        (6, 0, "[]"),
        (99, 1, make_labels_json(0)),
    ]
    return [
        (n, file_id, make_timestamp(seconds), body)
        for n, (file_id, seconds, body) in enumerate(responses)
    ]


def rated_texts():
    languages = ["en"] * 76 + [None] * 57 + ["de"] * 3
    stars = cycle([5, 1, 3, 4, 2, 5, None, 0, 1, 10, 4])
    return [(n - 4, *row) for n, row in enumerate(zip(languages, cycle(TEXTS), stars))]
