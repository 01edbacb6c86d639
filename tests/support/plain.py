"""Unoptimized pure-Python reference for the parsing and scoring rules, using no library code."""

import csv
import io
import json
import math
import re
import string
import unicodedata
from datetime import UTC, datetime
from functools import cache
from types import SimpleNamespace

import regex

LABELS = ("Negative", "Neutral", "Positive")
LABEL_BY_STARS = {
    1: "Negative",
    2: "Negative",
    3: "Neutral",
    4: "Positive",
    5: "Positive",
}
BUCKET_BY_TOPIC = {"news_topic": "news-raw", "forum_topic": "posts-raw"}

csv.field_size_limit(2**30)


def load_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def load_csv(text, **dialect):
    """Parse a CSV document into its header and data records."""
    records = [
        r for r in csv.reader(io.StringIO(text or "", newline=""), **dialect) if r
    ]
    return (records[0], records[1:]) if records else ([], [])


def parse_valid_records(text):
    """Return (index, dict of non-empty fields) for each record with the header's field count."""
    header, records = load_csv(text)
    return [
        (index, {name: value for name, value in zip(header, record) if value})
        for index, record in enumerate(records)
        if len(record) == len(header)
    ]


def decode(payload):
    try:
        return payload.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if not re.fullmatch(pattern, text or ""):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_date(timestamp):
    return timestamp and timestamp.date().isoformat().replace("-", "/")


def extract_valid_month(text):
    is_valid = (
        text
        and re.fullmatch(r"[\d/]{10}", text)
        and parse_timestamp(text.replace("/", "-"))
    )
    return text[:7] if is_valid else None


def from_epoch(seconds):
    try:
        return datetime.fromtimestamp(math.floor(seconds), UTC)
    except (TypeError, ValueError, OverflowError, OSError):
        return None


def integer(text):
    is_valid = re.fullmatch(r"[+-]?\d+", text or "") and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def decimal(text):
    is_valid = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "")
    return float(text) if is_valid else None


def extract_long_words(text):
    return frozenset(regex.findall(r"\p{L}{4,}", (text or "").lower()))


def split_uri(uri):
    return tuple((uri or "").strip().removeprefix("s3://").split("/", 1))


def softmax(logits):
    if (
        logits is None
        or len(logits) != 5
        or None in logits
        or not all(map(math.isfinite, logits))
    ):
        return None
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def sums(logits):
    probs = softmax(logits)
    return probs and (probs[0] + probs[1], probs[2], probs[3] + probs[4])


def label(logits):
    label_probs = sums(logits)
    return label_probs and LABELS[label_probs.index(max(label_probs))]


class ReferenceModel:
    """Tokenize with greedy longest-match WordPiece and average the token weights into logits."""

    def __init__(self, vocabulary):
        self.entries = {row.token: row for row in vocabulary}

    def pieces(self, text):
        return [piece for word in self._words(text) for piece in self._cover(word)]

    def tokens(self, text):
        return ["[CLS]", *self.pieces(text)[:510], "[SEP]"]

    def ids(self, text):
        return [self.entries[token].token_id for token in self.tokens(text)]

    @cache
    def logits(self, text):
        if not text:
            return None
        weights = [self.entries[token].weights for token in self.tokens(text)]
        return [sum(column) / len(weights) for column in zip(*weights)]

    def label(self, text):
        return label(self.logits(text))

    def _words(self, text):
        chars = (
            c
            for c in text
            if c in "\t\n\r" or unicodedata.category(c) not in ("Cc", "Cf")
        )
        normalized = []
        for char in unicodedata.normalize("NFD", "".join(chars).lower()):
            category = unicodedata.category(char)
            is_ideograph = unicodedata.name(char, "").startswith(
                "CJK UNIFIED IDEOGRAPH"
            )
            if category.startswith("P") or char in string.punctuation or is_ideograph:
                normalized.append(f" {char} ")
            elif category != "Mn":
                normalized.append(char)
        return "".join(normalized).split()

    def _cover(self, word):
        pieces, rest = [], word
        while rest and len(word) <= 100:
            prefix = "##" if pieces else ""
            ends = [
                end
                for end in range(1, len(rest) + 1)
                if prefix + rest[:end] in self.entries
            ]
            if not ends:
                break
            pieces.append(prefix + rest[: ends[-1]])
            rest = rest[ends[-1] :]
        return ["[UNK]"] if rest else pieces


@cache
def model(tables):
    return ReferenceModel(tables.rows("model_vocab"))


def articles(tables):
    """Yield (response ID, index, article) for each article in a successful response."""
    for response in tables.rows("news_responses"):
        page = load_json(response.body)
        page_articles = page.get("articles") if isinstance(page, dict) else None
        if response.status_code == 200 and isinstance(page_articles, list):
            for index, article in enumerate(page_articles):
                if isinstance(article, dict):
                    yield response.response_id, index, article


def messages(tables, *topics):
    """Return deduplicated messages for the given topics, defaulting to both feed topics."""
    rows = tables.rows("topic_messages")
    selected = topics or BUCKET_BY_TOPIC
    return {
        (m.topic, m.partition_no, m.offset_no): m for m in rows if m.topic in selected
    }.values()


def parse_message_items(tables, *topics):
    for message in messages(tables, *topics):
        text = decode(message.payload)
        if message.topic == "news_topic":
            article = load_json(text)
            records = [(0, article)] if isinstance(article, dict) else []
            keys = ("url", "description", "publishedAt")
        else:
            records, keys = parse_valid_records(text), ("url", "title", "time")
        for index, record in records:
            url, body, time = (record.get(key) or None for key in keys)
            yield SimpleNamespace(
                message=message, record_no=index, url=url, text=body, time=time
            )


def get_object_location(message):
    return (
        BUCKET_BY_TOPIC[message.topic],
        f"{message.topic}-{message.partition_no}-{message.offset_no}.csv",
    )


def get_latest_posts(fetches, key=lambda fetch: fetch.id):
    return {
        key(fetch): fetch for fetch in sorted(fetches, key=lambda f: f.fetched_at)
    }.values()


def rank_top_posts(tables):
    """Return the top 300 posts by score for each run date and subreddit."""

    def is_valid_date(text):
        return re.fullmatch(r"\d{8}", text or "") and parse_timestamp(
            f"{text[:4]}-{text[4:6]}-{text[6:]}"
        )

    fetches = [
        fetch for fetch in tables.rows("forum_posts") if is_valid_date(fetch.run_date)
    ]
    posts = get_latest_posts(fetches, key=lambda fetch: (fetch.run_date, fetch.id))
    groups = {}
    for post in sorted(posts, key=lambda p: (p.score is None, -(p.score or 0), p.id)):
        groups.setdefault((post.run_date, post.subreddit_id), []).append(post)
    return {key: ranked[:300] for key, ranked in groups.items()}


def get_valid_ratings(tables):
    return [
        row
        for row in tables.rows("rated_texts")
        if row.body and row.stars in LABEL_BY_STARS
    ]


def group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups.items()
