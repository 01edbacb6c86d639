"""Tests for secret detection and redaction. All credentials here are fake."""

import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, table

SCANNER = SecretScanner()
KEY = "q7Zr2LmX9vTb4KcW8nYd3HsJ"
TEXT_FRAGMENTS = [
    *("token", "API_KEY", "apikey", "Passwd", "ſecret", "to\N{KELVIN SIGN}en"),
    *("AKIA", "Q7" * 8, "0a1b2c" * 2),
    *"=: \"'é🙂\nx.",
]


@given(st.text("abc12", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in c.values())
        for c in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_detects_all_known_secret_patterns(text):
    spans = [
        span for _, _, row_spans in SCANNER.scan(pa.array([text])) for span in row_spans
    ]
    assert [
        s for s in spans if not s[0].startswith("entropy")
    ] == brute_force.find_known_secrets(text)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        ("0123456789ABCDEF", 40),
        (string.ascii_letters + string.digits, 24),
        (string.ascii_lowercase + string.digits, 32),
        (string.ascii_letters + string.digits + "+/", 44),
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet, length):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
    assert sum(bool(SCANNER.spans(f"see {key} here")) for key in keys) >= 0.95 * len(
        keys
    )


def test_sliding_window_detects_key_in_low_entropy_padding():
    text = f"{'A' * 200}{KEY}{'A' * 200}"
    assert SCANNER.spans(text) == [("entropy_alphanumeric", 0, len(text))]


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "thequickbrownfoxjumpsoverthelazydog",
        "THEQUICKBROWNFOXJUMPS",
        "AbstractSingletonProxyFactoryBean",
        "https://host.test/docs/quick-brown-fox/jumps_over_the_lazy_dog",
        "3f2b8c1e-9d4a-47e6-b0c5-7a1e6d92f483",
        "3141592653-5897932384/6264338327_9502884197",
        f"sha256-{KEY}{KEY}",
        f"{KEY}EXAMPLE",
    ],
)
def test_benign_strings_are_not_flagged(text):
    assert SCANNER.spans(text) == []


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns():
    scanner = SecretScanner(allow_list=[f"^{KEY}$"])
    assert scanner.spans(f"{KEY} token: {KEY}") == [("assign", 32, 56)]
    assert SCANNER.spans(f"{KEY} token: {KEY}")[0] == ("entropy_alphanumeric", 0, 24)


def test_find_and_redact_handle_edge_case_long_and_duplicate_rows(spark):
    padding = "plain 🙂 words " * 200_000
    hex_token = "04dbebab91ab85687d33eeaa"
    secret = f'token = "{hex_token}" or {KEY}.'
    docs_df = table(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, secret, secret, padding + secret]],
    )
    rows = docs_df.select(find_secrets("text"), redact_secrets("text")).collect()
    spans = [("assign", 9, 33), ("hex", 9, 33), ("entropy_alphanumeric", 38, 62)]
    shifted_spans = [
        (kind, start + len(padding), end + len(padding)) for kind, start, end in spans
    ]
    redacted = 'token = "[REDACTED]" or [REDACTED].'
    expected = [*(([], text) for text in EDGE_CASE_TEXTS), *[(spans, redacted)] * 2]
    assert list(map(tuple, rows)) == [*expected, (shifted_spans, padding + redacted)]
    assert SCANNER.spans(redacted) == []
