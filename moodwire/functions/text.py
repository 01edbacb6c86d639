"""Column expressions for free text and URLs."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    try_validate_utf8,
    when,
)

MIN_WORD_LENGTH = 4


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning NULL for invalid input."""
    return try_validate_utf8(payload.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def has_text(text: Column) -> Column:
    """Return true unless the text is NULL or empty. Whitespace and `NA` count as text."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to NULL."""
    return when(text != "", text)


def author_name(author: Column) -> Column:
    """Return a post's author, or the string `None` if it is NULL (deleted account)."""
    return coalesce(author.cast("string"), lit("None"))


def contains_any_phrase(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases. Case-insensitive for ASCII only."""
    pattern = "|".join(re.escape(phrase) for phrase in phrases)
    return text.rlike(f"(?i){pattern}") if pattern else lit(False)


def distinct_words(text: Column) -> Column:
    """Extract distinct lowercase words, defined as runs of at least `MIN_WORD_LENGTH` letters."""
    pattern = lit(rf"\p{{L}}{{{MIN_WORD_LENGTH},}}")
    return array_distinct(regexp_extract_all(lower(text), pattern, 0))


def url_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL without a leading `www.`; NULL if none."""
    hosts = regexp_extract_all(url, lit(r"(?i)^https?://(?:www\.)?+([^/?#:]+)"), 1)
    return lower(get(hosts, 0))
