"""Parsing and validation of date and time job arguments."""

import re
from datetime import UTC, datetime


def parse_compact_date(text: str) -> datetime:
    """Parse an eight-digit `yyyyMMdd` date as midnight UTC. Raise ValueError if it is invalid."""
    try:
        if re.fullmatch("[0-9]{8}", text):
            return datetime(int(text[:4]), int(text[4:6]), int(text[6:]), tzinfo=UTC)
    except ValueError:
        pass
    raise ValueError(f"{text!r} is not a real eight-digit yyyyMMdd date")


def parse_iso_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
