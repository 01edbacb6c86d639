"""Date and timestamp parsing and formatting. All functions use UTC; invalid input returns NULL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    get_json_object,
    lit,
    replace,
    struct,
    timestamp_add,
    timestamp_seconds,
    to_json,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 and 10000-01-01.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800

_YEAR = r"^(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and the time to midnight."""
    with_zone = (
        when(text.rlike(rf"{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"{_DATE}{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp as `yyyy-MM-dd<separator>HH:mm:ss`, dropping fractional seconds."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timestamp_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return replace(timestamp_ntz.cast("string"), lit(" "), lit(separator))


def format_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp using a Spark datetime pattern."""
    # Unlike date_format, the JSON writer takes its time zone as an option.
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return get_json_object(to_json(struct(timestamp.alias("at")), options), "$.at")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding down; NULL outside the years 1 to 9999."""
    is_in_range = (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND)
    return timestamp_seconds(floor(when(is_in_range, seconds)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def format_date(date: Column) -> Column:
    """Format a date as `yyyy/MM/dd`."""
    return replace(date.cast("string"), lit("-"), lit("/"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy/MM/dd` date, returning NULL if it is invalid."""
    iso_date = replace(text, lit("/"), lit("-"))
    return when(text.rlike(rf"{_YEAR}/\d\d/\d\d\z"), iso_date).try_cast("date")


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit `yyyyMMdd` date, returning NULL if it is invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"{_YEAR}\d{{4}}\z"), iso_date).try_cast("date")


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(date, weekday(date))
