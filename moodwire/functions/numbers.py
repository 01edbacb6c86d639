"""Strict conversions between strings and numbers."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    pmod,
    regexp_replace,
    when,
)

_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; NULL for `7.0`, `1.2k` or padded text."""
    return when(text.rlike(_INTEGER), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double; NULL for `NaN`, `1d` or padded text."""
    return when(text.rlike(_DECIMAL), text).try_cast("double")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def decimal_text(number: Column) -> Column:
    """Format a finite double as its shortest fixed-point string with at least one decimal place."""
    text = number.cast("string")
    # 340 decimal places are enough to represent the smallest double.
    fixed_point = regexp_replace(format_string("%.340f", number), r"(\.\d+?)0*\z", "$1")
    return when(
        is_finite(number), when(text.contains("E"), fixed_point).otherwise(text)
    )


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, with full 64-bit precision."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)
