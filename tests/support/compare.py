"""Order-insensitive comparison of query results as multisets of rows."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_rows(result):
    """Convert a DataFrame, Arrow table or tuples to a list of tuples with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if hasattr(result, "to_pylist"):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
