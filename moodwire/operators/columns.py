"""Select, rename, cast and insert columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from moodwire.functions.numbers import parse_decimal, parse_integer
from moodwire.functions.times import parse_iso_timestamp
from moodwire.schemas import TEXT_COLUMN

# Spark's built-in casts accept strings such as ` 7`, `1d` or `2024`, so use stricter parsers.
_TEXT_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "timestamp": parse_iso_timestamp,
}


class FieldMapping(NamedTuple):
    """Maps a source column to a target name and Spark type."""

    source: str
    target: str
    data_type: str = "string"


def apply_mapping(
    df: DataFrame, mapping: Sequence[FieldMapping], keep: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast the columns in `mapping`, passing through only those in `keep`.

    A missing source column or a failed cast yields NULL; no rows are dropped.
    """
    dtypes = dict(df.dtypes)

    def cast_field(field: FieldMapping) -> Column:
        source = find_column(df, field.source)
        if source is None:
            return lit(None).cast(field.data_type)
        if dtypes[source] == "string" and field.data_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[field.data_type](col(quoted(source)))
        return col(quoted(source)).try_cast(field.data_type)

    return df.select(
        *keep, *(cast_field(field).alias(field.target) for field in mapping)
    )


def require_text_column(df: DataFrame, name: str = TEXT_COLUMN) -> Column:
    """Return the text column to score. Raises ValueError if it is missing."""
    return col(quoted(_require_column(df, name)))


def insert_column_after(
    df: DataFrame, anchor: str, name: str, value: Column
) -> DataFrame:
    """Add a column directly after `anchor`. Raises ValueError if the name already exists."""
    if find_column(df, name):
        raise ValueError(f"the table already has a column {name!r}")
    columns: list[Column | str] = [quoted(column) for column in df.columns]
    columns.insert(df.columns.index(_require_column(df, anchor)) + 1, value.alias(name))
    return df.select(*columns)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, that later filters must not recompute.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    A generator blocks that predicate pushdown, and a single-element one has negligible overhead.
    """
    return df.withColumn(name, explode(array(value)))


def find_column(df: DataFrame, name: str) -> str | None:
    """Resolve a column name case-insensitively, or return None if there is no match."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _require_column(df: DataFrame, name: str) -> str:
    resolved_name = find_column(df, name)
    if resolved_name is None:
        raise ValueError(f"the table has no column {name!r}")
    return resolved_name
