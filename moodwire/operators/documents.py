"""Operators that explode columns containing CSV documents into one row per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, posexplode, size

from moodwire.functions.csv_text import (
    csv_fields,
    parse_csv_header,
    split_csv_records,
    swap_dialect,
)
from moodwire.functions.text import null_if_empty
from moodwire.operators.columns import with_column_no_pushdown, quoted


def explode_csv_payload(
    df: DataFrame, csv_column: str, columns: Sequence[str]
) -> DataFrame:
    """Explode `csv_column` into one row per record, replacing it with `record_no` and `columns`.

    Each document is parsed using its own header. Records whose field count differs from the
    header's are dropped, leaving gaps in the zero-based `record_no`.
    """
    other_columns = [quoted(name) for name in df.columns if name != csv_column]
    lines = df.withColumn("header", parse_csv_header(col(csv_column))).select(
        *other_columns,
        "header",
        posexplode(split_csv_records(col(csv_column))).alias("line_no", "record"),
    )
    records = with_column_no_pushdown(lines, "fields", csv_fields(col("record")))
    return records.filter((col("line_no") > 0) & matches_header_field_count()).select(
        *other_columns,
        (col("line_no") - 1).alias("record_no"),
        *(field(name).alias(name) for name in columns),
    )


def explode_csv_by_position(
    df: DataFrame,
    csv_column: str,
    columns: Sequence[str],
    has_header: Column | bool = True,
    delimiter: Column | str = ",",
    quote: Column | str = '"',
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode `csv_column` into one row per record, mapping fields to `columns` by position.

    Columns in `keep` are passed through, and records with the wrong field count are dropped.
    Documents in a non-default dialect must already be normalized with `swap_dialect`; the swap is
    reversed on the parsed values.
    """
    lines = df.select(
        "*", posexplode(split_csv_records(col(csv_column))).alias("line_no", "record")
    )
    records = lines.filter((col("line_no") > 0) | ~lit(has_header))
    dialect = lit(delimiter), lit(quote)
    values = (
        swap_dialect(null_if_empty(get("fields", index)), *dialect).alias(name)
        for index, name in enumerate(columns)
    )
    parsed = with_column_no_pushdown(records, "fields", csv_fields(col("record")))
    return parsed.filter(size("fields") == len(columns)).select(*keep, *values)


def matches_header_field_count() -> Column:
    """Return whether `fields` and `header` have the same length."""
    return size("fields") == size("header")


def field(name: str) -> Column:
    """Look up a value in `fields` by its `header` name, returning NULL if missing or empty."""
    return null_if_empty(get("fields", array_position("header", name).cast("int") - 1))
