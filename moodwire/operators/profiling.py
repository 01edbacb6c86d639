"""Format detection and schema inference for schemaless documents.

Inference scans every value. Each value's type is encoded as a rank, and a column's type is its
maximum rank, which allows partial aggregation before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    get,
    is_variant_null,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    substring_index,
    transform,
    when,
)

from moodwire.functions.csv_text import csv_fields, parse_csv_header, split_csv_records
from moodwire.functions.json_text import read_json
from moodwire.functions.numbers import parse_decimal, parse_integer
from moodwire.functions.text import null_if_empty
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.documents import matches_header_field_count

# Column types, ordered from narrowest to widest.
TYPES = ("bigint", "double", "string")
_BIGINT, _DOUBLE, _STRING = range(len(TYPES))

# Missing-value markers that DataFrame libraries write to CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_PLAIN_HEADER = r"^\w++(?:,\w++)++(?:\r?\n|\z)"


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column."""
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    types = renamed.agg(
        *(_widest_type(_text_type_rank(col(name))) for name in renamed.columns)
    ).first()
    return dict(zip(df.columns, types, strict=True))


def profile_csv_columns(
    files: DataFrame, keys: Sequence[str], na_values: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Infer the type and count present and missing values for each column of each CSV `body`."""
    lines = files.withColumn("header", parse_csv_header(col("body"))).select(
        *keys,
        "header",
        posexplode(split_csv_records(col("body"))).alias("line_no", "record"),
    )
    records = with_column_no_pushdown(
        lines, "fields", csv_fields(col("record"))
    ).filter(matches_header_field_count())
    cells = records.select("*", posexplode("fields").alias("column_no", "value"))
    # Keep the header row, without counting its values, so header-only files appear in the output.
    is_data = col("line_no") > 0
    is_missing = col("value").isin(*na_values)
    has_value = is_data & ~is_missing
    return cells.groupBy(
        *keys, "column_no", get("header", "column_no").alias("column_name")
    ).agg(
        _widest_type(when(has_value, _text_type_rank(col("value")))).alias("data_type"),
        count_if(has_value).alias("n_values"),
        count_if(is_data & is_missing).alias("n_missing"),
    )


def sniff_records(objects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse records from raw objects whose `body` is a single JSON object or a CSV document.

    `file_format` is detected from the content, not the file name; other formats are skipped.
    `header` holds lowercase column names, `fields` string values and `ranks` their type ranks. A
    CSV header gets its own row with NULL `fields`, and each object has one row with `line_no` 0.
    """
    body, document = col("body"), col("document")
    is_csv = body.rlike(_PLAIN_HEADER)
    parsed = with_column_no_pushdown(
        objects, "document", when(~is_csv, read_json(body, "map<string, variant>"))
    )
    is_json = document.isNotNull()
    column_names = when(is_json, map_keys(document)).otherwise(parse_csv_header(body))
    lines = (
        parsed.filter(is_json | is_csv)
        .withColumn("header", transform(column_names, lambda name: lower(name)))
        .select(
            *keys,
            "document",
            "header",
            posexplode_outer(when(~is_json, split_csv_records(body))).alias(
                "line_no", "record"
            ),
        )
    )
    csv_values = transform(csv_fields(col("record")), null_if_empty)
    fields = when(is_json, map_values(document).cast("array<string>")).when(
        col("line_no") > 0, csv_values
    )
    type_ranks = when(
        is_json, transform(map_values(document), _json_type_rank)
    ).otherwise(transform("fields", _text_type_rank))
    return (
        with_column_no_pushdown(lines, "fields", fields)
        .filter(col("fields").isNull() | matches_header_field_count())
        .select(
            *keys,
            when(is_json, "json").otherwise("csv").alias("file_format"),
            coalesce("line_no", lit(0)).alias("line_no"),
            "header",
            "fields",
            type_ranks.alias("ranks"),
        )
    )


def profile_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the type and count objects per key, format and column of `sniff_records` output."""
    cells = records.select("*", posexplode("header").alias("column_no", "column_name"))
    is_first_occurrence = (
        array_position("header", col("column_name")) == col("column_no") + 1
    )
    return cells.groupBy(*keys, "file_format", "column_name").agg(
        _widest_type(get("ranks", "column_no")).alias("data_type"),
        count_if((col("line_no") == 0) & is_first_occurrence).alias("n_objects"),
        avg("column_no").alias("usual_position"),
    )


def cast_records(
    records: DataFrame, schema: Mapping[str, str], keep_others: bool = False
) -> DataFrame:
    """Cast the output of `sniff_records` to the columns and types in `schema`.

    With `keep_others`, append an `other_fields` map of the remaining fields and their string values.
    """

    def cast_field(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return get("fields", position).try_cast(schema[name]).alias(name)

    def is_extra_field(entry: Column, position: Column) -> Column:
        is_first_occurrence = array_position("header", entry["header"]) == position + 1
        return ~entry["header"].isin(*schema) & is_first_occurrence

    columns = list(map(cast_field, schema))
    extras_column = "other_fields"
    if keep_others:
        while extras_column in schema:
            extras_column += "_"
        extra_fields = F.filter(arrays_zip("header", "fields"), is_extra_field)
        columns.append(map_from_entries(extra_fields).alias(extras_column))
    return records.filter(col("fields").isNotNull()).select(columns)


def _text_type_rank(text: Column) -> Column:
    return (
        when(text.isNull(), None)
        .when(parse_decimal(text).isNull(), _STRING)
        .when(parse_integer(text).isNull(), _DOUBLE)
        .otherwise(_BIGINT)
    )


def _json_type_rank(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return (
        when(is_variant_null(value), None)
        .when(~type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), _STRING)
        .when(type_name == "BIGINT", _BIGINT)
        .otherwise(_DOUBLE)
    )


def _widest_type(type_rank: Column) -> Column:
    """Aggregate type ranks into the widest type's name, defaulting to string if all are NULL."""
    return get(lit(list(TYPES)), coalesce(F.max(type_rank), lit(_STRING)))
