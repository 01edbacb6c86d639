"""Parsing and formatting of CSV documents stored in a column.

`from_csv` parses one record per value and does not expose its field count, so documents are split
with regular expressions instead. The dialect is RFC 4180: comma delimiters, double quotes escaped
by doubling, line breaks allowed in quoted fields, and no backslash escaping.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r]*+'
_UP_TO_OPEN_FIELD = rf'(?:{_CLOSED_FIELD}[,\r])*+"{_INSIDE_QUOTES}'


def split_csv_records(document: Column) -> Column:
    """Split a document into raw records, including the header. Blank lines are skipped."""
    return regexp_extract_all(document, lit(_RECORD), 0)


def first_csv_record(document: Column) -> Column:
    """Return a document's first raw record, or an empty string if it has none."""
    return regexp_extract(document, _RECORD, 0)


def parse_csv_header(document: Column) -> Column:
    """Parse a document's first record into an array of column names."""
    return csv_fields(first_csv_record(document))


def ends_within_quotes(line: Column, starts_within: bool) -> Column:
    """Return whether a line ends inside a quoted field.

    A quote only opens quoting at the start of a field; elsewhere, as in `5" disk`, it is literal.
    """
    if starts_within:
        return line.rlike(
            rf'^{_INSIDE_QUOTES}(?:"[^,\r]*+[,\r]{_UP_TO_OPEN_FIELD})?+\z'
        )
    return line.rlike(rf"^{_UP_TO_OPEN_FIELD}\z")


def csv_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote)


def format_csv_line(*values: Column) -> Column:
    """Format a newline-terminated record with minimal quoting. NULL becomes an empty field."""
    return concat(concat_ws(",", *map(_quote, values)), lit("\n"))


def swap_dialect(text: Column, delimiter: Column, quote: Column) -> Column:
    """Swap a dialect's delimiter with the comma, and its quote character with the double quote.

    Applying this to a document produces standard CSV. Applying it again to a parsed value restores
    the original characters, so one parser can handle a different dialect per row.
    """
    dialect = concat(delimiter, quote)
    standard = lit(',"')
    swapped = call_function(
        "translate", text, concat(dialect, standard), concat(standard, dialect)
    )
    return when(dialect == standard, text).otherwise(swapped)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, f'^"({_INSIDE_QUOTES})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _quote(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
