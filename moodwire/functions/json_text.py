"""Strict JSON parsing and serialization.

Parsing uses Spark's variant type rather than `from_json`, which returns partial results for
truncated documents and cannot distinguish `{}` from input that is not a JSON object.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def read_json(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema, matching keys case-sensitively.

    A malformed document returns NULL. In a well-formed document, only values that do not match
    the schema become NULL, so array positions are preserved.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which this function enables unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_CONF, True)

    # The parser ignores content after the first value, so wrap the text in an array with a
    # sentinel, which is the second element only if the text is exactly one value. Using the
    # text's own hash keeps the input from spoofing the sentinel.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap_value(pair: Column) -> Column:
        is_valid = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(is_valid, try_variant_get(pair, "$[0]", schema))

    return transform(array(wrapped), unwrap_value)[0]


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or NULL for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_object(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object in the given order, including NULL fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
