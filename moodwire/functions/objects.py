"""Column expressions for object store buckets, keys and URIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from moodwire.schemas import RAW_BUCKETS

SCHEME = "s3://"


def build_object_key(topic: Column, partition: Column, offset: Column) -> Column:
    """Build a message's object key. The extension is `.csv` regardless of payload format."""
    stem = concat_ws("-", topic, partition.cast("string"), offset.cast("string"))
    return concat(stem, lit(".csv"))


def raw_bucket(topic: Column) -> Column:
    """Return the raw bucket for a feed topic, or NULL for any other topic."""
    return coalesce(
        *(when(topic == name, bucket) for name, bucket in RAW_BUCKETS.items())
    )


def object_uri(bucket: Column, object_key: Column) -> Column:
    """Build an S3 URI from a bucket and object key."""
    return concat(lit(SCHEME), bucket, lit("/"), object_key)


def split_object_uri(uri: Column) -> tuple[Column, Column]:
    """Split a URI into `bucket` and `object_key`. The key is NULL if no slash follows the bucket.

    Leading and trailing whitespace is ignored and the scheme is optional.
    """
    parts = split(regexp_replace(uri, rf"(?U)^\s*+(?:{SCHEME})?|\s++\z", ""), "/", 2)
    return get(parts, 0).alias("bucket"), get(parts, 1).alias("object_key")
