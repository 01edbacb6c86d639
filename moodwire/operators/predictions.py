"""Encode predictions as documents and join external model predictions to items by position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    forall,
    lit,
    posexplode,
    size,
    substr,
    transform,
    when,
)

from moodwire.functions.json_text import json_string, read_json
from moodwire.functions.numbers import floor_divide
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.documents import explode_csv_payload
from moodwire.operators.grouping import (
    concat_ordered_by_key,
    get_latest_rows,
    with_running_aggregates,
    salted_join,
)
from moodwire.operators.scoring import LABEL_PROBABILITY_COLUMNS
from moodwire.schemas import LABEL_COLUMN, LABELS

CSV_CONTENT_TYPE = "text/csv"
JSON_CONTENT_TYPE = "application/json"
OK = "ok"

# Number of rows per file that a single task sorts at a time.
BLOCK_ROWS = 16_384


def encode_predictions(
    predictions: DataFrame, content_type: str | None, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Serialize predictions into one `body` per key, sorted by `order_by`, with an `n_items` count.

    `text/csv` produces a header and three probabilities per row; `application/json` or None
    produces a label array. Rows without a prediction get an empty entry to preserve positions.
    """
    if content_type not in (CSV_CONTENT_TYPE, JSON_CONTENT_TYPE, None):
        raise ValueError(f"unsupported content type: {content_type}")
    return encode_documents(
        predictions, lit(content_type == CSV_CONTENT_TYPE), keys, order_by
    )


def encode_documents(
    predictions: DataFrame, as_csv: Column, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Like `encode_predictions`, but select each format with `as_csv`, a predicate on the keys.

    Entries are sorted and concatenated per block, so the final task for a large document only
    concatenates a few strings. A row with NULL in `order_by` creates a document but adds no entry.
    """
    probabilities = (
        coalesce(col(name).cast("string"), lit(""))
        for name in LABEL_PROBABILITY_COLUMNS
    )
    csv_entry = concat(concat_ws(",", *probabilities), lit("\n"))
    json_entry = coalesce(concat(lit(', "'), LABEL_COLUMN, lit('"')), lit(", null"))
    entry = (
        when(col(order_by).isNull(), "").when(as_csv, csv_entry).otherwise(json_entry)
    )

    with_block = predictions.withColumn(
        "block", floor_divide(col(order_by), BLOCK_ROWS)
    )
    blocks = concat_ordered_by_key(
        with_block,
        [*keys, "block"],
        [order_by],
        entry,
        also=[count(order_by).alias("n_items")],
    )
    documents = concat_ordered_by_key(
        blocks, keys, ["block"], col("joined"), also=[F.sum("n_items").alias("n_items")]
    )
    csv_body = concat(lit(",".join(LABELS) + "\n"), "joined")
    json_body = concat(lit("["), substr("joined", lit(len(", ") + 1)), lit("]"))
    return documents.select(
        *keys, "n_items", when(as_csv, csv_body).otherwise(json_body).alias("body")
    )


def decode_probabilities(documents: DataFrame) -> DataFrame:
    """Parse the CSV predictions in `body` into `record_no` and the three probabilities."""
    records = explode_csv_payload(documents, "body", LABELS)
    return records.select(
        *(name for name in records.columns if name not in LABELS),
        *(col(label).cast("double").alias(label.lower()) for label in LABELS),
    )


def with_position(items: DataFrame) -> DataFrame:
    """Add each item's 0-based `position` in its file, ordered by `row_no`, which may have gaps."""
    block = floor_divide(col("row_no"), BLOCK_ROWS)
    numbered = with_running_aggregates(
        items, ["file_id"], block, ["row_no", "item_id"], position=(F.sum, lit(1))
    )
    return numbered.withColumn("position", col("position") - 1)


def check_cardinality(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Check that each reply has exactly one label per row, and report files without a reply."""
    joined = salted_join(
        replies, _count_rows_per_file(items), ["file_id"], "reply_id", "full"
    )
    parsed = _parse_replies(joined).fillna({"n_rows": 0})
    return parsed.select("file_id", "reply_id", "n_rows", "n_labels", _reply_status())


def check_latest_replies(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Check the cardinality of only the latest reply per file, and include its `labels`."""
    latest = _parse_replies(
        get_latest_rows(replies, ["file_id"], "replied_at", "reply_id")
    )
    joined = _count_rows_per_file(items).join(latest.hint("merge"), "file_id", "left")
    return joined.select(
        "file_id", "reply_id", "n_rows", "n_labels", _reply_status(), "labels"
    )


def join_predictions(items: DataFrame, checked_replies: DataFrame) -> DataFrame:
    """Join labels to items by position for the files that passed `check_latest_replies`."""
    labels = checked_replies.filter(col("status") == OK).select(
        "file_id", posexplode("labels").alias("position", LABEL_COLUMN)
    )
    # Force a sort-merge join: label arrays compress so well that Spark would try to broadcast them.
    joined = with_position(items).join(labels.hint("merge"), ["file_id", "position"])
    return joined.drop("position")


def _parse_replies(replies: DataFrame) -> DataFrame:
    """Replace `body` with `labels` and `n_labels`, which is only set for a JSON string array."""
    entries = transform(read_json(col("body"), "array<variant>"), json_string)
    all_strings = forall("labels", lambda label: label.isNotNull())
    parsed = with_column_no_pushdown(replies, "labels", entries).drop("body")
    return parsed.withColumn(
        "n_labels", when(all_strings, size("labels").cast("bigint"))
    )


def _count_rows_per_file(items: DataFrame) -> DataFrame:
    return items.groupBy("file_id").agg(count("*").alias("n_rows"))


def _reply_status() -> Column:
    return (
        when(col("reply_id").isNull(), "no_reply")
        .when(col("n_rows") == 0, "unknown_file")
        .when(col("n_labels").isNull(), "bad_reply")
        .when(col("n_labels") != col("n_rows"), "mismatch")
        .otherwise(OK)
        .alias("status")
    )
