"""Process scoring requests, each with an inline CSV document or its URI and a response format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from moodwire.functions.csv_text import csv_fields, parse_csv_header, split_csv_records
from moodwire.functions.objects import object_uri, split_object_uri
from moodwire.models import Scorer
from moodwire.operators.documents import field
from moodwire.operators.grouping import salted_join
from moodwire.operators.predictions import (
    CSV_CONTENT_TYPE,
    JSON_CONTENT_TYPE,
    OK,
    encode_documents,
)
from moodwire.operators.scoring import (
    LABEL_PROBABILITY_COLUMNS,
    score_texts,
    with_sentiment,
)
from moodwire.schemas import LABEL_COLUMN, OBJECT_KEY, TEXT_COLUMN

URI_CONTENT_TYPE = "text/plain"


def extract_referenced_objects(requests: DataFrame) -> DataFrame:
    """Return the `bucket` and `object_key` of every file referenced by a request."""
    return requests.filter(col("content_type") == URI_CONTENT_TYPE).select(
        *split_object_uri(col("body"))
    )


def validate_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Validate each request and return its `status`, `wants_csv` flag and `document` key.

    Requests that reference the same stored file share a `document` key.
    """
    is_inline, is_uri = (
        col("content_type").eqNullSafe(mime_type)
        for mime_type in (CSV_CONTENT_TYPE, URI_CONTENT_TYPE)
    )
    parsed_requests = requests.select(
        "request_id",
        "content_type",
        "accept_type",
        when(is_inline, _has_text_column()).alias("inline_usable"),
        coalesce(
            when(is_uri, object_uri(*split_object_uri(col("body")))),
            _inline_document_name(),
        ).alias("document"),
    )
    stored = _stored_documents(files).select(
        "document", _has_text_column().alias("stored_usable")
    )
    has_text_column = coalesce("inline_usable", "stored_usable")
    status = (
        when(~is_inline & ~is_uri, "bad_content_type")
        .when(has_text_column.isNull(), "missing_object")
        .when(~has_text_column, "missing_column")
        .when(
            ~col("accept_type").isin(CSV_CONTENT_TYPE, JSON_CONTENT_TYPE), "bad_accept"
        )
        .otherwise(OK)
    )
    return salted_join(
        parsed_requests, stored, ["document"], "request_id", "left"
    ).select(
        "request_id",
        "document",
        col("accept_type").eqNullSafe(CSV_CONTENT_TYPE).alias("wants_csv"),
        status.alias("status"),
    )


def extract_request_texts(
    validated: DataFrame, requests: DataFrame, files: DataFrame
) -> DataFrame:
    """Extract texts, indexed by `row_no`, from each distinct document with a valid request."""
    inline = requests.filter(col("content_type") == CSV_CONTENT_TYPE).select(
        _inline_document_name().alias("document"), "body"
    )
    requested_keys = validated.filter(col("status") == OK).select("document").distinct()
    documents = inline.unionByName(_stored_documents(files)).join(
        requested_keys, "document", "left_semi"
    )
    valid_records = F.filter(
        transform(split_csv_records(col("body")), csv_fields),
        lambda fields, line_no: (line_no > 0) & (size(fields) == size("header")),
    )
    records = documents.withColumn("header", parse_csv_header(col("body"))).select(
        "document", "header", posexplode(valid_records).alias("row_no", "fields")
    )
    return records.select(
        "document", col("row_no").cast("bigint"), field(TEXT_COLUMN).alias(TEXT_COLUMN)
    )


def score_documents(texts: DataFrame, model: Scorer) -> DataFrame:
    """Predict each row's label and three probabilities, rebalancing large documents across tasks."""
    scored = with_sentiment(score_texts(texts.hint("rebalance"), TEXT_COLUMN, model))
    return scored.select("document", "row_no", LABEL_COLUMN, *LABEL_PROBABILITY_COLUMNS)


def build_request_results(validated: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each valid request's records in the requested format, plus one row per failed request."""
    is_valid = col("status") == OK
    wants_csv = col("wants_csv")
    succeeded = salted_join(
        validated.filter(is_valid), scores, ["document"], "request_id"
    ).select(
        "request_id",
        "row_no",
        "status",
        when(~wants_csv, col(LABEL_COLUMN)).alias(LABEL_COLUMN),
        *(when(wants_csv, col(name)).alias(name) for name in LABEL_PROBABILITY_COLUMNS),
        "wants_csv",
    )
    failed = validated.filter(~is_valid).select(
        "request_id", lit(0).alias("row_no"), "status"
    )
    return succeeded.unionByName(failed, allowMissingColumns=True)


def build_responses(validated: DataFrame, results: DataFrame) -> DataFrame:
    """Build the response `body` and `content_type` for each valid request, even with no records."""
    rows = results.unionByName(validated, allowMissingColumns=True).filter(
        col("status") == OK
    )
    responses = encode_documents(
        rows, col("wants_csv"), ["request_id", "wants_csv"], "row_no"
    )
    content_type = when(col("wants_csv"), CSV_CONTENT_TYPE).otherwise(JSON_CONTENT_TYPE)
    return responses.select(
        "request_id", content_type.alias("content_type"), "n_items", "body"
    )


def _stored_documents(files: DataFrame) -> DataFrame:
    return files.select(object_uri(*map(col, OBJECT_KEY)).alias("document"), "body")


def _inline_document_name() -> Column:
    return col("request_id").cast("string")


def _has_text_column() -> Column:
    return array_contains(parse_csv_header(col("body")), TEXT_COLUMN).eqNullSafe(True)
