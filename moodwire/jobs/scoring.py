"""Jobs that label the combined table or serve scoring requests."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, sha2, unhex, when

from moodwire.functions.text import has_text
from moodwire.models import Scorer
from moodwire.operators import requests as service
from moodwire.operators.grouping import filter_by_keys
from moodwire.operators.predictions import (
    CSV_CONTENT_TYPE,
    OK,
    join_predictions,
    check_latest_replies,
    decode_probabilities,
    encode_predictions,
)
from moodwire.operators.scoring import enrich_sentiment, label_texts
from moodwire.schemas import (
    COMBINED_FILE,
    ENRICHED_COLUMNS,
    ENRICHED_FILE,
    LABEL_COLUMN,
    LABEL_HEADER,
    TEXT_COLUMN,
)
from moodwire.session import materialize, run_concurrently
from moodwire.sources.csv_exports import Layout, export_csv
from moodwire.sources.result_tables import AppendTable, VersionedTable

log = logging.getLogger(__name__)


def should_trigger_scoring(event_key: str) -> bool:
    """Return whether `event_key` is the combined file. Any other key is logged as skipped."""
    if event_key != COMBINED_FILE:
        log.info("skipping %s, which is not the combined file", event_key)
    return event_key == COMBINED_FILE


def score_and_publish(
    combined: DataFrame,
    model: Scorer,
    out: str,
    event_key: str = COMBINED_FILE,
    layout: Layout = Layout.FILE,
) -> DataFrame | None:
    """Label all rows, overwrite the `enriched` table and its CSV export, and return the table.

    `event_key` is the key of the object that triggered the job. Unless it is the combined file,
    the job is a no-op and returns None. Nothing is published unless the output row count matches
    the input. An `item_id` column is kept in the table but not exported.
    """
    if not should_trigger_scoring(event_key):
        return None
    labelled = enrich_sentiment(combined, model)
    table = VersionedTable(combined.sparkSession, f"{out}/enriched")
    table_version = table.full_refresh(labelled, expected_rows=combined.count())
    enriched = table.read()
    _export_enriched(enriched.drop("item_id"), out, layout)
    log.info("published %d labelled rows to %s", table_version.n_rows, out)
    return enriched


def publish_reply_labels(
    items: DataFrame, replies: DataFrame, out: str, layout: Layout = Layout.FOLDER
) -> DataFrame:
    """Publish the files whose latest reply has one label per row, and return their rows.

    All other files are recorded in the `rejected_files` table with a rejection reason.
    """
    spark = items.sparkSession
    checked_replies = materialize(
        check_latest_replies(items, replies), "checked-replies"
    )
    labelled = join_predictions(items, checked_replies).select(
        "item_id", "file_id", *ENRICHED_COLUMNS
    )

    enriched_table = VersionedTable(spark, f"{out}/enriched")
    rejected_table = VersionedTable(spark, f"{out}/rejected_files")
    enriched_version, rejected_version = run_concurrently(
        spark,
        lambda: enriched_table.full_refresh(labelled),
        lambda: rejected_table.full_refresh(
            checked_replies.filter(col("status") != OK).drop("labels")
        ),
    )
    enriched = enriched_table.read()
    _export_enriched(enriched.select(*ENRICHED_COLUMNS), out, layout)
    log.info(
        "published %d rows; %d rejected files are in %s",
        enriched_version.n_rows,
        rejected_version.n_rows,
        rejected_table.path,
    )
    return enriched


def store_probability_documents(predictions: DataFrame, out: str) -> DataFrame:
    """Store each file's probabilities as a CSV document, and return the records read back."""
    documents_table = VersionedTable(
        predictions.sparkSession, f"{out}/probability_documents"
    )
    documents_table.full_refresh(
        encode_predictions(predictions, CSV_CONTENT_TYPE, ["file_id"], "row_no")
    )
    records = decode_probabilities(documents_table.read().drop("n_items"))
    return records.withColumn("record_no", col("record_no").cast("bigint"))


def serve_requests(
    requests: DataFrame, files: DataFrame, model: Scorer, out: str
) -> DataFrame:
    """Write one response per valid request to `answers` and return the per-row `results` table.

    An invalid request produces a status row and does not fail the batch. A file referenced by
    several requests is read and scored once. Unreferenced files are filtered out at scan time.
    """
    spark = requests.sparkSession
    object_keys = service.extract_referenced_objects(requests)
    files = materialize(filter_by_keys(files, object_keys, "addresses"), "files")
    validated = materialize(service.validate_requests(requests, files), "requests")
    scores = service.score_documents(
        service.extract_request_texts(validated, requests, files), model
    )
    results_table = VersionedTable(spark, f"{out}/results")
    results_table.full_refresh(service.build_request_results(validated, scores))
    results = results_table.read()
    responses_table = VersionedTable(spark, f"{out}/answers")
    n_responses = responses_table.full_refresh(
        service.build_responses(validated, results)
    ).n_rows
    log.info("wrote %d answers to %s", n_responses, responses_table.path)
    return results.drop("wants_csv")


class ScoreStore:
    """Persistent label cache for incremental scoring, so an update scores only new texts.

    Texts are joined on their SHA-256 digest, so an update never reads the stored texts. The table
    is append-only: a cached text found in a file with a lower id gets another row with the same
    label, and reads keep the minimum file id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"digest binary, {TEXT_COLUMN} string, {LABEL_COLUMN} string, file_id bigint"
        self._table = AppendTable(spark, path, schema, keys=["digest", "file_id"])

    def read(self) -> DataFrame:
        """Return one row per text, with its label and minimum file id."""
        return (
            self._table.read()
            .groupBy(TEXT_COLUMN, LABEL_COLUMN)
            .agg(F.min("file_id").alias("first_file_id"))
        )

    def update(self, items: DataFrame, model: Scorer) -> int:
        """Merge the items' texts into the store and return the number of newly scored texts."""
        incoming = (
            items.filter(has_text(col(TEXT_COLUMN)))
            .groupBy(unhex(sha2(TEXT_COLUMN, 256)).alias("digest"))
            .agg(
                first(TEXT_COLUMN).alias(TEXT_COLUMN), F.min("file_id").alias("file_id")
            )
        )
        existing = (
            self._table.read()
            .groupBy("digest")
            .agg(
                first(LABEL_COLUMN).alias("known_label"),
                F.min("file_id").alias("known_file_id"),
            )
        )
        is_new = col("known_file_id").isNull()
        changes = (
            incoming.join(existing, "digest", "left")
            .filter(is_new | (col("file_id") < col("known_file_id")))
            .withColumn("unscored", when(is_new, col(TEXT_COLUMN)))
        )
        observation = Observation()
        self._table.append(
            label_texts(changes, "unscored", model)
            .observe(observation, count("unscored").alias("n_scored"))
            .withColumn(LABEL_COLUMN, coalesce("known_label", LABEL_COLUMN))
        )
        log.info("scored %(n_scored)d new texts", observation.get)
        return observation.get["n_scored"]


def _export_enriched(enriched: DataFrame, out: str, layout: Layout) -> None:
    export_csv(
        enriched.withColumnRenamed(LABEL_COLUMN, LABEL_HEADER),
        f"{out}/{ENRICHED_FILE}",
        layout,
    )
