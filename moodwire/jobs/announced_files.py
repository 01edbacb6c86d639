"""Incremental scoring of combined files, driven by object store notifications."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit, sha2, size, when

from moodwire.functions.csv_text import csv_fields, parse_csv_header, split_csv_records
from moodwire.models import Scorer
from moodwire.operators.arrivals import extract_arrivals
from moodwire.operators.documents import explode_csv_payload
from moodwire.operators.grouping import get_latest_rows, filter_by_keys
from moodwire.operators.predictions import OK
from moodwire.operators.scoring import enrich_sentiment
from moodwire.schemas import (
    COMBINED_COLUMNS,
    COMBINED_FILE,
    LABEL_COLUMN,
    LABEL_HEADER,
    OBJECT_KEY,
    TEXT_COLUMN,
)
from moodwire.session import materialize
from moodwire.sources.change_tables import ChangeTable

log = logging.getLogger(__name__)

_FILES_SCHEMA = """bucket string, object_key string, digest string, run string, version bigint,
    status string"""
_ROWS_SCHEMA = f"""bucket string, object_key string, record_no int, url string, {TEXT_COLUMN} string,
    {LABEL_HEADER} string, published_date string, run string"""


class IncrementalFileScorer:
    """Maintains enriched rows for incoming files, using content hashes to skip unchanged files.

    Each run writes to its own partition and commits by recording its run ID in the `files` table
    as the last step, so readers never see output from an interrupted run. That table also records
    rejected files, with the status `missing_column` or `mismatch`.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        self._spark = spark
        self._rows = f"{out}/enriched_files"
        self.files = ChangeTable(
            spark,
            f"{out}/scored_files",
            _FILES_SCHEMA,
            lambda df: get_latest_rows(df, OBJECT_KEY, "version"),
        )

    def enriched(self) -> DataFrame:
        """Return the published rows, keyed by `bucket`, `object_key` and `record_no`."""
        stored_rows = self._spark.read.schema(_ROWS_SCHEMA).parquet(
            *[self._rows] * bool(self.files.version())
        )
        published_files = self.files.read().filter(col("status") == OK)
        return stored_rows.join(
            published_files, [*OBJECT_KEY, "run"], "left_semi"
        ).drop("run")

    def run(self, notifications: DataFrame, files: DataFrame, model: Scorer) -> int:
        """Score the combined files in the notifications. Other object keys are skipped."""
        return self.score(extract_arrivals(notifications, COMBINED_FILE), files, model)

    def score(self, object_keys: DataFrame, files: DataFrame, model: Scorer) -> int:
        """Score the new or changed files in `object_keys` and return their count."""
        join_keys = list(OBJECT_KEY)
        run_id = f"r{uuid.uuid4().hex}"
        requested = filter_by_keys(files, object_keys.select(join_keys), "addresses")
        with_digest = requested.withColumn("digest", sha2("body", 256))
        pending = materialize(
            with_digest.join(self.files.read(), [*join_keys, "digest"], "left_anti"),
            "files",
        )
        if not (n_pending := pending.count()):
            return 0

        with_header = pending.withColumn("names", parse_csv_header(col("body")))
        has_text_column = array_contains("names", TEXT_COLUMN)
        documents = with_header.filter(has_text_column).select(*join_keys, "body")
        records = explode_csv_payload(documents, "body", COMBINED_COLUMNS).hint(
            "rebalance"
        )
        scored = enrich_sentiment(records, model).withColumnRenamed(
            LABEL_COLUMN, LABEL_HEADER
        )
        scored.write.parquet(run_path := f"{self._rows}/run={run_id}")

        written_counts = (
            self._spark.read.schema(scored.schema)
            .parquet(run_path)
            .groupBy(join_keys)
            .count()
        )
        valid_records = F.filter(
            split_csv_records(col("body")),
            lambda r: size(csv_fields(r)) == size("names"),
        )
        status = (
            when(~col("has_text"), "missing_column")
            .when(col("n_usable") != coalesce("count", lit(0)), "mismatch")
            .otherwise(OK)
        )
        file_stats = with_header.withColumns(
            {"has_text": has_text_column, "n_usable": size(valid_records) - 1}
        )
        version = lit(self.files.version()).cast("bigint")
        audit_cols = {"run": lit(run_id), "version": version, "status": status}
        self.files.add(
            file_stats.join(written_counts, join_keys, "left").withColumns(audit_cols)
        )
        log.info(
            "scored %d files; their statuses are in %s", n_pending, self.files.path
        )
        return n_pending
