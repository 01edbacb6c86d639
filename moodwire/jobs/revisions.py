"""Version history of edited articles, with the sentiment of each version."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodwire.functions.text import has_text
from moodwire.models import Scorer
from moodwire.operators.grouping import get_latest_rows, filter_by_keys
from moodwire.operators.news import extract_articles
from moodwire.operators.revisions import article_versions
from moodwire.operators.scoring import label_texts
from moodwire.session import materialize
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.result_tables import AppendTable

log = logging.getLogger(__name__)

_OBSERVATIONS_SCHEMA = """response_id bigint, article_no int, polled_at timestamp, url string, title string,
    description string"""
_VERSIONS_SCHEMA = """url string, version_no int, title string, description string, valid_from timestamp,
    valid_to timestamp, sentiments string, load_no bigint"""


class ArticleHistory:
    """Maintains the SCD Type 2 table `versions`.

    Every observation is retained, since a late-arriving one may split an existing version.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        key_columns = ["response_id", "article_no"]
        self._sightings = AppendTable(
            spark, f"{out}/sightings", _OBSERVATIONS_SCHEMA, key_columns, "polled_at"
        )
        self.versions = ChangeTable(
            spark,
            f"{out}/article_versions",
            _VERSIONS_SCHEMA,
            lambda changes: get_latest_rows(changes, ["url", "version_no"], "load_no"),
            lambda df: df.drop("load_no"),
        )

    def merge(self, responses: DataFrame, model: Scorer) -> None:
        """Rebuild the history of the URLs in `responses` and upsert new or changed versions.

        A new observation never reduces a URL's version count, so no deletes are needed.
        """
        batch = materialize(
            extract_articles(responses).filter(has_text(col("url"))), "articles"
        )
        self._sightings.add(batch)
        urls = batch.select("url")
        versions = article_versions(
            filter_by_keys(self._sightings.read(), urls, "links")
        )
        if load_no := self.versions.version():
            existing = self.versions.read(keys=urls)
            versions = versions.subtract(existing.select(versions.columns))
        labelled = label_texts(versions, "description", model)
        changes = labelled.withColumn("load_no", lit(load_no).cast("bigint"))
        if table_version := self.versions.add(changes):
            log.info(
                "wrote %d versions to %s", table_version.n_rows, self.versions.path
            )
