"""Jobs that clean and combine the news and forum feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.cleaning import clean_news, clean_posts, combine_feeds
from moodwire.schemas import (
    CLEAN_FORUM_FILE,
    CLEAN_NEWS_FILE,
    COMBINED_COLUMNS,
    COMBINED_FILE,
    FORUM_TOPIC,
    NEWS_TOPIC,
)
from moodwire.sources.catalog import read_catalog_table
from moodwire.sources.csv_exports import Layout, export_csv, expand_export_paths
from moodwire.sources.csv_files import read_csv_tree

log = logging.getLogger(__name__)

_CLEANERS = {
    NEWS_TOPIC: (clean_news, CLEAN_NEWS_FILE),
    FORUM_TOPIC: (clean_posts, CLEAN_FORUM_FILE),
}


def clean_feed(
    spark: SparkSession,
    topic: str,
    database: str,
    out: str,
    layout: Layout = Layout.FILE,
) -> str:
    """Map the raw table `database.topic` to the common schema and overwrite its CSV export.

    Return the export path.
    """
    clean_fn, file_name = _CLEANERS[topic]
    path = export_csv(
        clean_fn(read_catalog_table(spark, database, topic)),
        f"{out}/{file_name}",
        layout,
    )
    log.info("wrote %s", path)
    return path


def combine_folder(
    spark: SparkSession, source: str, out: str, layout: Layout = Layout.FILE
) -> str | None:
    """Recursively read the cleaned CSV files under `source` and pass them to `combine_cleaned`."""
    cleaned = read_csv_tree(spark, expand_export_paths(spark, source), COMBINED_COLUMNS)
    return combine_cleaned(cleaned, out, layout)


def combine_cleaned(
    cleaned: DataFrame, out: str, layout: Layout = Layout.FILE
) -> str | None:
    """Truncate timestamps to dates, overwrite the combined export and return its path.

    If there are no rows, leave the previous export unchanged and return None.
    """
    target_path = f"{out}/{COMBINED_FILE}"
    if path := export_csv(
        combine_feeds(cleaned), target_path, layout, skip_if_empty=True
    ):
        log.info("wrote %s", path)
    else:
        log.info("there are no rows to combine; %s stays as it is", target_path)
    return path
