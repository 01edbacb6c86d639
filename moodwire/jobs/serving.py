"""Jobs that refresh the serving tables used by dashboards."""

import logging

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.grouping import filter_by_keys
from moodwire.operators.manifests import (
    load_manifest_records,
    explode_manifest_uris,
    manifest_problems,
    parse_manifests,
)
from moodwire.operators.posts import current_posts, merge_states
from moodwire.schemas import ENRICHED_COLUMNS, LABEL_COLUMN, LABEL_HEADER, OBJECT_KEY
from moodwire.session import materialize, run_concurrently
from moodwire.sources.catalog import publish_table
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.csv_files import read_manifest
from moodwire.sources.result_tables import TableVersion, VersionedTable

log = logging.getLogger(__name__)

_CURRENT_POSTS_SCHEMA = """id string, title string, author string, score bigint, num_comments bigint,
    subreddit_id string, first_fetched_at timestamp, last_fetched_at timestamp"""


def refresh_dashboard_table(enriched: DataFrame, table: str, out: str) -> TableVersion:
    """Overwrite the catalog table `[database.]name`, which clients access only by name."""
    database, _, name = table.rpartition(".")
    database = database or enriched.sparkSession.catalog.currentDatabase()
    dashboard_df = enriched.select(*ENRICHED_COLUMNS).withColumnRenamed(
        LABEL_COLUMN, LABEL_HEADER
    )
    table_version = publish_table(dashboard_df, database, name, out)
    log.info(
        "refresh %s loaded %d rows into %s",
        table_version.refresh_id,
        table_version.n_rows,
        table,
    )
    return table_version


def refresh_datasets(
    manifests: DataFrame, files: DataFrame, out: str
) -> VersionedTable:
    """Reload the `datasets` table from the files currently in the manifests, and return it.

    Malformed manifests and missing files go to the `manifest_problems` table. The object store is
    scanned once, and files not listed in any manifest are filtered out at scan time.
    """
    spark = manifests.sparkSession
    parsed = parse_manifests(manifests)
    object_keys = explode_manifest_uris(parsed).select(*OBJECT_KEY)
    files = materialize(filter_by_keys(files, object_keys, "addresses"), "files")
    serving_table = VersionedTable(spark, f"{out}/datasets")
    errors_table = VersionedTable(spark, f"{out}/manifest_problems")
    serving_version, errors_version = run_concurrently(
        spark,
        lambda: serving_table.full_refresh(load_manifest_records(parsed, files)),
        lambda: errors_table.full_refresh(manifest_problems(parsed, files)),
    )
    log.info(
        "refresh %s loaded %d rows; %d problems are in %s",
        serving_version.refresh_id,
        serving_version.n_rows,
        errors_version.n_rows,
        errors_table.path,
    )
    return serving_table


def refresh_from_manifest(
    spark: SparkSession, manifest_path: str, out: str
) -> VersionedTable:
    """Reload the `dataset` table from the files listed in one manifest, and return it."""
    serving_table = VersionedTable(spark, f"{out}/dataset")
    table_version = serving_table.full_refresh(
        read_manifest(spark, manifest_path, ENRICHED_COLUMNS)
    )
    log.info(
        "refresh %s loaded %d rows", table_version.refresh_id, table_version.n_rows
    )
    return serving_table


def upsert_posts(fetches: DataFrame, out: str) -> ChangeTable:
    """Upsert a batch of fetches into the `current_posts` table and return it.

    New posts are inserted and existing ones updated, writing only the batch. This is idempotent
    for readers: loading the same batch twice does not change query results.
    """
    table = ChangeTable(
        fetches.sparkSession,
        f"{out}/current_posts",
        _CURRENT_POSTS_SCHEMA,
        merge_states,
    )
    if table_version := table.add(current_posts(fetches)):
        log.info("wrote the state of %d posts to %s", table_version.n_rows, table.path)
    return table
