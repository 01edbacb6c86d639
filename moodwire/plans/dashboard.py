"""Dashboard dataset and chart queries. The charts use the hosted model's labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from moodwire.jobs.serving import refresh_datasets, refresh_dashboard_table
from moodwire.jobs.themes import N_THEMES, discover_themes
from moodwire.operators import manifests, reports, trends
from moodwire.operators.scoring import enrich_sentiment
from moodwire.operators.words import find_distinctive_words
from moodwire.plans.inputs import read_hosted_items, read_labelled_items, load_scorer
from moodwire.schemas import DATE_COLUMN, LABEL_COLUMN, LABEL_HEADER, OBJECT_KEY
from moodwire.session import materialize, create_scratch_folder
from moodwire.sources.tables import read_table


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall item count and share for each label."""
    return reports.compute_sentiment_distribution(read_hosted_items(spark, data_dir))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and shares by publication date and label."""
    return reports.summarize_sentiment_by_day(read_hosted_items(spark, data_dir))


def sentiment_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts and net sentiment for each URL host."""
    return reports.summarize_sentiment_by_host(read_labelled_items(spark, data_dir))


def sentiment_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up label counts by day, month and year, with a grand total."""
    return reports.build_calendar_rollup(read_labelled_items(spark, data_dir))


def sentiment_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, seven-day rolling and cumulative net sentiment."""
    return trends.rolling_trend(
        reports.filter_valid_dates(read_labelled_items(spark, data_dir))
    )


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Negative share and flag spikes relative to the preceding 14 days."""
    return trends.negative_spikes(
        reports.filter_valid_dates(read_labelled_items(spark, data_dir))
    )


def most_polar_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each month's top `n` Negative and top `n` Positive items by confidence."""
    return reports.get_most_polar_items(read_labelled_items(spark, data_dir), n)


def top_words_by_sentiment(
    spark: SparkSession, data_dir: str, n: int = 25
) -> DataFrame:
    """Return the `n` most distinctive words for each label."""
    return find_distinctive_words(read_labelled_items(spark, data_dir), n)


def discover_discussion_themes(
    spark: SparkSession, data_dir: str, n_themes: int = N_THEMES
) -> DataFrame:
    """Learn discussion themes and return each item's theme with its keywords."""
    return discover_themes(
        read_hosted_items(spark, data_dir),
        create_scratch_folder(spark, "themes"),
        n_themes,
    )


def repeat_bias_in_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate articles and posts bias the label shares."""
    return reports.measure_duplicate_bias(read_labelled_items(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct URL count by month and label."""
    return reports.estimate_distinct_urls(read_labelled_items(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of model confidence for each label."""
    return reports.estimate_confidence_quantiles(read_labelled_items(spark, data_dir))


def resolve_manifest_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manifest URI into a bucket and key, and check whether the file exists."""
    parsed_manifests = manifests.parse_manifests(
        read_table(spark, data_dir, "dataset_manifests")
    )
    files = read_table(spark, data_dir, "stored_files")
    return manifests.resolve_files(
        manifests.explode_manifest_uris(parsed_manifests), files
    ).select("manifest_id", "location_no", "uri_no", *OBJECT_KEY, "found", "size_bytes")


def refresh_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the serving table with the files listed in the manifests and read it back."""
    serving_table = refresh_datasets(
        read_table(spark, data_dir, "dataset_manifests"),
        read_table(spark, data_dir, "stored_files"),
        create_scratch_folder(spark, "refresh"),
    )
    return serving_table.read()


def serve_dashboard_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "dashboard.sentiments",
    model: str | None = None,
) -> DataFrame:
    """Refresh a catalog table with hosted labels, then local ones; return counts per refresh."""
    output_dir = create_scratch_folder(spark, "dashboard")

    def refresh_and_count(refresh_no: int, enriched: DataFrame) -> DataFrame:
        refresh_dashboard_table(enriched, table, output_dir)
        group_keys = (
            lit(refresh_no).alias("refresh_no"),
            DATE_COLUMN,
            col(LABEL_HEADER).alias(LABEL_COLUMN),
        )
        counts = (
            spark.table(table).groupBy(*group_keys).agg(count("*").alias("n_items"))
        )
        return materialize(counts, "served-counts")

    relabelled = enrich_sentiment(
        read_table(spark, data_dir, "feed_items"), load_scorer(spark, data_dir, model)
    )
    return refresh_and_count(1, read_hosted_items(spark, data_dir)).union(
        refresh_and_count(2, relabelled)
    )
