"""Article version history (SCD Type 2), built from edits observed across polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from moodwire.functions.times import epoch_hour


def article_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots of a URL with the same `title` and `description` into versions.

    Versions are numbered from 1 and are valid from `valid_from` until the next version starts. All
    removed articles share one URL, which skews that key, so changes are detected per hour and then
    merged across hours using one summary row per hour.
    """
    content = struct("title", "description")
    hour_window = Window.partitionBy("url", "hour").orderBy(
        "polled_at", "response_id", "article_no"
    )
    run_starts = (
        snapshots.withColumn("hour", epoch_hour(col("polled_at")))
        .withColumn("is_repeat", content.eqNullSafe(lag(content).over(hour_window)))
        .filter(~col("is_repeat"))
        .withColumn("number", row_number().over(hour_window))
        .withColumn("next_at", lead("polled_at").over(hour_window))
    )
    hourly_summary = run_starts.groupBy("url", "hour").agg(
        count("*").alias("n_starts"),
        min_by(
            struct(content.alias("wording"), "polled_at", "next_at"), "number"
        ).alias("first"),
        max_by(content, "number").alias("last"),
    )

    asc_window, desc_window = (
        Window.partitionBy("url").orderBy(direction("hour"))
        for direction in (asc, desc)
    )
    earlier_hours, later_hours = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    continued = col("continued")
    first_run = col("first")
    first_change_at = when(continued == 1, first_run["next_at"]).otherwise(
        first_run["polled_at"]
    )
    version_offset = coalesce(
        F.sum(col("n_starts") - continued).over(earlier_hours), lit(0)
    )
    is_continuation = first_run["wording"].eqNullSafe(lag("last").over(asc_window))
    hourly_offsets = hourly_summary.withColumn(
        "continued", is_continuation.cast("int")
    ).select(
        "url",
        "hour",
        "continued",
        version_offset.alias("n_earlier"),
        F.min(first_change_at).over(later_hours).alias("later_change"),
    )
    joined = run_starts.join(hourly_offsets.hint("merge"), ["url", "hour"])
    return joined.filter(col("number") > continued).select(
        "url",
        (col("n_earlier") + col("number") - continued).cast("int").alias("version_no"),
        "title",
        "description",
        col("polled_at").alias("valid_from"),
        coalesce("next_at", "later_change").alias("valid_to"),
    )
