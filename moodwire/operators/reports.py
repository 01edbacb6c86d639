"""Dashboard aggregates over labelled items.

The input has the enriched table's columns, and `confidence` where a report needs it. Unless a
function says otherwise it expects only rows that have a label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from moodwire.functions.numbers import total
from moodwire.functions.text import url_host
from moodwire.functions.times import parse_date
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.grouping import share_of_group_total, top_k
from moodwire.schemas import (
    COMBINED_COLUMNS,
    DATE_COLUMN,
    LABEL_COLUMN,
    LABELS,
    NEUTRAL,
    TEXT_COLUMN,
)

LABEL_COUNT_COLUMNS = ("n_negative", "n_neutral", "n_positive")
ALL = "all"

# Each level of the calendar with the length of its prefix of `yyyy/MM/dd`.
GRAINS = {"day": 10, "month": 7, "year": 4}

# 2**14 registers give a distinct count a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank of an approximate quantile is off by at most the reciprocal of this.
_QUANTILE_ACCURACY = 1_000


def label_count_aggregates() -> list[Column]:
    """Aggregates that count a group's rows by label."""
    return [
        count_if(col(LABEL_COLUMN) == label).alias(f"n_{label.lower()}")
        for label in LABELS
    ]


def filter_valid_dates(items: DataFrame) -> DataFrame:
    """The items with a real publication date, with its `day` and its `month` as `yyyy/MM`."""
    day = parse_date(col(DATE_COLUMN))
    return items.filter(day.isNotNull()).withColumns(
        {"day": day, "month": col(DATE_COLUMN).substr(1, GRAINS["month"])}
    )


def compute_sentiment_distribution(items: DataFrame) -> DataFrame:
    """Rows per label and their share of the labelled rows. Unlabelled rows are counted apart."""
    counts = items.groupBy(LABEL_COLUMN).agg(count("*").alias("n_items"))
    return counts.withColumn(
        "share",
        share_of_group_total(when(col(LABEL_COLUMN).isNotNull(), col("n_items"))),
    )


def daily_counts(items: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rows per day and label, where no real date and no label are groups of their own."""
    real_date = when(parse_date(col(DATE_COLUMN)).isNotNull(), col(DATE_COLUMN))
    return items.groupBy(*per, real_date.alias(DATE_COLUMN), LABEL_COLUMN).agg(
        count("*").alias("n_items")
    )


def summarize_sentiment_by_day(items: DataFrame) -> DataFrame:
    """The daily counts, unlabelled rows included, with each one's share of its day."""
    return daily_counts(items).withColumn(
        "day_share", share_of_group_total("n_items", per=[DATE_COLUMN])
    )


def summarize_sentiment_by_host(items: DataFrame) -> DataFrame:
    """Label counts and net sentiment per web host; links without a host form one group."""
    counts = items.groupBy(url_host(col("url")).alias("host")).agg(
        *label_count_aggregates()
    )
    net = (col("n_positive") - col("n_negative")) / total(map(col, LABEL_COUNT_COLUMNS))
    return counts.withColumn("net_sentiment", net)


def build_calendar_rollup(items: DataFrame) -> DataFrame:
    """Label counts and different links per day, month and year and in total."""
    # Repeats of a link within a day are summed before the rows are copied to the four levels.
    links = (
        filter_valid_dates(items)
        .groupBy(DATE_COLUMN, "url")
        .agg(*label_count_aggregates())
    )
    levels = {
        grain: col(DATE_COLUMN).substr(1, length) for grain, length in GRAINS.items()
    }
    pairs = (part for grain, period in levels.items() for part in (lit(grain), period))
    periods = explode(create_map(*pairs, lit(ALL), lit(ALL))).alias("grain", "period")
    return (
        links.select("url", *LABEL_COUNT_COLUMNS, periods)
        .groupBy("grain", "period")
        .agg(
            *(F.sum(name).alias(name) for name in LABEL_COUNT_COLUMNS),
            count_distinct("url").alias("n_urls"),
        )
    )


def get_most_polar_items(items: DataFrame, n: int = 10) -> DataFrame:
    """Each month's `n` most clearly Negative and `n` most clearly Positive items."""
    # Rounding keeps the order independent of the last bits of the exponential function.
    order = [F.round("confidence", 9).desc(), "item_id"]
    polar = with_column_no_pushdown(
        filter_valid_dates(items), LABEL_COLUMN, col(LABEL_COLUMN)
    ).filter(col(LABEL_COLUMN) != NEUTRAL)
    ranked = top_k(polar, n, order, per=["month", LABEL_COLUMN])
    return ranked.select(
        "month", LABEL_COLUMN, "place", "item_id", "confidence", "url", TEXT_COLUMN
    )


def measure_duplicate_bias(items: DataFrame) -> DataFrame:
    """Label counts and shares of all items beside those of just the first of each set of copies."""
    # A number rather than the label's name keeps this a hash aggregate.
    label_no = array_position(lit(list(LABELS)), col(LABEL_COLUMN)) - 1
    copies = items.groupBy(*COMBINED_COLUMNS).agg(
        *label_count_aggregates(), min_by(label_no, "item_id").alias("original")
    )
    totals = (
        struct(
            lit(label).alias(LABEL_COLUMN),
            F.sum(LABEL_COUNT_COLUMNS[number]).alias("n_items"),
            count_if(col("original") == number).alias("n_originals"),
        )
        for number, label in enumerate(LABELS)
    )
    return (
        copies.agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .filter(col("n_items") > 0)
        .withColumns(
            {
                "share_all": share_of_group_total("n_items"),
                "share_originals": share_of_group_total("n_originals"),
            }
        )
    )


def estimate_distinct_urls(items: DataFrame) -> DataFrame:
    """Items and estimated different links per month and label, and per label over all months.

    Only sketches are shuffled, and the overall figures merge the monthly ones.
    """
    link = when(col("url").isNotNull(), xxhash64("url"))
    monthly = (
        filter_valid_dates(items)
        .groupBy("month", LABEL_COLUMN)
        .agg(
            count("*").alias("n_items"),
            hll_sketch_agg(link, _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly.withColumn("month", explode(array("month", lit(ALL))))
        .groupBy("month", LABEL_COLUMN)
        .agg(
            F.sum("n_items").alias("n_items"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_urls"),
        )
    )


def estimate_confidence_quantiles(
    items: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Approximate quantiles of the model's confidence in each label, from one mergeable summary."""
    fractions = [percent / 100 for percent in percents]
    summaries = items.groupBy(LABEL_COLUMN).agg(
        count("*").alias("n_items"),
        percentile_approx("confidence", fractions, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "quantiles"))
    listed = summaries.select(
        LABEL_COLUMN, "n_items", by_percent.alias("percent", "approx_confidence")
    )
    return listed.select(LABEL_COLUMN, "percent", "n_items", "approx_confidence")
