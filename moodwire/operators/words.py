"""Document frequencies: each word counts once per text, with partial aggregation before shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from moodwire.functions.numbers import total
from moodwire.functions.text import distinct_words
from moodwire.operators.grouping import top_k
from moodwire.operators.reports import LABEL_COUNT_COLUMNS, label_count_aggregates
from moodwire.schemas import LABEL_COLUMN, LABELS, TEXT_COLUMN


def find_frequent_words(
    texts: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return words in at least `min_share` of non-NULL texts, with `n_with_word` and `n_texts`."""
    non_null_texts = texts.dropna(subset=column)
    n_texts = non_null_texts.select(count("*")).scalar()
    return (
        non_null_texts.select(explode(distinct_words(col(column))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_with_word"))
        .withColumn("n_texts", n_texts)
        .filter(col("n_with_word") / col("n_texts") >= min_share)
    )


def find_distinctive_words(items: DataFrame, n: int = 25) -> DataFrame:
    """Return each label's top `n` words by share of its texts minus share of other labels' texts."""
    label_totals = items.agg(struct(*label_count_aggregates())).scalar()
    word_counts = (
        items.select(
            LABEL_COLUMN, explode(distinct_words(col(TEXT_COLUMN))).alias("word")
        )
        .groupBy("word")
        .agg(*label_count_aggregates())
        .withColumn("sizes", label_totals)
    )

    def build_gap_struct(label: str, count_column: str) -> Column:
        other_columns = [name for name in LABEL_COUNT_COLUMNS if name != count_column]
        other_share = try_divide(
            total(map(col, other_columns)),
            total(col("sizes")[name] for name in other_columns),
        )
        gap = try_divide(count_column, col("sizes")[count_column]) - coalesce(
            other_share, lit(0.0)
        )
        return struct(
            lit(label).alias(LABEL_COLUMN),
            col(count_column).alias("n_items"),
            gap.alias("share_gap"),
        )

    share_gaps = word_counts.select(
        "word", inline(array(*map(build_gap_struct, LABELS, LABEL_COUNT_COLUMNS)))
    )
    order_by = [F.round("share_gap", 9).desc(), "word"]
    ranked = top_k(
        share_gaps.filter(col("n_items") > 0), n, order_by, per=[LABEL_COLUMN]
    )
    return ranked.select(LABEL_COLUMN, "place", "word", "n_items", "share_gap")
