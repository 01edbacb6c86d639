"""Skew-resistant aggregation, ranking and join operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    max_by,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    xxhash64,
)

from moodwire.session import materialize, get_parallelism

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 200_000

# Maximum number of ranges or values in a predicate pushed down to a scan.
MAX_PUSHDOWN_TERMS = 100

# Use several salts per task so that hash partitioning distributes a hot key evenly.
_SALTS_PER_TASK = 4

# Functions that merge the aggregate of preceding blocks with the running value within a block.
_COMBINERS: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda prefix, current: coalesce(prefix + current, prefix, current),
    F.max: greatest,
}


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values.

    Using an aggregate allows partial aggregation before the shuffle and supports streaming.
    Select only the required columns first, because every input column is shuffled.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("latest"))
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a one-based rank in `place`.

    `order_by` must define a total order. Spark limits each input partition to `k` rows per group
    before the shuffle, so no task receives an entire skewed group. That optimization applies only
    to small `k`; above its threshold, a salted first pass is used instead.
    """

    def rank_and_limit(
        rows: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return rows.withColumn("place", rank).filter(col("place") <= k)

    if not per:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, [*per, _salt(df, df.columns)])
    return rank_and_limit(df, per)


def share_of_group_total(count: Column | str, per: Sequence[str] = ()) -> Column:
    """Return `count` as a fraction of its group total, or NULL if the total is 0.

    This uses a window, so it is intended for pre-aggregated data with few rows per group.
    """
    return try_divide(count, F.sum(count).over(Window.partitionBy(*per)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add running sums or maxima per key, given as `name=(F.sum or F.max, value)`.

    A window partitioned only by key would sort a hot key in a single task. Instead, windows are
    partitioned by key and `block`, and one summary row per block carries the result forward.
    `block` must be non-decreasing in `order_by` and bound the number of rows per block. Neither
    `block` nor the keys may be NULL.
    """
    blocked = df.withColumn("_block", block)
    start = Window.unboundedPreceding
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(start, 0)
    )
    prefix_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(start, -1)

    running_exprs = {}
    block_aggs = []
    prefix_exprs = {}
    combined_exprs = {}
    for name, (agg_func, value) in aggregates.items():
        prefix_column = f"_before_{name}"
        running_exprs[name] = agg_func(value).over(block_window)
        block_aggs.append(agg_func(value).alias(prefix_column))
        prefix_exprs[prefix_column] = agg_func(col(prefix_column)).over(prefix_window)
        combined_exprs[name] = _COMBINERS[agg_func](col(prefix_column), col(name))

    prefixes = (
        blocked.groupBy(*keys, "_block").agg(*block_aggs).withColumns(prefix_exprs)
    )
    # The sort-merge join reuses the window's partitioning and order, so rows are shuffled only once.
    joined = blocked.withColumns(running_exprs).join(
        prefixes.hint("merge"), [*keys, "_block"], "left"
    )
    return joined.withColumns(combined_exprs).drop("_block", *prefix_exprs)


def concat_ordered_by_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    text: Column,
    separator: str = "",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate each group's `text` values into `joined`, sorted by `order_by`.

    `also` lists additional aggregates. Each group is collected into a single value, so the keys
    must bound the group size.
    """
    sorted_parts = sort_array(collect_list(struct(*order_by, text.alias("text"))))
    return df.groupBy(*keys).agg(
        array_join(sorted_parts["text"], separator).alias("joined"), *also
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or full join, using salting to distribute hot keys in `skewed`.

    Rows of `skewed` are salted by `row_id`, and each row of `other` is replicated only to the salts
    present for its key. Unlike AQE skew join handling, which is based on input bytes, this also
    distributes keys with small input but large join output.
    """
    salted = skewed.withColumn("_salt", _salt(skewed, [row_id]))
    salted_keys = [*keys, "_salt"]
    distinct_salts = salted.select(*salted_keys).dropna().distinct()
    replicated = distinct_salts.join(other.hint("merge"), list(keys), how)
    repartitioned = replicated.repartition(
        get_parallelism(skewed.sparkSession), *salted_keys
    )
    return salted.join(repartitioned.hint("merge"), salted_keys, how).drop("_salt")


def with_group_max(
    df: DataFrame, key: str, value_column: str, output_column: str, row_id: str
) -> DataFrame:
    """Add the group maximum of `value_column` as `output_column`. The key must not be NULL.

    Groups are salted by `row_id`, so the final maximum combines only one partial result per salt.
    """
    salted = df.withColumn("_salt", _salt(df, [row_id]))
    partial_max = salted.groupBy(key, "_salt").agg(
        F.max(value_column).alias(output_column)
    )
    group_max = partial_max.withColumn(
        output_column, F.max(output_column).over(Window.partitionBy(key))
    )
    return salted.join(group_max, [key, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table with at most `MAX_BROADCAST_ROWS` rows.

    Larger tables are left to a shuffle join. Triggers a count unless `n_rows` is provided.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def build_isin_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown IN filter from `column` in `keys_df`, or TRUE if there are too many values."""
    values = [
        row[0] for row in keys_df.select(column).distinct().take(MAX_PUSHDOWN_TERMS + 1)
    ]
    return col(column).isin(values) if len(values) <= MAX_PUSHDOWN_TERMS else lit(True)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, purpose: str) -> DataFrame:
    """Semi-join a large table against `keys_df`.

    A filter on the first key column is pushed down to the scan. A small key set is broadcast, so
    unmatched rows are dropped in the scan stage, before any shuffle.
    """
    keys_df = materialize(keys_df.distinct(), purpose)
    prefiltered = df.filter(build_isin_filter(keys_df, keys_df.columns[0]))
    return prefiltered.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def split_by_range(df: DataFrame, column: str, n_slices: int) -> list[DataFrame]:
    """Split a backlog into roughly equal slices by consecutive ranges of a non-NULL column.

    Every row is in exactly one slice, and the range filters are pushed down to the scan.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_value = unix_micros(column) if is_timestamp else col(column)
    fractions = [index / n_slices for index in range(1, n_slices + 1)]
    quantiles = (
        df.agg(percentile_approx(numeric_value, fractions, 100)).first()[0]
        or [0] * n_slices
    )
    bounds = [
        timestamp_micros(lit(bound)) if is_timestamp else lit(bound)
        for bound in quantiles[:-1]
    ]
    lower_filters = [lit(True), *(col(column) > bound for bound in bounds)]
    upper_filters = [*(col(column) <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def _salt(df: DataFrame, columns: Sequence[str]) -> Column:
    return pmod(
        xxhash64(*columns), lit(_SALTS_PER_TASK * get_parallelism(df.sparkSession))
    )
