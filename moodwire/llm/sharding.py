"""Shard rows with a k-d tree over metadata columns, using only DataFrame operations.

A node that covers several shards is split along its widest dimension at the weighted median, or at
the corresponding quantile if the shard count is odd. Leaves therefore have nearly equal byte sizes
and narrow metadata ranges. Medians are computed for all nodes of a level at once: each pass builds
a weighted histogram of the range containing the median, and the next pass refines the median's bin.
Only these histograms and the tree, whose size is bounded by the shard count, reach the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from moodwire.operators.grouping import with_running_aggregates
from moodwire.session import materialize, get_parallelism

MAX_SHARDS = 1 << 17

# A median is refined until it is exact or its error is within this fraction of one shard.
TOLERANCE = 0.001

# To keep a group together, a split may miss the median by this fraction of a shard or by one row.
GROUP_TOLERANCE = 0.05

# Bit layout of a position along a dimension, from high to low: coordinate, group hash, row hash.
_COORDINATE_BITS = 12
_GROUP_BITS = 28
_ROW_BITS = 22
_BINS_PER_PASS = 4096
_MIN_BINS = 8
_ROWS_PER_BLOCK = 1_000_000


@dataclass
class _Node:
    """A k-d tree node covering `n_shards` shards starting at `first`, with its split search state.

    The median lies between `low` and `high`, and `below` is the cumulative weight before `low`.
    """

    first: int
    n_shards: int
    dimension: int = 0
    wanted: float = 0
    below: int = 0
    low: int = 0
    high: int = 0
    cut: int | None = None

    def children(self) -> list["_Node"]:
        n_left = self.n_shards // 2
        return [
            _Node(self.first, n_left),
            _Node(self.first + n_left, self.n_shards - n_left),
        ]

    def narrow(
        self, bins: Sequence[Row], default_tolerance: float, group_tolerance: float
    ) -> None:
        """Narrow the search to the median's bin and split at its edge if it needs no refinement."""
        for median_bin in bins:
            if self.below + median_bin.weight >= self.wanted:
                break
            self.below += median_bin.weight
        self.low, self.high = median_bin.low, median_bin.high
        undershoot = self.wanted - self.below
        overshoot = self.below + median_bin.weight - self.wanted
        is_single_group = self.low >> _ROW_BITS == self.high >> _ROW_BITS
        tolerance = group_tolerance if is_single_group else default_tolerance
        if self.low == self.high or min(undershoot, overshoot) <= tolerance:
            self.cut = self.high if overshoot <= undershoot else self.low - 1


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_col: str = "size",
    id_col: str = "doc_id",
    group_col: str | None = None,
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (index within the shard) columns.

    Specify either `n_shards` or `target_bytes`, a soft limit on shard size. Numeric dimensions are
    min-max scaled; others are treated as categorical and ordered by hash. Rows with the same
    `group_col` all use the coordinates of the group's smallest id, and are separated only if a
    split would otherwise be badly skewed. Slots are contiguous and follow a deterministic
    pseudorandom order of the ids.

    NULL sorts first in a dimension, counts as zero size, and is an ordinary id or group value. Rows
    with the same id and group are never separated and get consecutive slots. Rows are indivisible,
    so a row larger than a shard may leave other shards empty. Empty input returns no rows.
    """
    if (n_shards is None) == (target_bytes is None):
        raise ValueError("give either n_shards or target_bytes")
    rows_df = df.select(
        struct("*").alias("row"),
        df[id_col].alias("id"),
        xxhash64(df[group_col or id_col]).alias("group"),
        greatest(df[size_col].cast("long"), lit(0)).alias("weight"),
        array(*(_coordinate(df, name) for name in dimensions)).alias("point"),
    )
    metadata_df = materialize(rows_df.drop("row"), "shard-points")
    group_point = F.min(struct("id", "point"))["point"].alias("shared")
    groups_df = metadata_df.groupBy("group").agg(group_point, count("*").alias("n"))
    groups_df = materialize(groups_df.filter(col("n") > 1).drop("n"), "shard-groups")

    stats_df = metadata_df.agg(
        count("*"),
        F.sum("weight"),
        F.max("weight"),
        *_coordinate_bounds(len(dimensions)),
    )
    n_rows, n_bytes, max_row_bytes, min_coords, max_coords = stats_df.first()
    n_shards = (
        math.ceil((n_bytes or 1) / target_bytes) if n_shards is None else n_shards
    )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")

    def initialize_points(source_df: DataFrame) -> DataFrame:
        point = _scale_coordinates(coalesce("shared", "point"), min_coords, max_coords)
        tie_breaker = shiftleft(_low_bits(col("group"), _GROUP_BITS), _ROW_BITS)
        tie_breaker += _low_bits(xxhash64("id"), _ROW_BITS)
        joined_df = source_df.join(groups_df, "group", "left")
        return joined_df.withColumns(
            {"point": point, "tie": tie_breaker, "shard": lit(0)}
        )

    points_df = materialize(
        initialize_points(metadata_df).select("shard", "point", "tie", "weight"),
        "shard-points",
    )
    rows_df, nodes, shard_bytes = (
        initialize_points(rows_df),
        [_Node(0, n_shards)],
        (n_bytes or 0) / n_shards,
    )
    group_tolerance = max(GROUP_TOLERANCE * shard_bytes, max_row_bytes or 0)
    while nodes := _select_split_dimensions(points_df, nodes, len(dimensions)):
        _find_medians(points_df, nodes, TOLERANCE * shard_bytes, group_tolerance)
        points_df = _assign_child_nodes(points_df, nodes)
        rows_df = _assign_child_nodes(rows_df, nodes)
        nodes = [child for node in nodes for child in node.children()]

    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    assigned_df = _with_slots(rows_df.select("row", "id", "shard"), n_rows, n_shards)
    return assigned_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def _select_split_dimensions(
    points_df: DataFrame, nodes: list[_Node], n_dimensions: int
) -> list[_Node]:
    """Return the non-empty internal nodes, each initialized to split on its widest dimension."""
    internal_nodes = {node.first: node for node in nodes if node.n_shards > 1}
    if not internal_nodes:
        return []
    node_stats = (
        points_df.groupBy("shard")
        .agg(F.sum("weight"), *_coordinate_bounds(n_dimensions))
        .collect()
    )
    non_empty_nodes = []
    for first_shard, weight, min_coords, max_coords in node_stats:
        if node := internal_nodes.get(first_shard):
            node.dimension = max(
                range(n_dimensions), key=lambda d: max_coords[d] - min_coords[d]
            )
            node.wanted = weight * (node.n_shards // 2) / node.n_shards
            node.low = min_coords[node.dimension] << _GROUP_BITS + _ROW_BITS
            node.high = (max_coords[node.dimension] + 1 << _GROUP_BITS + _ROW_BITS) - 1
            non_empty_nodes.append(node)
    return non_empty_nodes


def _find_medians(points_df: DataFrame, nodes: list[_Node], *tolerances: float) -> None:
    while pending_nodes := {node.first: node for node in nodes if node.cut is None}:
        n_bins = max(_BINS_PER_PASS // len(pending_nodes), _MIN_BINS)
        in_range_df = _with_node_position(
            points_df, list(pending_nodes.values())
        ).filter(col("position").between(col("node.low"), col("node.high")))
        bin_index = expr(
            f"(position - node.low) div ((node.high - node.low) div {n_bins} + 1)"
        )
        histogram_df = in_range_df.groupBy("shard", bin_index).agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("weight").alias("weight"),
        )
        sorted_bins = sorted(
            histogram_df.collect(), key=lambda row: (row.shard, row.low)
        )
        for first_shard, bins in groupby(sorted_bins, lambda row: row.shard):
            pending_nodes[first_shard].narrow(list(bins), *tolerances)


def _assign_child_nodes(points_df: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Assign rows past the split point to the right child. Nodes are keyed by their first shard."""
    shard_offset = when(
        col("position") > col("node.cut"), shiftright("node.n_shards", 1)
    )
    assigned_df = _with_node_position(points_df, nodes).withColumn(
        "shard", col("shard") + shard_offset.otherwise(0)
    )
    return assigned_df.drop("node", "position")


def _with_node_position(points_df: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Add each row's `node` (NULL if not in `nodes`) and `position` along its split dimension."""
    node_states = {node.first: vars(node) for node in nodes}
    node_lookup = from_json(
        lit(
            json.dumps(
                [
                    node_states.get(first_shard)
                    for first_shard in range(max(node_states) + 1)
                ]
            )
        ),
        "array<struct<n_shards: int, dimension: int, low: long, high: long, cut: long>>",
    )
    coordinate = get("point", col("node.dimension"))
    position = shiftleft(coordinate, _GROUP_BITS + _ROW_BITS) + col("tie")
    return points_df.withColumn("node", get(node_lookup, "shard")).withColumn(
        "position", position
    )


def _with_slots(df: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Number each shard's rows block by block, so that no task has to sort a whole shard."""
    n_blocks = (
        max(n_rows / _ROWS_PER_BLOCK, 16 * get_parallelism(df.sparkSession)) / n_shards
    )
    hashed_df = df.withColumn("order", xxhash64("id", "shard"))
    block = pmod("order", lit(math.ceil(n_blocks)))
    numbered_df = with_running_aggregates(
        hashed_df, ["shard"], block, ["order", "id"], slot=(F.sum, lit(1))
    )
    return numbered_df.withColumn("slot", col("slot") - 1)


def _coordinate(df: DataFrame, name: str) -> Column:
    """Convert a dimension column to a finite double or NULL, hashing string and binary values."""
    if df.select(df[name]).dtypes[0][1] in ("string", "binary"):
        return when(df[name].isNotNull(), xxhash64(df[name]).cast("double"))
    value = df[name].cast("double")
    return when(F.abs(value) < math.inf, value)


def _scale_coordinates(
    point: Column, min_coords: list[float | None], max_coords: list[float | None]
) -> Column:
    """Min-max scale every dimension to the same integer range, reserving 0 for NULL."""
    n_steps = (1 << _COORDINATE_BITS) - 2
    normalized_coords = (
        (point[d] - lit(low)) / (high - low if high != low else 1)
        for d, (low, high) in enumerate(zip(min_coords, max_coords))
    )
    return array(
        *(coalesce(floor(coord * n_steps) + 1, lit(0)) for coord in normalized_coords)
    )


def _coordinate_bounds(n_dimensions: int) -> list[Column]:
    coordinates = [col("point")[d] for d in range(n_dimensions)]
    return [array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max)]


def _low_bits(value: Column, n_bits: int) -> Column:
    return value.bitwiseAND((1 << n_bits) - 1)
