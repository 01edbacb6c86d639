"""Exact top-k search by inner product: columnar branch-and-bound (de Vries et al., SIGMOD 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is one unit of
work. Within a tile, candidates are stored in dimension-major order and scores are accumulated a few
dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the product of the two
residual norms. Pairs whose upper bound cannot exceed the query's k-th best score are pruned, and
the remaining pairs are compacted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from moodwire.llm.batches import as_column, concat_ranges
from moodwire.operators.grouping import top_k
from moodwire.session import run_concurrently

# Target number of vector components per block.
BLOCK_VALUES = 1 << 22

_DIMENSIONS_PER_STEP = 8
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024

# Below this fraction of active pairs, sparse scoring is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 0.02
_ROUNDING_TOLERANCE = 1e-9
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component `x` to `floor(scale * x)`. Return NULL if any is NULL or not finite."""
    values = as_column(vector).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top `k` integer-vector candidates per query as `query_id, rank, vec_id, score`.

    Candidates with the query's own id are excluded, and ties are broken by ascending id. Rows with
    a NULL id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Duplicate candidates are ranked separately; queries with the same id
    share one ranking. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    inputs = [
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    ]
    n_query_blocks, n_candidate_blocks = run_concurrently(
        spark, *(lambda df=df: _count_blocks(df, k, block_values) for df in inputs)
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_candidate_blocks = max(n_candidate_blocks, math.ceil(n_cores / n_query_blocks))

    def group_by_tile(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ):
        first_tile = pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int") * stride
        tiles = sequence(
            first_tile,
            first_tile + (n_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        tiled = df.withColumn("tile", explode(tiles))
        return tiled.repartition(n_blocks * n_other_blocks, "tile").groupBy("tile")

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_block(query_block, candidate_block, k)

    query_tiles = group_by_tile(
        inputs[0].distinct(), n_query_blocks, 1, n_candidate_blocks, n_query_blocks
    )
    distinct_candidates = (
        inputs[1].groupBy("id", "vector").agg(count("*").alias("copies"))
    )
    candidate_tiles = group_by_tile(
        distinct_candidates, n_candidate_blocks, n_query_blocks, n_query_blocks, 1
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_matches = top_k(matches, k, [desc("score"), "vec_id"], ["query_id"])
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return at least the top `k` of a block's `(id, vector, copies)` per `(id, vector)` query."""
    # Sort by id so that a later candidate must strictly exceed the k-th best score to qualify.
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors, candidate_vectors = _vertical_layouts(
        queries["vector"], candidates["vector"]
    )

    matches = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_batch = query_vectors.select(
            slice(query_start, query_start + _QUERY_BATCH_SIZE)
        )
        top_matches = np.empty((3, 0), np.int64)
        kth_scores = np.full(query_batch.values.shape[1], -np.inf)
        start = 0
        while start < len(candidate_ids):
            # Start with small batches to establish pruning thresholds early.
            stop = start + min(max(start, k + 1), _CANDIDATE_BATCH_SIZE)
            rows, columns, scores = _score_with_pruning(
                query_batch, candidate_vectors.select(slice(start, stop)), kth_scores
            )
            is_eligible = (
                query_ids[query_start + rows] != candidate_ids[start + columns]
            )
            if is_eligible.any():
                new_matches = np.stack([rows, start + columns, scores])[:, is_eligible]
                top_matches = _keep_top_k(
                    np.hstack([top_matches, new_matches]), k, kth_scores
                )
            start = stop
        matches.append(top_matches + [[query_start], [0], [0]])

    rows, columns, scores = np.hstack(matches)
    copies = np.minimum(candidates["copies"].to_numpy()[columns], k)
    result = {
        "query_id": query_ids[rows],
        "vec_id": candidate_ids[columns],
        "score": scores,
    }
    return pa.table(
        {name: np.repeat(values, copies) for name, values in result.items()}
    )


class _Vertical:
    """Vectors stored as matrix columns, with each vector's residual L2 norm at every step."""

    def __init__(self, values: np.ndarray, remaining: np.ndarray) -> None:
        self.values, self.remaining = values, remaining

    def select(self, columns: slice | np.ndarray) -> "_Vertical":
        return _Vertical(self.values[:, columns], self.remaining[:, columns])

    def step(self, index: int) -> np.ndarray:
        return self.values[
            index * _DIMENSIONS_PER_STEP : (index + 1) * _DIMENSIONS_PER_STEP
        ]


def _vertical_layouts(*vector_columns: pa.ChunkedArray) -> list[_Vertical]:
    arrays = [column.combine_chunks() for column in vector_columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    n_steps = math.ceil(
        max(sizes.max(initial=1) for sizes in lengths) / _DIMENSIONS_PER_STEP
    )
    layouts = []
    for vectors, sizes in zip(arrays, lengths):
        values = np.zeros((n_steps * _DIMENSIONS_PER_STEP, len(sizes)), np.int64)
        values[concat_ranges(0, sizes), np.repeat(np.arange(len(sizes)), sizes)] = (
            vectors.flatten()
        )
        squares = np.square(values, dtype=float).reshape(
            n_steps, _DIMENSIONS_PER_STEP, len(sizes)
        )
        residual_norms = np.sqrt(np.cumsum(squares.sum(axis=1)[::-1], axis=0)[::-1])
        layouts.append(_Vertical(values, np.pad(residual_norms, [(0, 1), (0, 0)])))
    # Doubles represent integers exactly up to 2**53; fall back to Python ints for larger scores.
    is_exact = math.prod(layout.remaining.max(initial=0) for layout in layouts) < 2**52
    return [
        _Vertical(v.values.astype(float if is_exact else object), v.remaining)
        for v in layouts
    ]


def _score_with_pruning(
    queries: _Vertical, candidates: _Vertical, kth_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each pair that is not pruned."""
    n_steps, step = len(queries.remaining) - 1, 0
    thresholds = (
        kth_scores
        + 1
        - _ROUNDING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    candidate_indices = np.arange(candidates.values.shape[1])
    scores = 0
    while True:
        scores = scores + queries.step(step).T @ candidates.step(step)
        step += 1
        bounds = np.outer(queries.remaining[step], candidates.remaining[step])
        is_active = scores + bounds >= thresholds[:, None]
        if (
            step == n_steps
            or np.count_nonzero(is_active) <= _SPARSE_THRESHOLD * is_active.size
        ):
            break
        if not (candidate_mask := is_active.any(axis=0)).all():
            candidates = candidates.select(candidate_mask)
            candidate_indices = candidate_indices[candidate_mask]
            scores = scores[:, candidate_mask]

    rows, columns = np.nonzero(is_active)
    scores = scores[rows, columns]
    while step < n_steps:
        scores += (queries.step(step)[:, rows] * candidates.step(step)[:, columns]).sum(
            axis=0
        )
        step += 1
        bounds = queries.remaining[step, rows] * candidates.remaining[step, columns]
        is_active = scores + bounds >= thresholds[rows]
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return (
        rows,
        candidate_indices[columns],
        np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64),
    )


def _keep_top_k(matches: np.ndarray, k: int, kth_scores: np.ndarray) -> np.ndarray:
    """Keep each query's top `k` (query, candidate, score) matches; update `kth_scores` in place."""
    rows, columns, scores = matches
    matches = matches[:, np.lexsort([columns, ~scores, rows])]
    ranks = concat_ranges(0, np.bincount(matches[0]))
    kth_scores[matches[0, ranks == k - 1]] = matches[2, ranks == k - 1]
    return matches[:, ranks < k]


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(df[id_col].cast("long"), df[vector_col].cast("array<long>"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return vectors.toDF("id", "vector").dropna().filter(has_no_nulls)


def _count_blocks(vectors: DataFrame, k: int, block_values: int) -> int:
    n_values = vectors.agg(F.sum(greatest(size("vector"), lit(k)))).first()[0]
    return math.ceil((n_values or 1) / block_values)
