"""Connected components of a graph given as an edge list of integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from moodwire.llm.batches import map_batches
from moodwire.session import materialize

EDGE_SCHEMA = "node long, root long"

# Approximate limit on the number of edges that a task contracts at once (4 MB).
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest id.

    `edges` has the same two columns, in either direction, and may contain duplicates. Each
    iteration contracts the edges within each task, then redirects edges to smaller nodes across
    tasks. It uses only aggregations and joins that Spark can split, so components can be any size.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, edges_per_task):
            yield stars(batch["node"].to_numpy(), batch["root"].to_numpy())

    edges = materialize(edges.select("node", "root"), "links")
    n_edges = edges.count()
    while True:
        n_tasks = n_edges // edges_per_task + 1
        edges = materialize(
            map_batches(edges.coalesce(n_tasks), contract_edges, EDGE_SCHEMA), "stars"
        )
        if n_tasks == 1:
            return edges
        updated_edges = materialize(_shortcut_edges(edges), "links")
        n_edges, any_changed = updated_edges.agg(count("*"), bool_or("moved")).first()
        edges = updated_edges.drop("moved")
        if not any_changed:
            return edges


def stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert each connected component into a star graph rooted at its smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    non_roots = np.flatnonzero(nodes[parent] != nodes)
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[parent[non_roots]]})


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and reattach its other edges to its parent.

    Edges are directed from larger to smaller ids, and a node's parent is its smallest neighbour.
    """
    parents = materialize(
        edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    changed = (src != col("node")) | (dst != col("root"))
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return (
        joined.filter(src != dst)
        .groupBy(*endpoints)
        .agg(bool_or(changed).alias("moved"))
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
