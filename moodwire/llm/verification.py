"""Exact Jaccard verification of near duplicates within candidate clusters of any size.

The unit of work is a tile: at most two blocks of texts from one cluster. A task compares a tile's
full shingle sets with one matrix product and emits only enough edges to span each connected
component. Nearly every cluster fits in a single tile. Oversized clusters go through three steps,
all of which preserve connectivity:

1. Prune members that have too many unique shingles to match any other member.
2. Compare the members of each block with each other and with the hub, the cluster's most central
   member. This connects a large group of near duplicates in linear time.
3. Compare the members still outside the largest component with all other members.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from moodwire.llm.batches import map_batches, iter_sorted_groups, iter_text_chunks
from moodwire.llm.components import EDGE_SCHEMA, connected_components, stars
from moodwire.llm.shingles import WHITE_SPACE, PackedSets, TokenizedTexts, mix64
from moodwire.session import materialize

BLOCK_BYTES = 2 << 20

# Minimum size estimate per text, which caps a block's row count as well as its size in bytes.
_MIN_TEXT_BYTES = 4096
_MATRIX_CELLS = 1 << 21


class SimilarityConfig(NamedTuple):
    """The shingle size and Jaccard threshold that define near duplicates."""

    shingle_words: int
    threshold: Fraction

    def hashed_sets(self, texts: pa.Array) -> PackedSets:
        return TokenizedTexts(pc.ascii_lower(texts), WHITE_SPACE).hashed_shingles(
            self.shingle_words
        )

    def exact_sets(self, texts: pa.Array) -> PackedSets:
        return TokenizedTexts(pc.ascii_lower(texts), WHITE_SPACE).numbered_shingles(
            self.shingle_words
        )

    def is_reached(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def find_verified_edges(
    members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return `(node, root)` edges spanning the components of all similar pairs within clusters.

    `members` must be materialized, with `cluster`, `doc_id`, `text`, `n_shingles` and `popularity`.
    """
    cluster_stats = members.groupBy("cluster").agg(
        ceil(F.sum(_estimated_row_bytes()) / block_bytes).alias("n_blocks"),
        F.min("n_shingles").alias("smallest"),
        max_by("doc_id", struct("popularity", "doc_id")).alias("hub"),
    )
    oversized_clusters = materialize(
        cluster_stats.filter(col("n_blocks") > 1), "crowded-clusters"
    )
    single_tile_edges = _find_edges_in_tiles(
        members.join(oversized_clusters, "cluster", "left_anti"), [], similarity
    )
    if oversized_clusters.isEmpty():
        return single_tile_edges

    candidates = materialize(
        _prune_unmatchable(members.join(oversized_clusters, "cluster"), similarity),
        "crowds",
    )
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    assigned_block = array(_block_id(col("n_blocks")))
    blocks = when(col("doc_id") == col("hub"), all_blocks).otherwise(assigned_block)
    block_members = candidates.withColumn("block", explode(blocks))
    block_edges = connected_components(
        _find_edges_in_tiles(block_members, [col("block")], similarity)
    )

    block_pair = [least("block", "partner"), greatest("block", "partner")]
    cross_block_edges = _find_edges_in_tiles(
        _pair_with_unmatched_blocks(candidates, block_edges, block_bytes),
        block_pair,
        similarity,
    )
    return single_tile_edges.union(block_edges).union(cross_block_edges)


def _find_edges_in_tiles(
    members: DataFrame, tile_keys: list[Column], similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "tile"):
            sets = similarity.exact_sets(group["text"])
            doc_ids = group["doc_id"].to_numpy()
            intersections = _intersection_sizes(sets)
            sizes = sets.sizes()
            is_similar = similarity.is_reached(
                intersections, sizes[:, None] + sizes - intersections
            )
            left, right = np.nonzero(np.triu(is_similar, 1))
            if len(left):
                yield stars(doc_ids[left], doc_ids[right])

    tiled = members.select(
        xxhash64("cluster", *tile_keys).alias("tile"), "doc_id", "text"
    )
    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"), find_edges, EDGE_SCHEMA
    )


def _intersection_sizes(sets: PackedSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    n_sets = len(sets.sizes())
    is_shared = np.bincount(sets.values) > 1
    shared_mask = is_shared[sets.values]
    rows = sets.owners()[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[sets.values[shared_mask]]
    n_columns = int(is_shared.sum())
    step = _MATRIX_CELLS // n_sets
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, step):
        in_chunk = (columns >= start) & (columns < start + step)
        incidence = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _prune_unmatchable(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            sets = similarity.hashed_sets(batch["text"])
            row_indices = sets.owners()
            shingle_keys = (
                sets.values
                ^ mix64(batch["cluster"].to_numpy().view(np.uint64))[row_indices]
            )
            shingles, first, counts = np.unique(
                shingle_keys, return_index=True, return_counts=True
            )
            member_ids = batch["member"].take(row_indices[first])
            sizes = sets.sizes()[row_indices[first]]
            columns = [shingles.view(np.int64), counts, member_ids, sizes]
            yield pa.record_batch(columns, ["shingle", "uses", "member", "size"])

    members = members.withColumn("member", xxhash64("doc_id", "text"))
    texts = members.select("cluster", "member", "text")
    partial_counts = map_batches(
        texts, count_shingles, "shingle long, uses long, member long, size long"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.sum("uses").alias("uses"),
        F.min("member").alias("member"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_counts.filter("uses = 1")
        .groupBy("member", "size")
        .agg(count("*").alias("n_own"))
    )
    max_intersection = col("size") - col("n_own")
    min_union = col("n_own") + greatest("smallest", max_intersection)
    can_match = col("n_own").isNull() | similarity.is_reached(
        max_intersection, min_union
    )
    candidates = members.join(unique_counts, "member", "left").filter(can_match)
    return candidates.select("cluster", "doc_id", "text", "n_blocks", "hub")


def _pair_with_unmatched_blocks(
    members: DataFrame, edges: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each member a `block` and emit one row per `partner` block still to be compared.

    Unmatched members, those outside their cluster's largest component, get the lowest block ids.
    """
    labelled = members.join(edges.toDF("doc_id", "root"), "doc_id", "left")
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    components = labelled.groupBy("cluster", "root").agg(
        F.sum(_estimated_row_bytes()).alias("weight")
    )
    block_counts = components.groupBy("cluster").agg(
        max_by("root", struct("weight", "root")).alias("main"),
        ceil(F.max("weight") / block_bytes).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("n_stray"),
    )
    n_main = col("n_main")
    n_unmatched = col("n_stray")
    is_unmatched = col("root") != col("main")
    block = when(is_unmatched, _block_id(n_unmatched)).otherwise(
        n_unmatched + _block_id(n_main)
    )
    n_partners = when(is_unmatched, n_unmatched + n_main).otherwise(n_unmatched)
    return (
        labelled.join(
            materialize(block_counts.filter(n_unmatched > 0), "stray-blocks"), "cluster"
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(col("block") != col("partner"))
    )


def _estimated_row_bytes() -> Column:
    return greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "text"), n_blocks)
